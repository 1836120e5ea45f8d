"""Test CSV exports by reading them back with the standard library's CSV parser."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from crowdlens.schemas import POST, PROFILE
from crowdlens.session import overridden
from crowdlens.sinks.csv_export import export_posts, export_profiles, format_fixed_point
from crowdlens.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    column,
    run_reference_sql,
    make_df,
    make_incompressible_text,
    post,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def list_csv_files(path: str) -> list[Path]:
    local_path = Path(urlparse(path).path)
    return [local_path] if local_path.is_file() else sorted(local_path.glob("*.csv"))


def read_csv_records(path: str) -> list[dict]:
    records = []
    for file in list_csv_files(path):
        with file.open(encoding="utf-8", newline="") as handle:
            records += csv.DictReader(handle, strict=True)
    return records


def test_posts_are_sorted_newest_first_across_files(spark, awkward_dir, tmp_path):
    with overridden(spark, NO_COALESCE_CONF):
        export = export_posts(
            Dataset(spark, awkward_dir).read("stored_posts"), tmp_path / "new"
        )
    actual = read_csv_records(export.path)
    assert len(list_csv_files(export.path)) > 1
    assert export.records == len(actual)
    timestamps = [record["fetched_at"] for record in actual]
    assert timestamps == sorted(timestamps, reverse=True)
    expected = run_reference_sql("export_posts_csv", awkward_dir).to_pylist()
    assert_same_rows(
        actual, [{name: str(v) for name, v in row.items()} for row in expected]
    )


def test_special_characters_round_trip(spark, tmp_path):
    titles = [
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a\rb",
        "\r\n",
        "\n",
        " ",
        "#x",
        "a\0b",
        "﻿",
        ",",
    ]
    posts = [post(title, title=title) for title in titles]
    export = export_posts(make_df(spark, POST, posts), tmp_path)
    assert sorted(
        record["title"] for record in read_csv_records(export.path)
    ) == sorted(titles)
    assert sorted(column(export.read(spark), "id")) == sorted(titles)
    assert sorted(column(export.read(spark), "title")) == sorted(titles)


def test_single_file_read_preserves_order_across_partitions(spark, tmp_path):
    titles = [
        '"',
        '"\n"',
        'a\n\n"b",\n',
        "\\",
        "a\rb",
        "\r\n",
        "",
        " ",
        "#x",
        "a\0b",
        "é" * 900,
    ]
    posts = [
        post(f"{n:03d}", title=titles[n % len(titles)], score=n) for n in range(200)
    ]
    with overridden(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxPartitionBytes": "1000"}
    ):
        export = export_posts(make_df(spark, POST, posts), tmp_path, single_file=True)
        assert spark.read.text(export.path).rdd.getNumPartitions() > 20
        actual = (
            export.read_numbered(spark)
            .select("record_no", "id", "title", "score")
            .collect()
        )
    assert export.records == 200
    assert sorted(actual) == [
        (n + 1, p["id"], p["title"], n) for n, p in enumerate(posts)
    ]


def test_record_numbering_shuffles_text_once(spark, tmp_path):
    posts = [post(str(n), title=make_incompressible_text(n, 5000)) for n in range(200)]
    export = export_posts(make_df(spark, POST, posts), tmp_path, single_file=True)
    [file] = list_csv_files(export.path)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: export.read_numbered(spark).collect()
    )
    assert shuffle_bytes < 1.5 * file.stat().st_size


def test_quotes_are_doubled_and_empty_strings_quoted(spark, tmp_path):
    export = export_posts(make_df(spark, POST, [post("a", title='say "hi"')]), tmp_path)
    [file] = list_csv_files(export.path)
    assert file.read_text().splitlines()[1] == (
        'a,reddit,ann,"say ""hi""","","",0,0,"","",2025-03-01 00:00:00,2025-03-01 00:00:00'
    )


def test_profiles_are_sorted_by_unrounded_influence_nulls_last(spark, tmp_path):
    signals = {
        "a": '{"hobby": 0.25}',
        "b": '{"influence_score": 0}',
        "c": '{"influence_score": 0.50001}',
        "d": '{"influence_score": 0.50002}',
    }
    profiles = [
        {"username": name, "source": "s", "signals": s} for name, s in signals.items()
    ]
    with overridden(spark, NO_COALESCE_CONF):
        export = export_profiles(
            make_df(spark, PROFILE, profiles), tmp_path, ["hobby", "a.b"]
        )
    actual = read_csv_records(export.path)
    assert [record["username"] for record in actual] == ["d", "c", "b", "a"]
    assert (actual[-1]["hobby"], actual[-1]["a.b"]) == ("0.2500", "0.0000")
    assert export.read(spark).count() == 4


def test_fixed_point_format_rounds_decimal_representation(spark):
    expected = {
        41 / 20 / 1000: "0.0021",
        -0.00005: "-0.0001",
        -1e-9: "0.0000",
        None: "0.0000",
    }
    df = make_df(spark, "x double", [(number,) for number in expected])
    assert column(df, format_fixed_point("x", 4)) == list(expected.values())


@pytest.mark.parametrize("single_file", [True, False])
def test_previous_export_is_overwritten_only_on_success(spark, tmp_path, single_file):
    def run_export(post_ids: str, title=lit("")) -> str:
        posts_df = make_df(
            spark, POST, [post(post_id) for post_id in post_ids]
        ).repartition(2)
        with overridden(spark, NO_COALESCE_CONF):
            return export_posts(
                posts_df.withColumn("title", title), tmp_path, single_file
            ).path

    (tmp_path / "raw_posts").mkdir()
    unrelated_files = [tmp_path / "notes.csv", tmp_path / "raw_posts/notes.txt"]
    for file in unrelated_files:
        file.write_text("mine")
    path = run_export("abcdef")
    with pytest.raises(Exception, match="lost"):
        run_export("uvw", when(col("id") == "w", raise_error("lost")).otherwise(""))
    assert [record["id"] for record in read_csv_records(path)] == list("abcdef")
    for post_ids in ("xy", ""):
        assert run_export(post_ids) == path
        assert [record["id"] for record in read_csv_records(path)] == list(post_ids)
    assert all(file.read_text() == "mine" for file in unrelated_files)
    remaining_entries = {entry.name for entry in tmp_path.iterdir()}
    assert remaining_entries == {"notes.csv", "raw_posts", Path(path).name}
