"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crowdlens.cli import main
from crowdlens.plans.catalog import QUERIES
from crowdlens.plans.store import table_counts
from crowdlens.sinks.database import embedded_database
from crowdlens.sinks.store import Store
from tests.support import (
    assert_same_rows,
    column,
    run_reference_sql,
    add_input_file,
    post,
    records,
)


@pytest.fixture(scope="module")
def run(spark):
    def run_command(*args) -> int:
        return main([str(arg) for arg in args], spark)

    return run_command


@pytest.fixture(scope="module")
def crawl_dir(samples, tmp_path_factory) -> Path:
    """Create an input directory with crawl data but no stored tables."""
    input_dir = tmp_path_factory.mktemp("crawl")
    for name in ("api_responses", "crawl_cycles", "crawl_targets"):
        (input_dir / f"{name}.parquet").write_bytes(
            (samples / f"sf0.001/{name}.parquet").read_bytes()
        )
    return input_dir


@pytest.fixture(scope="module")
def site(run, crawl_dir, tmp_path_factory) -> Path:
    """Run the main job and return the directory containing its store and feed."""
    output_dir = tmp_path_factory.mktemp("site")
    (output_dir / "topics.json").write_text('{"snakes": ["Python"]}')
    options = [
        "--feed",
        output_dir / "feed",
        "--dictionary",
        output_dir / "topics.json",
    ]
    assert run("run", crawl_dir, output_dir / "store", *options) == 0
    return output_dir


def test_run_scores_with_custom_dictionary(spark, site):
    signals = json.loads(column(Store(spark, site / "store").profiles(), "signals")[0])
    assert list(signals) == [
        "snakes",
        "influence_score",
        "activity_consistency",
        "recency",
    ]


def test_serve_and_ingest_then_merge_store_same_posts_as_run(
    spark, run, crawl_dir, site, tmp_path
):
    assert run("serve", crawl_dir, tmp_path / "served", "--until-caught-up") == 0
    assert run("ingest", crawl_dir, tmp_path / "batches") == 0
    assert run("merge", tmp_path / "batches", tmp_path / "merged") == 0
    expected = records(Store(spark, site / "store").posts())
    for store_name in ("served", "merged"):
        assert_same_rows(records(Store(spark, tmp_path / store_name).posts()), expected)


def test_sql_and_export_read_all_stored_posts(spark, run, site, tmp_path, capsys):
    post_count = Store(spark, site / "store").posts().count()
    statement = "SELECT count(*) AS n FROM raw_posts"
    assert run("sql", site / "store", statement, "--output", tmp_path / "count") == 0
    assert pq.read_table(tmp_path / "count").to_pylist() == [{"n": post_count}]
    assert run("export", site / "store", tmp_path / "csv", "--signals", "snakes") == 0
    assert (
        f"{post_count} records in {tmp_path}/csv/raw_posts.csv"
        in capsys.readouterr().out
    )


def test_feed_contains_only_stored_posts(run, site, tmp_path):
    assert run("replay", site / "feed", tmp_path / "replayed", "--limit", 3) == 0
    assert pq.read_table(tmp_path / "replayed/accepted=true").num_rows == 3
    options = ["--store", site / "store", "--until-caught-up"]
    assert run("consume", "new-posts", site / "feed", tmp_path / "new", *options) == 0
    assert pq.read_table(tmp_path / "new/new_posts").num_rows == 0


def test_feed_is_counted_and_read_incrementally(run, site, tmp_path, capsys):
    message_count = pq.read_table(site / "feed").num_rows
    assert run("offsets", site / "feed") == 0
    assert f"{message_count} messages written" in capsys.readouterr().out
    for options in (["--limit", 2], ["--end", "0:5"], []):
        assert run("read", site / "feed", tmp_path, *options) == 0
    batch_sizes = [
        pq.read_table(path).num_rows for path in sorted(tmp_path.glob("*/messages"))
    ]
    assert batch_sizes == [2, 3, message_count - 5]


def test_lookups_and_progress_query_store_directly(spark, run, site, tmp_path, capsys):
    options = ["--tag", "python", "--site", "reddit", "--output", tmp_path / "found"]
    assert run("find-posts", site / "store", *options) == 0
    posts_df = Store(spark, site / "store").posts()
    expected = posts_df.filter(
        "array_contains(tags, 'python') AND source = 'reddit'"
    ).count()
    assert pq.read_table(tmp_path / "found").num_rows == expected > 0
    assert run("find-profiles", site / "store", "--since", "2025-03-01") == 0
    assert run("progress", site / "store") == 0
    assert "profiles_stored" in capsys.readouterr().out


def test_publish_streams_all_rows_until_stop_file_exists(run, awkward_dir, tmp_path):
    first_commit_file = tmp_path / "checkpoint/commits/0"
    options = ["--feed", tmp_path / "feed", "--stop-file", first_commit_file]
    assert run("publish", awkward_dir, tmp_path / "checkpoint", *options) == 0
    fetched_posts = pq.read_table(f"{awkward_dir}/fetched_posts.parquet")
    assert pq.read_table(tmp_path / "feed").num_rows == fetched_posts.num_rows


def test_split_keeps_every_distinct_response(run, awkward_dir, tmp_path):
    assert run("split", awkward_dir, tmp_path / "out") == 0
    expected = run_reference_sql("split_payloads", awkward_dir)
    assert pq.read_table(tmp_path / "out").num_rows == expected.num_rows


def test_queries_are_listed_and_run(run, sample_dir, capsys):
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert run("query", "posts_by_source", sample_dir) == 0
    assert "hackernews" in capsys.readouterr().out


def test_snapshot_supports_parameterized_queries(spark, run, site, tmp_path):
    assert (
        run("snapshot", site / "store", tmp_path / "copy", "--as-of", "2030-01-01") == 0
    )
    signals = pq.read_table(tmp_path / "copy/stored_profiles.parquet")[
        "signals"
    ].to_pylist()
    assert {json.loads(text)["recency"] for text in signals} == {0}

    params = [
        "source=hackernews",
        "author=",
        "created_from=",
        "created_before=2030-01-01",
    ]
    options = [f"--set={param}" for param in params] + ["--output", tmp_path / "found"]
    assert run("query", "lookup_posts_by_author", tmp_path / "copy", *options) == 0
    hackernews_df = Store(spark, site / "store").posts().filter("source = 'hackernews'")
    assert pq.read_table(tmp_path / "found").num_rows == hackernews_df.count() > 0


def test_additional_source_round_trips_through_database(
    spark, run, crawl_dir, tmp_path
):
    forum_post = post("forum_1", source="forum", title="Neural nets")
    add_input_file(tmp_path / "forum", "fetched_posts", [forum_post])
    with embedded_database(spark) as database:
        options = ["--source", tmp_path / "forum", "--database", database.url]
        assert run("run", crawl_dir, tmp_path / "store", *options) == 0
        for _ in range(2):
            assert run("import", tmp_path / "copy", "--database", database.url) == 0
    original = Store(spark, tmp_path / "store")
    imported = Store(spark, tmp_path / "copy")
    assert column(imported.profiles().filter("source = 'forum'"), "top_keywords") == [
        ["nets", "neural"]
    ]
    assert_same_rows(records(imported.posts()), records(original.posts()))
    assert_same_rows(records(imported.profiles()), records(original.profiles()))


def test_ask_does_not_modify_store(run, site, capsys):
    files_before = set((site / "store").rglob("*"))
    assert run("ask", site / "store", "posts_by_source") == 0
    assert "hackernews" in capsys.readouterr().out
    assert set((site / "store").rglob("*")) == files_before


def test_post_age_is_relative_to_current_time_by_default(run, tmp_path):
    add_input_file(
        tmp_path,
        "stored_posts",
        [post("a", created_at=datetime.now(UTC) - timedelta(days=1))],
    )
    assert run("query", "post_signals", tmp_path, "--output", tmp_path / "scores") == 0
    scores = pq.read_table(tmp_path / "scores")["score"].to_pylist()
    assert scores == pytest.approx([0, 0.368], abs=0.001)


def test_missing_or_invalid_inputs_report_clear_errors(run, site, tmp_path, capsys):
    expected_errors = {
        ("export", tmp_path, tmp_path / "csv"): "no post or profile table",
        ("query", "export_posts_csv", tmp_path): "stored_posts.parquet does not exist",
        ("query", "recent_posts", tmp_path, "--set=size=3"): "no parameter 'size'",
        (
            "query",
            "recent_posts",
            tmp_path,
            "--set=limit=few",
        ): "limit: invalid literal",
        (
            "consume",
            "viral-alerts",
            tmp_path / "feed",
            tmp_path,
        ): "nothing has been published",
        ("deliver", site / "store"): "give --database",
        ("import", tmp_path, "--database=jdbc:derby:memory:absent"): "cannot connect",
        (
            "run",
            tmp_path,
            tmp_path,
            "--database=jdbc:derby:memory:absent",
        ): "cannot connect",
    }
    for command, error_message in expected_errors.items():
        assert run(*command) == 1
        assert error_message in capsys.readouterr().err


def test_unwritten_tables_are_empty_and_queryable(spark, tmp_path):
    counts_df = table_counts(spark, str(tmp_path))
    assert dict(counts_df.collect()) == {"raw_posts": 0, "user_profiles": 0}
    assert spark.sql(
        "SELECT id FROM raw_posts JOIN user_profiles USING (source)"
    ).isEmpty()
