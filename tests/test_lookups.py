"""Tests for lookup correctness and scan pruning on an incrementally updated store."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from crowdlens.analytics import lookups
from crowdlens.jobs.batches import upsert_posts, upsert_profiles
from crowdlens.jobs.questions import find_posts, find_profiles
from crowdlens.operators.merging import POST_RULE, post_changes
from crowdlens.operators.pruning import prune_by_keys
from crowdlens.schemas import FETCHED_POST, POST
from crowdlens.sinks.store import Store
from crowdlens.sinks.tables import MergedTable
from tests.support import assert_same_rows, time_at, column, make_df, post, records


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    """Build a store from a snapshot and two batches with conflicting filter column values."""
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    snapshot = [
        post(
            f"old{n}", author=f"user{n % 50}", tags=[f"tag{n % 40}", "all", None, "all"]
        )
        | {"created_at": time_at(hours=-n)}
        for n in range(2_000)
    ]
    store.create_posts(make_df(spark, POST, snapshot))
    newer = [
        post("old1", cycle_id=5, author="usurper", title="ignored", score=7)
        | {"created_at": time_at(days=-9)},
        post("new", cycle_id=5, seq=2, author="user1", title="tag1"),
    ]
    older = [
        post(
            "new",
            cycle_id=2,
            author="usurper",
            title="café",
            created_at=time_at(days=9),
        )
    ]
    for batch in (newer, older):
        upsert_posts(store, make_df(spark, FETCHED_POST, batch), commits=1)
        upsert_profiles(store, make_df(spark, FETCHED_POST, batch), commits=1)
    return store


@pytest.mark.parametrize(
    ("conditions", "count"),
    [
        ({"author": "user1", "source": "reddit"}, 40),
        ({"author": "usurper"}, 1),
        (
            {"created_from": time_at(hours=-900), "created_before": time_at(hours=1)},
            901,
        ),
        ({"tag": "tag1"}, 50),
        ({"tag": "café"}, 1),
        ({"tag": "ignored"}, 0),
        ({"tag": "all", "author": "user2"}, 40),
    ],
)
def test_lookup_matches_filtered_full_scan(store, conditions, count):
    actual = records(find_posts(store, **conditions))
    assert len(actual) == count
    assert_same_rows(actual, records(lookups.find_posts(store.posts(), **conditions)))


def test_profile_lookup_uses_only_latest_cycle(store):
    assert column(find_profiles(store, "reddit", seen_since=time_at()), "username") == [
        "user1"
    ]


def test_lookup_pushes_down_filters_and_keys_without_writing_files(store, capsys):
    files = set(Path(store.folder).rglob("*"))
    find_posts(store, "reddit", "user1", created_before=time_at()).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "PushedFilters" in node
    ]
    key_scan, row_scan = sorted(scans, key=lambda scan: "body" in scan)
    assert "body" not in key_scan and "In(id" in row_scan
    assert all(
        f in key_scan
        for f in ("EqualTo(source", "EqualTo(author", "LessThan(created_at")
    )
    assert set(Path(store.folder).rglob("*")) == files


def test_tag_lookup_reads_single_index_partition(store):
    files = find_posts(store, tag="tag1").inputFiles()
    scanned_partitions = {Path(file).parent.name for file in files if "_by_tag" in file}
    all_partitions = {folder.name for folder in Path(store.folder).rglob("tag_hash=*")}
    assert len(scanned_partitions) == 1 and scanned_partitions < all_partitions


def test_tag_lookup_includes_unindexed_rows_before_and_after_compaction(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    assert (
        find_posts(store, tag="rust").isEmpty()
        and find_profiles(store, "reddit").isEmpty()
    )
    unindexed_table = MergedTable(spark, store.post_table.folder.path, POST_RULE)
    for table, post_id in ((unindexed_table, "a"), (store.post_table, "b")):
        table.append(
            post_changes(make_df(spark, FETCHED_POST, [post(post_id, title="rust")]))
        )
    assert sorted(column(find_posts(store, tag="rust"), "id")) == ["a", "b"]
    store.compact()
    assert sorted(column(find_posts(store, tag="rust"), "id")) == ["a", "b"]


@pytest.mark.parametrize("batch", [0, 400, 700, 10_000])
def test_key_pruning_keeps_all_matches_with_bounded_false_positives(spark, batch):
    df = spark.range(100_000).select("id", F.hex(xxhash64("id")).alias("key"))
    retained_ids = set(
        column(prune_by_keys(df, df.filter(col("id") < batch), "key"), "id")
    )
    assert retained_ids >= set(range(batch)) and len(retained_ids) <= batch + 500


def test_key_pruning_keeps_all_matches_above_bloom_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr("crowdlens.operators.pruning._MAX_WORDS", 10)
    result = prune_by_keys(spark.range(5_000), spark.range(1_000, 3_001, 2), "id")
    assert sorted(column(result, "id")) == list(range(1_000, 3_001))
