"""Tests for merged tables: upsert rules, atomic commits and compaction."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from crowdlens.jobs.batches import split_by_cycle, upsert_posts, upsert_profiles
from crowdlens.operators.merging import sum_rule
from crowdlens.schemas import FETCHED_POST, LONG, POST, TEXT, schema
from crowdlens.session import overridden
from crowdlens.sinks.buckets import read_bucket_count
from crowdlens.sinks.store import Store
from crowdlens.sinks.tables import MergedTable
from tests.support import (
    assert_same_rows,
    time_at,
    column,
    make_df,
    get_physical_plan,
    post,
    records,
)

COUNT_SCHEMA = schema(key=TEXT, count=LONG)


def make_count_table(spark, table_dir, **options) -> MergedTable:
    return MergedTable(
        spark, str(table_dir), sum_rule(COUNT_SCHEMA, ["key"]), **options
    )


def read_counts(table: MergedTable) -> dict[str, int]:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_missing_table_reads_as_empty(spark, tmp_path):
    posts_df = Store(spark, str(tmp_path / "nothing")).posts()
    assert posts_df.dtypes == make_df(spark, POST, []).dtypes
    assert posts_df.isEmpty()


def test_upsert_keeps_text_from_earliest_cycle_and_counts_from_latest(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    old_post = post("a", cycle_id=1, title="old", score=10, fetched_at=time_at(hours=2))
    new_post = post("a", cycle_id=2, title="new", score=7, fetched_at=time_at(hours=1))
    for fetched_post in (new_post, old_post, new_post):
        upsert_posts(store, make_df(spark, FETCHED_POST, [fetched_post]), commits=1)
    [row] = records(store.posts())
    assert (row["title"], row["tags"]) == ("old", ["old"])
    assert (row["score"], row["fetched_at"]) == (7, time_at(hours=1))


def test_read_scans_snapshot_once_without_shuffling_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    base_posts = [
        post(str(n), cycle_id=5, body=str(hash(str(n))), score=5) for n in range(5_000)
    ]
    upsert_posts(store, make_df(spark, FETCHED_POST, base_posts), commits=1)
    store.post_table.compact()
    changes = [
        post("1", cycle_id=9, score=9),
        post("2", cycle_id=1, title="earlier"),
        post("new"),
    ]
    upsert_posts(store, make_df(spark, FETCHED_POST, changes), commits=1)

    broadcast_df = store.posts()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bucketed_df = store.posts()
        snapshot_side, found, change_side = get_physical_plan(bucketed_df).partition(
            "Bucketed: true"
        )
        assert (
            found and "Exchange" not in snapshot_side and "Sort [" not in snapshot_side
        )
        assert (change_side.count("FileScan"), change_side.count("Exchange")) == (1, 1)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(broadcast_df)
    assert (
        sum("-snapshot-" in line and "body" in line for line in plan.splitlines()) == 1
    )
    assert "Exchange" not in plan.partition("-snapshot-")[0]
    expected = records(
        store.post_table.rule.fold(store.post_table.unfolded()).select(*POST.names)
    )
    assert_same_rows(records(broadcast_df), expected)
    assert_same_rows(records(bucketed_df), expected)


def test_compaction_preserves_bucketing_and_leaves_no_persistent_catalog_tables(
    spark, tmp_path
):
    store_dir = tmp_path / "it's a store"
    for ids in (range(300), range(200, 5_000)):
        store = Store(spark, str(store_dir))
        upsert_posts(
            store, make_df(spark, FETCHED_POST, [post(str(n)) for n in ids]), commits=1
        )
        store.compact()
    [snapshot] = store.post_table.live_commits()
    assert len(list(Path(snapshot.path).glob("part-*"))) == read_bucket_count(
        spark, snapshot.path
    )
    assert sorted(map(int, column(store.posts(), "id"))) == list(range(5_000))
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_rescoring_cycle_with_new_dictionary_updates_profile(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    fetched_df = make_df(spark, FETCHED_POST, [post("a")])
    for topic in ("first_topic", "second_and_longer_topic", "third"):
        upsert_profiles(store, fetched_df, {topic: ["word"]}, commits=1)
        [profile] = records(store.profiles())
        assert topic in profile["signals"]


def test_split_by_cycle_keeps_cycles_intact_and_ordered_without_losing_rows(spark):
    df = spark.range(600).select((col("id") % 12).alias("cycle_id"))
    batches = [
        [row.cycle_id for row in batch_df.collect()]
        for batch_df in split_by_cycle(df, 3)
    ]
    assert [sorted(set(batch)) for batch in batches] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10, 11],
    ]
    assert sum(map(len, batches)) == 600


def test_failed_or_empty_batch_leaves_table_unchanged(spark, tmp_path):
    table = make_count_table(spark, tmp_path)
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
    fail_on_last = when(col("id") == 99, raise_error("lost")).otherwise(1)
    failing_df = spark.range(100, numPartitions=4).select(
        col("id").cast("string"), fail_on_last
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df.toDF(*COUNT_SCHEMA.names))
    table.merge(make_df(spark, COUNT_SCHEMA, []))
    assert read_counts(table) == {"a": 1}


def test_files_without_commit_marker_are_ignored(spark, tmp_path):
    table = make_count_table(spark, tmp_path)

    def write_and_crash(path: str) -> None:
        make_df(spark, COUNT_SCHEMA, [("a", 100)]).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.folder.commit("change", write_and_crash)
    assert not table.exists()
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
    assert read_counts(table) == {"a": 1}


def test_create_is_noop_when_table_exists(spark, tmp_path):
    make_count_table(spark, tmp_path).create(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
    table = make_count_table(spark, tmp_path)
    table.create(make_df(spark, COUNT_SCHEMA, [("b", 2)]))
    assert read_counts(table) == {"a": 1}


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1, 1, 2, 2):
        table = make_count_table(spark, tmp_path, compact_after=1)
        written_df = table.merge(
            make_df(spark, COUNT_SCHEMA, [("a", 1), ("a", 1)]), batch_id
        )
        assert written_df.count() == 1
    assert read_counts(table) == {"a": 6}


def test_merge_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = make_count_table(spark, tmp_path)
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]), batch_id=3)
    with pytest.raises(ValueError, match="ahead of the stream's checkpoint"):
        table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]), batch_id=0)


def test_micro_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    table = make_count_table(spark, tmp_path)
    for _ in range(2):
        table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]), batch_id=0)
        table.compact()
    assert read_counts(table) == {"a": 1}


def test_small_changes_are_compacted_without_rewriting_the_snapshot(spark, tmp_path):
    table = make_count_table(spark, tmp_path, compact_after=3)
    table.create(
        spark.range(20_000)
        .select(col("id").cast("string"), "id")
        .toDF(*COUNT_SCHEMA.names)
    )
    [snapshot] = table.live_commits()
    for _ in range(12):
        table.merge(make_df(spark, COUNT_SCHEMA, [("5", 1), ("new", 1)]))
    assert table.live_commits()[0] == snapshot
    assert len(table.live_commits()) <= 4
    assert len(list(tmp_path.glob("0*"))) == len(table.folder.commits()) <= 8
    expected = {str(number): number for number in range(20_000)}
    assert read_counts(table) == expected | {"5": 17, "new": 12}


def test_compaction_retains_files_of_open_readers_and_previous_runs(spark, tmp_path):
    make_count_table(spark, tmp_path).merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
    previous_run_paths = list(tmp_path.iterdir())
    table = make_count_table(spark, tmp_path)
    for total in (2, 3, 4):
        table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
        pre_compaction_df = table.read()
        table.compact()
        assert dict(pre_compaction_df.collect()) == read_counts(table) == {"a": total}
    assert all(map(Path.exists, previous_run_paths))
