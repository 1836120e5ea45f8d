"""Test that feed consumer results are independent of batching, message order and restarts."""

import json
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crowdlens.plans.common import flatten_columns
from crowdlens.session import overridden
from crowdlens.sinks.commits import CommitFolder
from crowdlens.sinks.tables import MergedTable
from crowdlens.sources.dataset import Dataset
from crowdlens.streaming.authors import AuthorSessions, AuthorTotals
from crowdlens.streaming.posts import InfluencerPosts, NewPosts, PostMirror, ViralAlerts
from crowdlens.streaming.windows import HourlyVolume, TrendingTags
from tests.support import (
    assert_matches_reference_sql,
    time_at,
    column,
    run_reference_sql,
    add_input_file,
    post,
    records,
    read_table_rows,
)

CONSUMERS = {
    "stream_log_to_table": (PostMirror, "stored_posts"),
    "stream_influencer_posts": (InfluencerPosts, "stored_profiles"),
    "stream_viral_alerts": (ViralAlerts,),
    "stream_hourly_volume": (HourlyVolume,),
    "stream_trending_tags": (TrendingTags,),
    "stream_author_totals": (AuthorTotals,),
    "stream_author_sessions": (AuthorSessions,),
}


def make_message(offset: int, post_id: str, **overrides) -> dict:
    payload = json.dumps(post(post_id, **overrides), default=lambda ts: ts.isoformat())
    metadata = {
        "partition_id": 0,
        "msg_offset": offset,
        "sent_at": time_at(seconds=offset),
    }
    return {"topic": "posts", "msg_value": payload.encode(), **metadata}


def deliver_messages(consumer, data_dir: Path, messages: list[dict]):
    add_input_file(data_dir, "message_log", messages)
    return consumer.catch_up(Dataset(consumer.spark, data_dir).stream("message_log"))


def uncommit_last_batch(consumer) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(consumer.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def consume_out_of_order(
    spark, data_dir: str, work_dir: Path, consumer_cls, *required_tables: str
):
    """Deliver the log in random order as three batches, replaying the second."""
    make_consumer = partial(
        consumer_cls,
        spark,
        work_dir / "out",
        *map(Dataset(spark, data_dir).read, required_tables),
    )
    messages = read_table_rows(data_dir, "message_log")
    random.Random(2).shuffle(messages)
    deliver_messages(make_consumer(), work_dir, messages[0::3])
    deliver_messages(make_consumer(), work_dir, messages[1::3])
    uncommit_last_batch(make_consumer())
    return deliver_messages(make_consumer(), work_dir, messages[2::3])


@pytest.mark.parametrize("name", CONSUMERS)
def test_out_of_order_messages_and_restarts_do_not_change_result(
    spark, awkward_dir, tmp_path, name
):
    result_df = consume_out_of_order(spark, awkward_dir, tmp_path, *CONSUMERS[name])
    assert_matches_reference_sql(flatten_columns(result_df), name, awkward_dir)


@pytest.mark.parametrize("name", ["stream_trending_tags", "stream_author_totals"])
def test_recovers_from_crash_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    [consumer_cls] = CONSUMERS[name]
    messages = read_table_rows(awkward_dir, "message_log")
    deliver_messages(consumer_cls(spark, tmp_path / "out"), tmp_path, messages[0::2])
    original_commit = CommitFolder.commit
    commit_results = []

    def fail_after_first_commit(*args):
        if commit_results:
            raise OSError("disk full")
        commit_results.append(original_commit(*args))
        return commit_results[0]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(CommitFolder, "commit", fail_after_first_commit)
        deliver_messages(
            consumer_cls(spark, tmp_path / "out"), tmp_path, messages[1::2]
        )
    assert_matches_reference_sql(
        deliver_messages(consumer_cls(spark, tmp_path / "out"), tmp_path, []),
        name,
        awkward_dir,
    )


def test_new_posts_are_emitted_once_and_match_logged_messages(
    spark, awkward_dir, tmp_path
):
    emitted = records(
        consume_out_of_order(spark, awkward_dir, tmp_path, NewPosts, "stored_posts")
    )
    expected_ids = run_reference_sql("stream_new_posts", awkward_dir)["id"].to_pylist()
    assert sorted(row["id"] for row in emitted) == sorted(expected_ids)
    logged = (
        run_reference_sql("logged_posts", awkward_dir)
        .select(NewPosts.RECORD.names)
        .to_pylist()
    )
    assert all(row in logged for row in emitted)


def test_emitted_post_is_never_updated(spark, empty_dir, tmp_path):
    consumer = NewPosts(
        spark, tmp_path / "out", Dataset(spark, empty_dir).read("stored_posts")
    )
    deliver_messages(consumer, tmp_path, [make_message(5, "a", title="met first")])
    result_df = deliver_messages(
        consumer, tmp_path, [make_message(1, "a", title="sent first")]
    )
    assert column(result_df, "title") == ["met first"]


def test_new_posts_are_written_exactly_once_across_batches(spark, tmp_path):
    add_input_file(tmp_path, "stored_posts", [post("0")])
    dataset = Dataset(spark, tmp_path)
    make_consumer = partial(
        NewPosts, spark, tmp_path / "out", dataset.read("stored_posts")
    )
    for offset in range(20):
        add_input_file(
            tmp_path,
            "message_log",
            [make_message(offset, str(offset)), make_message(100 + offset, "1")],
        )
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        make_consumer().catch_up(dataset.stream("message_log", files_per_batch=1))
    uncommit_last_batch(make_consumer())
    deliver_messages(
        make_consumer(),
        tmp_path,
        [make_message(50, "0"), make_message(51, "19"), make_message(52, "20")],
    )
    written_ids = pq.read_table(tmp_path / "out/new_posts")["id"].to_pylist()
    assert sorted(map(int, written_ids)) == list(range(1, 21))


@pytest.mark.parametrize("name", ["stream_trending_tags", "stream_author_totals"])
def test_compaction_does_not_change_result(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    make_compacting_table = partial(MergedTable, compact_after=0)
    monkeypatch.setattr(
        "crowdlens.streaming.consumer.MergedTable", make_compacting_table
    )
    result_df = consume_out_of_order(spark, awkward_dir, tmp_path, *CONSUMERS[name])
    assert list(tmp_path.glob("out/ledger/*-snapshot-*"))
    assert_matches_reference_sql(result_df, name, awkward_dir)


def test_score_updates_and_new_posts_are_applied_incrementally(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(AuthorTotals, "_recount")
    consumer = AuthorTotals(spark, tmp_path / "out")
    deliver_messages(
        consumer,
        tmp_path,
        [make_message(1, "a", score=5), make_message(2, "b", score=7)],
    )
    second_batch = [
        make_message(3, "a", score=2),
        make_message(4, "c", score=1, created_at=time_at(days=1)),
    ]
    [totals] = records(deliver_messages(consumer, tmp_path, second_batch))
    assert (totals["post_count"], totals["total_engagement"]) == (3, 10)
    assert (totals["first_seen"], totals["last_seen"]) == (time_at(), time_at(days=1))


def test_late_post_merges_two_sessions(spark, tmp_path):
    consumer = AuthorSessions(spark, tmp_path / "out")
    first_batch = [
        make_message(1, "a"),
        make_message(2, "b", created_at=time_at(minutes=60)),
    ]
    assert column(deliver_messages(consumer, tmp_path, first_batch), "posts") == [1, 1]
    [session] = records(
        deliver_messages(
            consumer, tmp_path, [make_message(3, "c", created_at=time_at(minutes=30))]
        )
    )
    assert (session["session_end"], session["posts"]) == (time_at(minutes=60), 3)


def test_late_first_message_reassigns_post_to_original_author(spark, tmp_path):
    consumer = AuthorTotals(spark, tmp_path / "out")
    deliver_messages(
        consumer, tmp_path, [make_message(9, "a", author="renamed", score=50)]
    )
    [totals] = records(
        deliver_messages(
            consumer, tmp_path, [make_message(1, "a", author="ann", score=2)]
        )
    )
    assert (totals["username"], totals["post_count"], totals["total_engagement"]) == (
        "ann",
        1,
        50,
    )


def test_post_mirror_retains_rejected_messages(spark, tmp_path):
    consumer = PostMirror(spark, tmp_path / "out")
    # The second payload is deliberately corrupted for this test.
    messages = [make_message(1, "a"), make_message(2, "b") | {"msg_value": b"\xff{"}]
    assert column(deliver_messages(consumer, tmp_path, messages), "id") == ["a"]
    [rejected] = records(consumer.rejects())
    assert (rejected["msg_offset"], rejected["msg_value"]) == (2, b"\xff{")
