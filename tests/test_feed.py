"""Tests for publishing and replaying the post feed."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from crowdlens.jobs.replay import replay
from crowdlens.operators.messages import (
    accepted_posts,
    encode_posts,
    log_order,
    topic_sizes,
)
from crowdlens.operators.posts import with_tags
from crowdlens.plans.feed import stream_post_feed
from crowdlens.schemas import FETCHED_POST, MESSAGE
from crowdlens.session import overridden
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.feeds import (
    BatchIdentity,
    FolderFeed,
    KafkaFeed,
    from_kafka_records,
    open_feed,
    to_kafka_records,
)
from crowdlens.streaming.feed import publish_posts
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    measure_shuffle_bytes,
    column,
    run_reference_sql,
    make_df,
    add_input_file,
    make_incompressible_text,
    post,
    records,
    read_table_rows,
)

FIELDS = "id source author title body url score num_comments created_at fetched_at tags".split()


def expected_value(tagged_post: dict) -> dict:
    value = {name: tagged_post[name] for name in FIELDS}
    for name in ("created_at", "fetched_at"):
        value[name] = (
            f"{tagged_post[name]:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".") + "Z"
        )
    return value | (
        {"subreddit": tagged_post["subreddit"]} if tagged_post["subreddit"] else {}
    )


def test_every_fetched_row_becomes_one_message(spark, data_dir):
    tagged = {
        (row["cycle_id"], row["seq"]): row
        for row in run_reference_sql("tagged_arrivals", data_dir).to_pylist()
        if row["origin"] == "batches"
    }
    fetched = read_table_rows(data_dir, "fetched_posts")
    messages = records(stream_post_feed(spark, data_dir))
    values = [json.loads(message["msg_value"]) for message in messages]
    assert_same_rows(
        values, [expected_value(tagged[r["cycle_id"], r["seq"]]) for r in fetched]
    )
    for message, value in zip(messages, values):
        assert (message["msg_key"], message["field_names"]) == (
            value["id"],
            ",".join(value),
        )
        assert message["tags"] == "; ".join(value["tags"])
        for name in (
            "author",
            "title",
            "score",
            "num_comments",
            "created_at",
            "fetched_at",
        ):
            assert message[name] == value[name]


def test_restarted_stream_publishes_each_new_row_once(spark, tmp_path):
    feed = FolderFeed(str(tmp_path / "feed"))
    for ids in (["a", "a"], [], ["b"]):
        add_input_file(tmp_path, "fetched_posts", [post(post_id) for post_id in ids])
        fetched = Dataset(spark, tmp_path).stream("fetched_posts")
        publish_posts(fetched, feed, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(column(accepted_posts(feed.read(spark)), "id")) == ["a", "a", "b"]
    [size] = records(topic_sizes(feed.read(spark)))
    assert (size["topic"], size["end_offset_total"], size["expired"]) == ("feed", 3, 0)


def test_stream_preserves_arrival_order_across_partitions(spark, tmp_path):
    posts = [post("hot", cycle_id=n // 10, seq=n % 10, score=n) for n in range(200)]
    for start in range(3):
        add_input_file(tmp_path, "fetched_posts", posts[start::3][::-1])
    feed = FolderFeed(f"{tmp_path}/feed")
    fetched = Dataset(spark, tmp_path).stream("fetched_posts")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish_posts(fetched, feed, f"{tmp_path}/checkpoint").awaitTermination()
    published_df = accepted_posts(feed.read(spark)).orderBy(log_order())
    assert column(published_df, "score") == list(range(200))
    assert len(set(column(published_df, "partition_id"))) > 1


def test_publish_order_is_preserved_when_clock_moves_backward(
    spark, tmp_path, monkeypatch
):
    feed = FolderFeed(f"{tmp_path}/feed")
    for score, now_ns in enumerate([9_000_000, 1_000_000]):
        monkeypatch.setattr(
            "crowdlens.sources.feeds.time", Mock(time_ns=lambda: now_ns)
        )
        feed.publish(
            encode_posts(
                with_tags(make_df(spark, FETCHED_POST, [post("a", score=score)]))
            )
        )
    assert column(accepted_posts(feed.read(spark)).orderBy("sent_at"), "score") == [
        0,
        1,
    ]


def make_messages(spark, *arrival_keys: tuple[int, int]):
    fetched = [
        post(f"{cycle}.{seq}", cycle_id=cycle, seq=seq) for cycle, seq in arrival_keys
    ]
    return encode_posts(with_tags(make_df(spark, FETCHED_POST, fetched)))


def test_publish_deduplicates_across_overlapping_batches(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    assert (
        feed.publish(
            make_messages(spark, (-1, 1), (2, 1)), BatchIdentity("crawl", -1, 2)
        )
        == 2
    )
    first_batch_rows = records(feed.read(spark))
    assert (
        feed.publish(
            make_messages(spark, (2, 1), (2, 2), (3, 1)), BatchIdentity("crawl", 2, 3)
        )
        == 2
    )
    assert (
        feed.publish(
            make_messages(spark, (-1, 1), (3, 1)), BatchIdentity("crawl", -1, 3)
        )
        == 0
    )
    assert (
        feed.publish(make_messages(spark, (3, 1)), BatchIdentity("other_crawl", 3, 3))
        == 1
    )
    published_df = feed.read(spark).orderBy(log_order())
    assert column(accepted_posts(published_df), "id") == [
        "-1.1",
        "2.1",
        "2.2",
        "3.1",
        "3.1",
    ]
    assert_same_rows(records(published_df)[:2], first_batch_rows)


def test_retry_does_not_shuffle_already_published_messages(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    batch = BatchIdentity("crawl", 1, 1)
    fetched = [
        post(str(seq), seq=seq, url=make_incompressible_text(seq, 5000))
        for seq in range(201)
    ]
    messages = encode_posts(with_tags(make_df(spark, FETCHED_POST, fetched)))
    assert feed.publish(messages.filter("arrival[1] < 200"), batch) == 200
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(spark, lambda: feed.publish(messages, batch))
            < 100_000
        )
    published_df = accepted_posts(feed.read(spark)).orderBy(log_order())
    assert column(published_df, "id") == [row["id"] for row in fetched]


def test_failed_publish_leaves_no_partial_output_and_can_be_retried(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    batch = BatchIdentity("crawl", 1, 1)
    messages = make_messages(spark, *((1, seq) for seq in range(50))).repartition(4)
    fail_on_last_row = when(col("arrival")[1] == 49, raise_error("lost")).otherwise(b"")
    with pytest.raises(Exception, match="lost"):
        feed.publish(messages.withColumn("msg_value", fail_on_last_row), batch)
    assert feed.read(spark).isEmpty() and not list(tmp_path.glob("feed/_staged*"))
    assert feed.publish(messages, batch) == feed.read(spark).count() == 50


def test_retried_micro_batch_is_not_republished(spark, tmp_path):
    class CrashAfterPublishFeed(FolderFeed):
        def publish(self, messages, batch=None):
            super().publish(messages, batch)
            raise OSError("power cut")

    add_input_file(tmp_path, "fetched_posts", [post("a"), post("a")])
    fetched = Dataset(spark, tmp_path).stream("fetched_posts")
    feed_dir = f"{tmp_path}/feed"
    with pytest.raises(Exception, match="power cut"):
        publish_posts(
            fetched, CrashAfterPublishFeed(feed_dir), f"{tmp_path}/log"
        ).awaitTermination()
    add_input_file(tmp_path, "fetched_posts", [post("a")])
    publish_posts(fetched, FolderFeed(feed_dir), f"{tmp_path}/log").awaitTermination()
    assert FolderFeed(feed_dir).read(spark).count() == 3


def test_kafka_publish_skips_messages_with_receipts(spark, tmp_path, monkeypatch):
    sent_keys = []
    monkeypatch.setattr(
        KafkaFeed, "send", lambda _, df: sent_keys.extend(column(df, "msg_key"))
    )
    feed = open_feed("kafka://one:9092/posts", receipts=f"{tmp_path}/receipts")
    assert feed.publish(make_messages(spark, (1, 1)), BatchIdentity("crawl", 1, 1)) == 1
    assert (
        feed.publish(make_messages(spark, (1, 1), (1, 2)), BatchIdentity("crawl", 1, 1))
        == 1
    )
    assert sent_keys == [b"1.1", b"1.2"]


def test_publish_rejects_streaming_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="only the files of the stream"):
        FolderFeed(str(tmp_path)).publish(
            encode_posts(with_tags(make_df(spark, FETCHED_POST, [])))
        )


def test_kafka_records_preserve_arrival_order_per_key(spark):
    posts = [post("a", seq=seq, score=seq) for seq in (3, 1, 4, 2)]
    kafka_df = to_kafka_records(
        encode_posts(with_tags(make_df(spark, FETCHED_POST, posts)))
    )
    assert [json.loads(value)["score"] for value in column(kafka_df, "value")] == [
        1,
        2,
        3,
        4,
    ]


def test_stream_does_not_start_without_destination(spark, awkward_dir, tmp_path):
    fetched = Dataset(spark, awkward_dir).stream("fetched_posts")
    assert publish_posts(fetched, open_feed(""), str(tmp_path / "checkpoint")) is None
    assert not list(tmp_path.iterdir())


def test_replay_preserves_raw_bytes_of_rejected_messages(spark, awkward_dir, tmp_path):
    payloads = {
        row["msg_offset"]: row["msg_value"]
        for row in read_table_rows(awkward_dir, "message_log")
    }
    feed = FolderFeed(f"{awkward_dir}/message_log.parquet")
    rejected = records(
        replay(spark, feed, str(tmp_path / "out")).filter("not accepted")
    )
    assert rejected and all(
        row["msg_value"] == payloads[row["msg_offset"]] for row in rejected
    )


def test_replay_with_limit_returns_first_messages(spark, awkward_dir, tmp_path):
    sort_cols = ["partition_id", "msg_offset"]
    positions = sorted(
        [row[name] for name in sort_cols]
        for row in read_table_rows(awkward_dir, "message_log")
    )
    feed = FolderFeed(f"{awkward_dir}/message_log.parquet")
    replayed = records(replay(spark, feed, str(tmp_path / "out"), limit=3))
    assert (
        sorted([row[name] for name in sort_cols] for row in replayed) == positions[:3]
    )


def test_replay_of_missing_feed_is_empty(spark, tmp_path):
    assert replay(
        spark, FolderFeed(str(tmp_path / "none")), str(tmp_path / "out")
    ).isEmpty()


def test_open_feed_parses_uris():
    assert open_feed("kafka://one:9092,two:9092/posts") == KafkaFeed(
        "one:9092,two:9092", "posts"
    )
    assert open_feed("hdfs:///feed") == FolderFeed("hdfs:///feed")
    with pytest.raises(ValueError):
        open_feed("kafka://one:9092")


def test_posts_round_trip_through_kafka_records(spark):
    tagged = with_tags(make_df(spark, FETCHED_POST, [post("a", title="Rust é")]))
    [sent] = records(to_kafka_records(encode_posts(tagged)))
    kafka_schema = """key binary, value binary, topic string,
        partition int, offset long, timestamp timestamp"""
    consumer_record = sent | {
        "topic": "posts",
        "partition": 2,
        "offset": 7,
        "timestamp": BASE_TIME,
    }
    messages = from_kafka_records(make_df(spark, kafka_schema, [consumer_record]))
    assert messages.schema == MESSAGE
    [received] = records(accepted_posts(messages))
    assert (sent["key"], received["title"], received["tags"]) == (
        b"a",
        "Rust é",
        ["rust"],
    )
