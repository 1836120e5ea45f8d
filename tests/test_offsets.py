"""Tests for reading a feed by offset range and in batches, using synthetic messages."""

import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from crowdlens.jobs.replay import FeedReader, limit_offset_ranges, replay
from crowdlens.operators.messages import POSITION_KEY
from crowdlens.schemas import MESSAGE
from crowdlens.sources.feeds import FolderFeed, KafkaFeed
from tests.support import make_arrow_table, count_scanned_rows

# One partition with contiguous offsets, one with small gaps and one with a huge gap.
OFFSETS = {0: range(100, 2_100), 3: range(7, 3_007, 3), 4: [5, 6, 10**12, 10**12 + 9]}
PARTITION_OFFSETS = [
    (partition, offset) for partition, offsets in OFFSETS.items() for offset in offsets
]


def write_folder_feed(
    folder, name: str, positions: list[tuple[int, int]]
) -> FolderFeed:
    rows = [
        dict(zip(POSITION_KEY, position), msg_value=b"not a post")
        for position in positions
    ]
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(MESSAGE, rows), folder / f"{name}.parquet", row_group_size=100
    )
    return FolderFeed(str(folder))


def collect_positions(messages) -> list[tuple[int, int]]:
    return sorted(messages.select(*POSITION_KEY).collect())


@pytest.fixture
def feed(tmp_path) -> FolderFeed:
    return write_folder_feed(tmp_path / "feed", "first", PARTITION_OFFSETS)


@pytest.mark.parametrize("limit", [0, 3, 2_000, 2_500, 3_003, 10**15])
def test_limit_returns_first_n_messages_despite_offset_gaps(spark, feed, limit):
    ranges = limit_offset_ranges(spark, feed, feed.extents(spark), limit)
    assert collect_positions(feed.read(spark, ranges)) == PARTITION_OFFSETS[:limit]


def test_reads_only_requested_offset_ranges(spark, feed, tmp_path):
    limited_ranges = limit_offset_ranges(spark, feed, feed.extents(spark), 3)
    assert count_scanned_rows(feed.read(spark, limited_ranges)) == 100
    assert (
        count_scanned_rows(feed.read(spark, {0: range(2_050, 2_100), 3: range(10)}))
        == 200
    )
    replayed = replay(
        spark, feed, f"{tmp_path}/out", starts={0: 2_099, 3: 8}, ends={3: 11, 4: 0}
    )
    assert collect_positions(replayed) == [(0, 2_099), (3, 10)]


def test_offset_ranges_are_exact_with_many_partitions(spark, tmp_path):
    feed = write_folder_feed(
        tmp_path, "wide", [(partition, n) for partition in range(500) for n in range(9)]
    )
    ranges = {
        partition: range(partition % 7, partition % 7 + 2)
        for partition in range(0, 500, 2)
    }
    expected = [
        (partition, offset)
        for partition, offsets in ranges.items()
        for offset in offsets
    ]
    assert collect_positions(feed.read(spark, ranges)) == expected


def test_reader_resumes_after_restarts_failures_and_new_messages(spark, feed, tmp_path):
    def make_reader(source=feed) -> FeedReader:
        return FeedReader(spark, source, f"{tmp_path}/reader")

    first = make_reader().read(limit=2_001)
    assert sorted(first.positions.collect()) == [
        (0, 2_100, 0),
        (3, 8, 2_997),
        (4, 5, 10**12 + 5),
    ]
    with pytest.raises(OSError):
        make_reader(Mock(extents=feed.extents, read=Mock(side_effect=OSError))).read()
    new_positions = [(0, 2_100), (9, 0)]
    write_folder_feed(tmp_path / "feed", "second", new_positions)
    assert {row.offsets_left for row in make_reader().read().positions.collect()} == {0}
    assert make_reader().read().messages.isEmpty()
    delivered = [
        pos
        for batch in make_reader().portions()
        for pos in collect_positions(batch.messages)
    ]
    assert sorted(delivered) == sorted(PARTITION_OFFSETS + new_positions)

    replayed = make_reader().read(starts={9: 0})
    assert replayed.messages.select("accepted", "msg_value").collect() == [
        (False, b"not a post")
    ]


def test_kafka_feed_fetches_offsets_and_reads_only_requested_ranges(spark):
    session = Mock()
    feed = KafkaFeed("one:9092", "posts")
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda topic, partition: partition
    client = kafka.clients.consumer.KafkaConsumer.return_value
    client.partitionsFor.return_value = [
        Mock(partition=lambda: 1),
        Mock(partition=lambda: 0),
    ]
    client.beginningOffsets.return_value, client.endOffsets.return_value = [4, 0], [
        9,
        2,
    ]
    assert (
        feed.extents(session) == {0: range(4, 9), 1: range(2)} and client.close.called
    )

    feed.read(session, {0: range(5, 7)})
    options = session.read.load.call_args.kwargs
    actual = [
        json.loads(options[name])
        for name in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert actual == [{"posts": [0]}, {"posts": {"0": 5}}, {"posts": {"0": 7}}]
    assert "subscribe" not in options
