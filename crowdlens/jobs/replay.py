"""Replay a feed, either all at once or in incremental batches that resume from saved offsets."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crowdlens.functions.columns import integer_divide
from crowdlens.operators.messages import decode_messages
from crowdlens.schemas import BOOLEAN, LONG, MESSAGE, POST, schema
from crowdlens.sinks.commits import Commit, CommitFolder
from crowdlens.sources.feeds import Feed
from crowdlens.sources.offsets import (
    Ranges,
    get_offset_ranges,
    take_first_offsets,
    clip_ranges,
    build_partition_table,
)

Offsets = Mapping[int, int]

DECODED_SCHEMA = schema(*MESSAGE, *schema(accepted=BOOLEAN), *POST)
POSITIONS_SCHEMA = schema(partition_id=LONG, next_offset=LONG, offsets_left=LONG)

# Each counting pass of the search for the nth message narrows the offset range by this factor.
_OFFSET_SEARCH_BUCKETS = 4096


def _find_end_offset(
    spark: SparkSession, feed: Feed, partition: int, offsets: range, count: int
) -> int:
    """Return the offset just past the first `count` messages of a range with at least that many."""
    while len(offsets) > 1:
        width = -(-len(offsets) // _OFFSET_SEARCH_BUCKETS)
        bucket = integer_divide(col("msg_offset") - offsets.start, lit(width))
        bucket_counts = feed.read(spark, {partition: offsets}).groupBy(bucket).count()
        for index, bucket_count in sorted(bucket_counts.collect()):
            if bucket_count >= count:
                offsets = offsets[index * width : (index + 1) * width]
                break
            count -= bucket_count
        else:
            raise LookupError(
                f"messages of partition {partition} expired while they were counted"
            )
    return offsets.stop


def limit_offset_ranges(
    spark: SparkSession, feed: Feed, ranges: Ranges, limit: int
) -> Ranges:
    """Truncate the ranges to their first `limit` messages, ordered by partition and then offset.

    Offsets may have gaps, so the scanned span grows until it holds enough messages, and the excess
    is then trimmed. Messages are never sorted or collected, so the limit can be arbitrarily large.
    """
    span = limit
    while True:
        scanned_ranges = take_first_offsets(ranges, span)
        counts = dict(
            feed.read(spark, scanned_ranges).groupBy("partition_id").count().collect()
        )
        if sum(counts.values()) >= limit or scanned_ranges == ranges:
            break
        span *= 8
    limited_ranges = {}
    for partition, count in sorted(counts.items()):
        offsets = scanned_ranges[partition]
        if count <= limit:
            limited_ranges[partition] = offsets
        elif limit > 0:
            limited_ranges[partition] = range(
                offsets.start, _find_end_offset(spark, feed, partition, offsets, limit)
            )
        limit -= count
    return limited_ranges


def _decode_to_parquet(
    spark: SparkSession,
    feed: Feed,
    ranges: Ranges | None,
    limit: int | None,
    output_dir: str,
) -> DataFrame:
    if limit is not None:
        if limit < 0:
            raise ValueError(f"cannot read {limit} messages")
        ranges = limit_offset_ranges(spark, feed, ranges, limit)
    rejected_value = when(~col("accepted"), col("msg_value"))
    decoded = decode_messages(feed.read(spark, ranges)).withColumn(
        "msg_value", rejected_value
    )
    decoded.write.partitionBy("accepted").parquet(output_dir)
    return spark.read.schema(DECODED_SCHEMA).parquet(output_dir)


def replay(
    spark: SparkSession,
    feed: Feed,
    output_dir: str,
    limit: int | None = None,
    starts: Offsets | None = None,
    ends: Offsets | None = None,
) -> DataFrame:
    """Decode a feed up to its current end into a new directory, fetching only requested offsets.

    `starts` (inclusive) and `ends` (exclusive) are optional per-partition offset bounds. `limit`
    keeps only the first messages within them, ordered by partition and offset. Posts go to
    `accepted=true`. Other messages go to `accepted=false` with their raw bytes.
    """
    read_all = limit is None and not starts and not ends
    ranges = (
        None if read_all else clip_ranges(feed.extents(spark), starts or {}, ends or {})
    )
    return _decode_to_parquet(spark, feed, ranges, limit, output_dir)


class FeedBatch(NamedTuple):
    """A batch's 1-based number, decoded messages, and next offsets (`POSITIONS_SCHEMA`)."""

    number: int
    messages: DataFrame
    positions: DataFrame


class FeedReader:
    """Consumes a feed in batches, storing them in a directory along with the consumer offsets.

    A batch and its offsets are committed atomically. A failed read therefore writes neither, and
    every message is delivered exactly once, unless a read explicitly seeks to an earlier offset.
    """

    def __init__(self, spark: SparkSession, feed: Feed, output_dir: str):
        self.spark = spark
        self.feed = feed
        self.folder = CommitFolder(spark, output_dir)

    def read(
        self,
        limit: int | None = None,
        starts: Offsets | None = None,
        ends: Offsets | None = None,
    ) -> FeedBatch:
        """Read the next batch, with the same options as `replay`. `starts` overrides saved offsets."""
        extents = self.feed.extents(self.spark)
        start_offsets = self.positions() | dict(starts or {})

        def write_batch(path: str) -> None:
            ranges = clip_ranges(extents, start_offsets, ends or {})
            messages = _decode_to_parquet(
                self.spark, self.feed, ranges, limit, f"{path}/messages"
            )
            next_offsets = {
                partition: offsets.start for partition, offsets in extents.items()
            } | start_offsets
            next_offsets |= {
                partition: offsets.stop
                for partition, offsets in get_offset_ranges(messages).items()
            }
            unread_ranges = clip_ranges(extents, next_offsets, {})
            positions_df = build_partition_table(
                self.spark,
                partition_id=iter(next_offsets),
                next_offset=next_offsets.values(),
                offsets_left=(
                    len(unread_ranges.get(partition, ())) for partition in next_offsets
                ),
            )
            positions_df.coalesce(1).write.parquet(f"{path}/positions")

        return self._portion(self.folder.commit("portion", write_batch))

    def positions(self) -> dict[int, int]:
        """Return the next offset to read for each partition seen so far."""
        latest = [
            self._portion(commit).positions for commit in self.folder.commits()[-1:]
        ]
        return {
            row.partition_id: row.next_offset for df in latest for row in df.collect()
        }

    def portions(self) -> list[FeedBatch]:
        """Return all committed batches, oldest first."""
        return [self._portion(commit) for commit in self.folder.commits()]

    def _portion(self, commit: Commit) -> FeedBatch:
        return FeedBatch(
            commit.number,
            self.spark.read.schema(DECODED_SCHEMA).parquet(f"{commit.path}/messages"),
            self.spark.read.schema(POSITIONS_SCHEMA).parquet(
                f"{commit.path}/positions"
            ),
        )
