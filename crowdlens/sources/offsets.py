"""Per-partition offset ranges for feeds.

There is one range per partition, and a folder feed has no more partitions than files, so ranges are
kept on the driver as Python values, like the file lists and Kafka offsets Spark uses for planning.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each partition ID to its offset range. Omitted partitions select no offsets.
Ranges = Mapping[int, range]

_MAX_FILTER_TERMS = 64


def get_offset_ranges(messages_df: DataFrame) -> Ranges:
    """Return each partition's [min, max + 1) offset range without reading keys or values."""
    bounds_df = messages_df.groupBy("partition_id").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    return {
        partition: range(first, last + 1)
        for partition, first, last in sorted(bounds_df.collect())
    }


def clip_ranges(
    ranges: Ranges, starts: Mapping[int, int], ends: Mapping[int, int]
) -> Ranges:
    """Clip each range to its partition's [start, end) bounds, if any, and drop empty ranges."""
    clipped = {
        partition: range(
            max(offsets.start, starts.get(partition, offsets.start)),
            min(offsets.stop, ends.get(partition, offsets.stop)),
        )
        for partition, offsets in ranges.items()
    }
    return {partition: offsets for partition, offsets in clipped.items() if offsets}


def take_first_offsets(ranges: Ranges, count: int) -> Ranges:
    """Return ranges covering the first `count` offsets, in partition order."""
    selected = {}
    for partition in sorted(ranges):
        if offsets := ranges[partition][:count]:
            selected[partition], count = offsets, count - len(offsets)
    return selected


def build_partition_table(spark: SparkSession, **columns: Iterable[int]) -> DataFrame:
    """Create a DataFrame from the given integer columns."""
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def filter_by_offset_ranges(messages_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Filter messages to the offset ranges, using predicate pushdown to skip files and pages.

    With many ranges, adjacent partitions share a wider predicate and a join drops the extra rows.
    """
    partitions, predicates = sorted(ranges), []
    chunk_size = 1 + len(partitions) // _MAX_FILTER_TERMS
    for i in range(0, len(partitions), chunk_size):
        chunk = partitions[i : i + chunk_size]
        start = min(ranges[p].start for p in chunk)
        stop = max(ranges[p].stop for p in chunk)
        predicates.append(
            f"partition_id >= {chunk[0]} AND partition_id <= {chunk[-1]}"
            f" AND msg_offset >= {start} AND msg_offset < {stop}"
        )
    candidates_df = messages_df.filter(" OR ".join(predicates) or "false")
    if chunk_size == 1:
        return candidates_df
    bounds_df = build_partition_table(
        messages_df.sparkSession,
        partition_id=iter(ranges),
        start=(offsets.start for offsets in ranges.values()),
        stop=(offsets.stop for offsets in ranges.values()),
    )
    matched_df = candidates_df.join(bounds_df, "partition_id").filter(
        "msg_offset >= start AND msg_offset < stop"
    )
    return matched_df.select(*messages_df.columns)
