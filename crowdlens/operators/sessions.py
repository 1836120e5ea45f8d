"""Gap-based sessionisation of activity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from crowdlens.functions.times import micros_between, period_number


def merge_sessions(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each group's intervals that are at most `gap` microseconds apart, summing their posts.

    Input and output both have session_start, session_end and posts, so the result can be merged
    incrementally with earlier or later intervals.

    Intervals that start in the same time bucket of width `gap` always share a session, so they are
    pre-aggregated before the shuffle. The window then sees one row per bucket, even for hot keys.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("posts").alias("posts"),
    ]
    buckets = intervals.groupBy(
        *keys, period_number("session_start", gap).alias("cell")
    ).agg(*aggregations)
    window = Window.partitionBy(*keys).orderBy("cell")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_break", micros_between(previous_end, "session_start") > gap
        )
        .withColumn("session", count_if("after_break").over(window))
        .groupBy(*keys, "session")
        .agg(*aggregations)
        .drop("session")
    )
