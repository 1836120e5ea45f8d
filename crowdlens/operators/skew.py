"""Skew-resistant joins, rankings and running aggregates that stay parallel on hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName, null_to_zero, integer_divide
from crowdlens.session import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions. AQE only splits a join that has its own shuffle on both sides and
    whose partitioning is not reused downstream, which excludes the common case of a lookup
    aggregated by the same keys. Adding the keys' hash as a join key forces a dedicated shuffle.

    Defaults to a left join, so a bad size estimate can never cause `df` to be broadcast.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit before the shuffle too, so a task sends at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1. The global window sees only those rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over each row's preceding rows in its group, ascending by `order_by`.

    `sums` defines running totals, which start at 0. `latest` defines columns that hold the last
    preceding non-null value, equivalent to `lag` for a non-nullable column.

    A plain window would sort a hot key in a single task. Instead, the data is range-partitioned
    evenly on (keys, order_by) and the window runs within each partition. Only a partition's first
    and last groups can cross a boundary, so the carry-over has at most two rows per partition.
    """
    sums, latest = sums or {}, latest or {}
    group_key = struct(*keys) if keys else lit(0)
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_group": group_key}
        )
    )
    segment_keys = ["_slice", "_group"]

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    boundary_groups = (
        partitioned.groupBy("_slice")
        .agg(array(F.min("_group"), F.max("_group")).alias("ends"))
        .select("_slice", explode("ends").alias("_group"))
    )
    boundary_totals = (
        partitioned.join(broadcast(boundary_groups), segment_keys, "semi")
        .groupBy(*segment_keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
                for name, value in latest.items()
            ),
        )
    )
    carry_window = with_preceding_frame(Window.partitionBy("_group").orderBy("_slice"))
    carry_struct = struct(
        *(F.sum(name).over(carry_window).alias(name) for name in sums),
        *(
            last(name, ignorenulls=True).over(carry_window).alias(name)
            for name in latest
        ),
    )
    carry_over = boundary_totals.select(*segment_keys, carry_struct.alias("_carried"))

    local_window = with_preceding_frame(
        Window.partitionBy(*segment_keys).orderBy(*order_by)
    )
    carry = col("_carried")
    running_columns = {
        name: null_to_zero(F.sum(value).over(local_window)) + null_to_zero(carry[name])
        for name, value in sums.items()
    } | {
        name: coalesce(last(value, ignorenulls=True).over(local_window), carry[name])
        for name, value in latest.items()
    }
    return partitioned.join(broadcast(carry_over), segment_keys, "left").select(
        *df.columns, *(value.alias(name) for name, value in running_columns.items())
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with `frequency`, row count `below` and `group_size`."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    cumulative = with_running_values(
        histogram, keys, [value_col], sums={"below": col("frequency")}
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    return join_lookup(cumulative, group_sizes, keys)


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the exact value at rank ceil(n * percent / 100)."""
    target_rank = integer_divide(col("group_size") * percent + 99, lit(100))
    return F.max(when(col("below") < target_rank, col(value_col)))
