"""Co-occurrence counts for pairs of items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import ColumnOrName

# Maximum number of items on each side when a row is exploded into pairs.
_TILE_SIZE = 64


def count_co_occurrences(df: DataFrame, items: ColumnOrName) -> DataFrame:
    """Count the rows containing each pair of non-null items `a` < `b`, as `together`.

    Short arrays are exploded in place and partially aggregated before the shuffle. Long arrays are
    first split into tiles and repartitioned, so no single task does the whole quadratic expansion.
    """
    sorted_items = sort_array(distinct_elements(items)).alias("items")
    is_short = array_size(items) <= _TILE_SIZE
    # A long array may contain only nulls, and `sequence` cannot produce an empty range.
    size = greatest(F.size("items"), lit(1))

    def slice_tile(start_col: str) -> Column:
        return F.slice("items", col(start_col), _TILE_SIZE)

    short_df = (
        df.filter(is_short)
        .select(sorted_items)
        .select("items", "items")
        .toDF("left", "right")
    )
    tiled_df = (
        df.filter(~is_short)
        .select(sorted_items)
        .withColumn("row", explode(sequence(lit(1), size, lit(_TILE_SIZE))))
        .withColumn("column", explode(sequence("row", size, lit(_TILE_SIZE))))
        .select(slice_tile("row").alias("left"), slice_tile("column").alias("right"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "left", "right")
    )
    return (
        short_df.union(tiled_df)
        .select(explode("left").alias("a"), "right")
        .select("a", explode("right").alias("b"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )


def to_directed_edges(
    pairs: DataFrame, a_col: str = "a", b_col: str = "b"
) -> DataFrame:
    """Expand each undirected pair into two `src` to `dst` edges, keeping the other columns."""

    def make_edge(src_col: str, dst_col: str) -> Column:
        return struct(col(src_col).alias("src"), col(dst_col).alias("dst"))

    other_cols = [name for name in pairs.columns if name not in (a_col, b_col)]
    return pairs.select(
        inline(array(make_edge(a_col, b_col), make_edge(b_col, a_col))), *other_cols
    )
