"""Read and write Parquet directories as bucketed, sorted tables for shuffle-free joins.

Spark gets bucketing metadata only from its catalog. Each directory stores its bucket count in a
marker file and is registered as an external table only while it is being written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdlens.files import Location

_BUCKET_BYTES = 256 * 2**20
_COUNT_MARKER = "_buckets-"


def choose_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Choose a bucket count for a table of `size_bytes`, capped by the session's limits.

    Rounds up to a power of two so that the count rarely changes as the table grows.
    """
    target_count = max(
        spark.sparkContext.defaultParallelism, size_bytes // _BUCKET_BYTES
    )
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(
        2 ** (target_count - 1).bit_length(),
        *(int(spark.conf.get(key)) for key in limit_keys),
    )


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the directory's bucket count, or None if it is not bucketed."""
    return Location(spark, path).number_after(_COUNT_MARKER)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int, **options: str
) -> None:
    """Write `df` to a new directory, with one file per bucket if its partitioning matches."""
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = df.write.bucketBy(buckets, *keys).sortBy(*keys).options(**options)
        writer.saveAsTable(
            table_name, format="parquet", path=Location(spark, path).qualified()
        )
    Location(spark, f"{path}/{_COUNT_MARKER}{buckets}").create_empty_file()


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`, exposing its partitioning to the planner."""
    key_columns = ", ".join(f"`{key}`" for key in keys)
    bucket_spec = (
        f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": Location(spark, path).qualified()},
        )
        return spark.table(table_name)
