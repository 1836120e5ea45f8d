"""DataFrame helpers shared by the corpus operators."""

import string
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize_as_table, overridden

# Assumes a few fixed-width columns per row, which amounts to tens of megabytes in memory.
MAX_BROADCAST_ROWS = 500_000


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is much faster than `translate` and gives the same result for ASCII-only text.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_identity(key: str, text: str) -> Column:
    """Build a composite id that tolerates duplicate or null keys. It sorts by key, nulls last."""
    return struct(
        col(key).isNull().alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    )


def low_footprint_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that cleans up shuffle files after each query and caps Arrow batch size."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    return overridden(spark, settings)


def write_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result without accumulating shuffle files and buffers."""
    with low_footprint_execution(df.sparkSession):
        return materialize_as_table(df)


def join_by_lookup_size(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast-join a narrow lookup if it is small enough, else use a skew-safe shuffle join."""
    lookup = materialize_as_table(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return join_lookup(df, lookup, [key], how)
