"""Defaults and output formatting helpers shared by several queries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructField

from crowdlens.functions.columns import joined, null_to_zero
from crowdlens.functions.scores import engagement
from crowdlens.operators.ingest import HACKER_NEWS, REDDIT
from crowdlens.operators.signals import signal_columns
from crowdlens.session import new_scratch_folder
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE, Store
from crowdlens.sources.added import AddedSource
from crowdlens.sources.dataset import Dataset

ROW_KEY = ["table_name", "source", "row_key"]


def or_now(as_of: datetime | None) -> datetime:
    """Return the reference time for age calculations: `as_of`, or else the current UTC time."""
    return as_of or datetime.now(UTC)


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten arrays to strings, `signals` to standard signal columns and other maps to JSON."""

    def flatten_field(field: StructField) -> list[Column]:
        if isinstance(field.dataType, ArrayType):
            return [joined(field.name).alias(field.name)]
        if not isinstance(field.dataType, MapType):
            return [col(field.name)]
        if field.name == "signals":
            return signal_columns()
        return [to_json(field.name).alias(field.name)]

    return df.select(
        *(column for field in df.schema for column in flatten_field(field))
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create a store in a new scratch directory."""
    return Store(spark, new_scratch_folder(spark, "store"))


def load_archive_source(archive: Dataset) -> AddedSource:
    """Wrap an archive's fetched posts as an additional source, excluding Hacker News and Reddit."""
    return AddedSource(
        archive, f"source NOT IN ('{HACKER_NEWS}', '{REDDIT}')", is_over=True
    )


def row_key_columns(table_name: str, key_col: str, keywords_col: str) -> list[Column]:
    """Return the leading columns of a result that combines post and profile rows."""
    return [
        lit(table_name).alias("table_name"),
        col("source"),
        col(key_col).alias("row_key"),
        joined(keywords_col).alias("keywords"),
    ]


def union_table_rows(
    posts: DataFrame, profiles: DataFrame, *shared_cols: str
) -> DataFrame:
    """Union post and profile rows with their engagement, timestamps and any `shared_cols`."""
    post_rows = posts.select(
        *row_key_columns(POST_TABLE, "id", "tags"),
        engagement().alias("engagement"),
        col("created_at").alias("first_at"),
        col("fetched_at").alias("refreshed_at"),
        *shared_cols,
    )
    profile_key_cols = row_key_columns(PROFILE_TABLE, "username", "top_keywords")
    return post_rows.union(
        profiles.select(
            *profile_key_cols,
            null_to_zero("total_engagement"),
            "first_seen",
            "updated_at",
            *shared_cols,
        )
    )
