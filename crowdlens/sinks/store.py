"""The store: a directory containing the post and profile tables."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators.merging import (
    POST_RULE,
    PROFILE_RULE,
    arrival_key,
    with_arrival,
)
from crowdlens.schemas import POST, PROFILE
from crowdlens.session import run_concurrently
from crowdlens.sinks.tables import MergedTable
from crowdlens.sinks.tag_index import write_tag_index
from crowdlens.sources.dataset import Dataset

POST_TABLE = "raw_posts"
PROFILE_TABLE = "user_profiles"


def register_views(posts_df: DataFrame, profiles_df: DataFrame) -> None:
    """Register the DataFrames as the temporary views `raw_posts` and `user_profiles`."""
    posts_df.createOrReplaceTempView(POST_TABLE)
    profiles_df.createOrReplaceTempView(PROFILE_TABLE)


class PostTable(MergedTable):
    """The post table, with a tag index and Parquet Bloom filters on `author`."""

    file_options = {
        "parquet.bloom.filter.enabled#author": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number#author": "10",
    }

    def index(self, path: str) -> None:
        write_tag_index(self.spark, path)


class Store:
    """The post and profile tables under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.post_table = PostTable(spark, f"{self.folder}/{POST_TABLE}", POST_RULE)
        self.profile_table = MergedTable(
            spark, f"{self.folder}/{PROFILE_TABLE}", PROFILE_RULE
        )

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "Store":
        """Open a store, raising if neither table exists so that a bad path is not read as empty."""
        store = cls(spark, folder)
        if not (store.post_table.exists() or store.profile_table.exists()):
            raise FileNotFoundError(f"there is no post or profile table in {folder}")
        return store

    def create_from(self, dataset: Dataset) -> None:
        """Create any missing tables, seeded from the dataset's stored tables where available."""
        run_concurrently(
            self.spark,
            lambda: self.create_posts(dataset.read_or_empty("stored_posts")),
            lambda: self.create_profiles(dataset.read_or_empty("stored_profiles")),
        )

    def create_posts(self, seed_df: DataFrame | None = None) -> None:
        """Create the post table if it does not exist, either empty or from `seed_df`."""
        self.post_table.create(_with_earliest_arrival(seed_df))

    def create_profiles(self, seed_df: DataFrame | None = None) -> None:
        """Create the profile table if it does not exist, either empty or from `seed_df`."""
        self.profile_table.create(_with_earliest_arrival(seed_df))

    def compact(self) -> None:
        """Compact both tables now, without waiting for the auto-compaction threshold."""
        run_concurrently(
            self.spark, self.post_table.compact, self.profile_table.compact
        )

    def posts(self) -> DataFrame:
        """Return the current posts, without the arrival-order columns."""
        return self.post_table.read().select(*POST.names)

    def profiles(self) -> DataFrame:
        """Return the current profiles, without the arrival-order columns."""
        return self.profile_table.read().select(*PROFILE.names)


def _with_earliest_arrival(df: DataFrame | None) -> DataFrame | None:
    return None if df is None else with_arrival(df, arrival_key())
