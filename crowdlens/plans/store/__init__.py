"""Queries that maintain, export and search the post and profile tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit

from crowdlens.analytics import lookups
from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.scores import engagement
from crowdlens.jobs import batches
from crowdlens.jobs.questions import run_query, find_posts, find_profiles
from crowdlens.operators.ingest import get_finished_cycle_ids, filter_to_cycles
from crowdlens.operators.merging import post_changes
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.signals import with_parsed_signals
from crowdlens.plans.common import (
    flatten_columns,
    union_table_rows,
    load_archive_source,
    row_key_columns,
    create_scratch_store,
)
from crowdlens.session import materialize, materialize_as_table, new_scratch_folder
from crowdlens.sinks import csv_export
from crowdlens.sinks.database import (
    POST_TABLE_SPEC,
    PROFILE_TABLE_SPEC,
    session_database,
)
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE, Store, register_views
from crowdlens.sinks.tables import MergedTable
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.feeds import FolderFeed

# SQL expressions for the name, source, value and secondary value in each query's result.
_ANSWER_COLUMNS = {
    "table_counts": ("table_name", "string(NULL)", "row_count", "NULL"),
    "posts_by_source": (f"'{POST_TABLE}'", "source", "posts", "NULL"),
    "recent_posts": ("id", "source", "score", "NULL"),
    "top_ai_users": ("username", "source", "ai_score", "tech_score"),
    "high_ai_users": ("username", "source", "ai_score", "influence"),
}


def _flatten_profiles(store: Store) -> DataFrame:
    return flatten_columns(with_parsed_signals(store.profiles()))


def _profiles_with_post_totals(store: Store) -> DataFrame:
    post_totals_df = (
        store.posts()
        .groupBy(col("author").alias("username"), "source")
        .agg(
            count("*").alias("table_posts"),
            F.sum(engagement()).alias("table_engagement"),
        )
    )
    joined_df = _flatten_profiles(store).join(post_totals_df, list(AUTHOR_KEY), "left")
    return joined_df.fillna(0, ["table_posts", "table_engagement"])


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert post batches from any source and return the resulting post table."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store.create_posts(dataset.read_or_empty("stored_posts"))
    batches.upsert_posts(store, dataset.read("fetched_posts"))
    return flatten_columns(store.posts())


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles built from any source's post batches and return the profile table."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store.create_profiles(dataset.read_or_empty("stored_profiles"))
    batches.upsert_profiles(store, dataset.read("fetched_posts", spread=True))
    return _flatten_profiles(store)


def import_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables into a database, bootstrap a store from it and return its rows."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    with session_database(spark) as database:
        batches.deliver_tables(
            database, dataset.read("stored_posts"), dataset.read("stored_profiles")
        )
        batches.import_tables(database, store)

    def select_output_columns(
        df: DataFrame, table: str, key_col: str, keywords_col: str
    ) -> DataFrame:
        other_cols = df.drop("source", key_col, keywords_col).columns
        keyword_count = array_size(keywords_col).alias("keyword_count")
        return df.select(
            *row_key_columns(table, key_col, keywords_col), keyword_count, *other_cols
        )

    return select_output_columns(store.posts(), POST_TABLE, "id", "tags").unionByName(
        select_output_columns(
            store.profiles(), PROFILE_TABLE, "username", "top_keywords"
        ),
        allowMissingColumns=True,
    )


def lookup_live_store(
    spark: SparkSession,
    data_dir: str,
    post_lookups: Mapping[str, Mapping[str, object]] | None = None,
    profile_source: str | None = None,
    seen_since: datetime | None = None,
) -> DataFrame:
    """Run the named post lookups and a profile lookup before and after upserting all batches."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)

    def run_lookups(stage: str) -> DataFrame:
        profiles_df = find_profiles(store, profile_source, seen_since).select(
            lit("profiles").alias("lookup"),
            "source",
            col("username").alias("row_key"),
            lit(None).cast("string").alias("title"),
            null_to_zero("total_engagement").alias("engagement"),
            col("last_seen").alias("posted_at"),
            col("updated_at").alias("refreshed_at"),
        )
        post_dfs = (
            find_posts(store, **filters).select(
                lit(name),
                "source",
                "id",
                "title",
                engagement(),
                "created_at",
                "fetched_at",
            )
            for name, filters in (post_lookups or {}).items()
        )
        combined_df = reduce(DataFrame.union, post_dfs, profiles_df)
        return materialize_as_table(combined_df.select(lit(stage).alias("stage"), "*"))

    store.create_from(dataset)
    before_df = run_lookups("before")
    batches.upsert_posts(store, dataset.read("fetched_posts"))
    batches.upsert_profiles(store, dataset.read("fetched_posts", spread=True))
    return before_df.union(run_lookups("after"))


def export_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post table to CSV and read the exported records back."""
    posts_df = Dataset(spark, data_dir).read("stored_posts")
    return csv_export.export_posts(posts_df, new_scratch_folder(spark, "export")).read(
        spark
    )


def export_profiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile table to CSV and read the exported records back."""
    profiles_df = Dataset(spark, data_dir).read("stored_profiles", spread=True)
    return csv_export.export_profiles(
        profiles_df, new_scratch_folder(spark, "export")
    ).read(spark)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both stored tables as views for `spark.sql` and return their row counts."""
    dataset = Dataset(spark, data_dir)
    posts_df = dataset.read_or_empty("stored_posts")
    profiles_df = dataset.read_or_empty("stored_profiles")
    register_views(posts_df, profiles_df)
    return lookups.row_counts({POST_TABLE: posts_df, PROFILE_TABLE: profiles_df})


def posts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored posts per source."""
    return lookups.posts_by_source(Dataset(spark, data_dir).read("stored_posts"))


def recent_posts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most recently fetched posts."""
    return lookups.recent_posts(Dataset(spark, data_dir).read("stored_posts"), limit)


def top_ai_users(
    spark: SparkSession, data_dir: str, above: float = 0.2, limit: int = 15
) -> DataFrame:
    """Return the top authors by AI score, with their technology score."""
    return lookups.top_ai_users(
        Dataset(spark, data_dir).read("stored_profiles"), above, limit
    )


def high_ai_users(
    spark: SparkSession, data_dir: str, above: float = 0.5, limit: int = 20
) -> DataFrame:
    """Return authors with a high AI score, with their influence score."""
    return lookups.high_ai_users(
        Dataset(spark, data_dir).read("stored_profiles"), above, limit
    )


def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[lookups.Segment] = lookups.DEFAULT_SEGMENTS,
) -> DataFrame:
    """Assign profiles to audience segments using thresholds on their stored signals."""
    return lookups.segment_profiles(
        Dataset(spark, data_dir).read("stored_profiles"), segments
    )


def lookup_posts_by_tag(
    spark: SparkSession, data_dir: str, tag: str | None = None
) -> DataFrame:
    """Return stored posts with the given tag."""
    matched_df = lookups.find_posts(
        Dataset(spark, data_dir).read("stored_posts"), tag=tag
    )
    return matched_df.select(
        "id", "source", "author", "title", "score", "num_comments", "created_at"
    )


def lookup_posts_by_author(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    author: str | None = None,
    created_from: datetime | None = None,
    created_before: datetime | None = None,
) -> DataFrame:
    """Filter stored posts by source, author and creation time. Each filter is optional."""
    matched_df = lookups.find_posts(
        Dataset(spark, data_dir).read("stored_posts"),
        source=source,
        author=author,
        created_from=created_from,
        created_before=created_before,
    )
    return matched_df.select(
        "id", "title", "subreddit", "score", "num_comments", "created_at"
    )


def lookup_recent_profiles(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    seen_since: datetime | None = None,
) -> DataFrame:
    """Return profiles from `source` that were last seen at or after `seen_since`."""
    profiles_df = Dataset(spark, data_dir).read("stored_profiles")
    matched_df = lookups.find_profiles(profiles_df, source, seen_since)
    return matched_df.select(
        *AUTHOR_KEY, "post_count", "total_engagement", "first_seen", "last_seen"
    )
