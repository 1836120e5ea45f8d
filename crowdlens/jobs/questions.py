"""Queries that run directly on a store's latest committed state, without copying it."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from crowdlens.analytics import audits, lookups
from crowdlens.schemas import POST, PROFILE
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE, Store, register_views
from crowdlens.sinks.tag_index import ids_tagged

QUESTIONS: dict[str, Callable[[Store], DataFrame]] = {
    "table_counts": lambda store: lookups.row_counts(
        {POST_TABLE: store.posts(), PROFILE_TABLE: store.profiles()}
    ),
    "posts_by_source": lambda store: lookups.posts_by_source(store.posts()),
    "recent_posts": lambda store: lookups.recent_posts(store.posts()),
    "top_ai_users": lambda store: lookups.top_ai_users(store.profiles()),
    "high_ai_users": lambda store: lookups.high_ai_users(store.profiles()),
    "segment_profiles": lambda store: lookups.segment_profiles(store.profiles()),
    "verify_stored_tables": lambda store: audits.verify_tables(
        store.posts(), store.profiles()
    ),
}


def run_query(store: Store, query: str) -> DataFrame:
    """Run a named query from `QUESTIONS`, or Spark SQL over raw_posts and user_profiles.

    A table that has not been written yet is treated as empty.
    """
    if query in QUESTIONS:
        return QUESTIONS[query](store)
    register_views(store.posts(), store.profiles())
    return store.spark.sql(query)


def find_posts(
    store: Store,
    source: str | None = None,
    author: str | None = None,
    tag: str | None = None,
    created_from: datetime | None = None,
    created_before: datetime | None = None,
) -> DataFrame:
    """Return the current posts matching all given filters, via the tag index or filtered scans."""

    def apply_filters(posts: DataFrame) -> DataFrame:
        return lookups.find_posts(
            posts, source, author, tag, created_from, created_before
        )

    index_lookup = None if tag is None else partial(ids_tagged, store.spark, tag=tag)
    return store.post_table.find(apply_filters, index_lookup).select(*POST.names)


def find_profiles(
    store: Store, source: str | None = None, seen_since: datetime | None = None
) -> DataFrame:
    """Return the current profiles matching all given filters, via filtered scans."""
    matches = store.profile_table.find(
        lambda df: lookups.find_profiles(df, source, seen_since)
    )
    return matches.select(*PROFILE.names)
