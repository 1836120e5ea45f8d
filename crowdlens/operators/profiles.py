"""Aggregation of posts into author profiles.

A profile holds an author's post count, engagement and time span, histograms of hours and
subreddits, and the first distinct tags in post order. Tags are computed if the input has no `tags`
column.

Group sizes are computed first to handle skew. Small groups are collected into arrays in a single
shuffle. Hot keys use only partial aggregation, so no task has to hold all of their posts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crowdlens.functions.arrays import distinct_elements, histogram
from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.scores import engagement
from crowdlens.functions.times import utc_hour
from crowdlens.operators.posts import filter_authored_posts, with_tags
from crowdlens.operators.pruning import might_contain_key
from crowdlens.operators.skew import join_lookup, top_n_per_group
from crowdlens.session import materialize_as_table

AUTHOR_KEY = ("username", "source")
KEYWORDS_PER_PROFILE = 15

# A group with more rows than this is treated as a hot key.
MAX_GATHERED_ROWS = 2000

_CYCLE_KEY = (*AUTHOR_KEY, "cycle_id")
# With fewer authors, the per-author stats can be broadcast, so pruning would save nothing.
_MIN_PRUNED_AUTHORS = 5000


def get_cycle_clocks(posts: DataFrame) -> DataFrame:
    """Return each cycle's latest fetch time as `clock`, a "now" that keeps reruns deterministic."""
    return posts.groupBy("cycle_id").agg(F.max("fetched_at").alias("clock"))


def cycle_profiles(posts: DataFrame) -> DataFrame:
    """Build one profile per cycle and author. Exact duplicate rows count once."""
    return _with_updated_at(
        _build_all_profiles(filter_authored_posts(posts), _CYCLE_KEY, col("seq")), posts
    )


def latest_profiles(posts: DataFrame) -> DataFrame:
    """Build each author's latest-cycle profile, with `first_cycle_id` and its `first_seen`.

    The profile table retains nothing else from a batch of cycles, so posts from earlier cycles are
    filtered out before tokenisation and, for large batches, before the shuffle.
    """
    authored = filter_authored_posts(posts)
    author_stats = materialize_as_table(
        authored.groupBy(*_CYCLE_KEY)
        .agg(count("*").alias("group_rows"), F.min("created_at").alias("debut"))
        .groupBy(*AUTHOR_KEY)
        .agg(
            F.max("cycle_id").alias("cycle_id"),
            max_by("group_rows", "cycle_id").alias("group_rows"),
            F.min("cycle_id").alias("first_cycle_id"),
            min_by("debut", "cycle_id").alias("debut"),
        )
    )
    if author_stats.count() >= _MIN_PRUNED_AUTHORS:
        key_hash = xxhash64(*_CYCLE_KEY)
        authored = authored.filter(
            might_contain_key(
                key_hash, author_stats.select(key_hash.alias("key")), "key"
            )
        )
    latest_posts = join_lookup(authored, author_stats, _CYCLE_KEY, "inner")
    profiles = _build_profiles(
        latest_posts, author_stats, [*_CYCLE_KEY, "first_cycle_id", "debut"], col("seq")
    )
    return (
        _with_updated_at(profiles, posts)
        .withColumn("first_seen", col("debut"))
        .drop("debut")
    )


def alltime_profiles(stored_posts: DataFrame, as_of: datetime) -> DataFrame:
    """Build one profile per author from all their stored posts, ordered oldest first."""
    profiles = _build_all_profiles(
        filter_authored_posts(stored_posts), AUTHOR_KEY, struct("created_at", "id")
    )
    return profiles.withColumn("updated_at", lit(as_of))


def _with_updated_at(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    timestamped = join_lookup(profiles, get_cycle_clocks(posts), ["cycle_id"])
    return timestamped.withColumnRenamed("clock", "updated_at")


def _is_hot_key() -> Column:
    return null_to_zero("group_rows") > MAX_GATHERED_ROWS


def _build_all_profiles(
    authored: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    group_sizes = authored.groupBy(*keys).agg(count("*").alias("group_rows"))
    hot_keys = materialize_as_table(group_sizes.filter(_is_hot_key()))
    return _build_profiles(
        join_lookup(authored, hot_keys, keys), hot_keys, keys, sort_key
    )


def _build_profiles(
    posts: DataFrame, group_sizes: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Aggregate posts that have `group_rows` from `group_sizes`, which must list every hot key."""

    def select_inputs(df: DataFrame) -> DataFrame:
        has_tags = "tags" in df.columns
        tagged = (
            df.withColumn("tags", distinct_elements("tags"))
            if has_tags
            else with_tags(df)
        )
        derived_columns = [sort_key.alias("place"), engagement().alias("engagement")]
        return tagged.select(*keys, *derived_columns, "created_at", "subreddit", "tags")

    profiles = _profile_small_groups(select_inputs(posts.filter(~_is_hot_key())), keys)
    if not group_sizes.filter(_is_hot_key()).isEmpty():
        profiles = profiles.unionByName(
            _profile_large_groups(select_inputs(posts.filter(_is_hot_key())), keys)
        )
    return profiles.withColumn("avg_score", col("total_engagement") / col("post_count"))


def _hour_label(time: Column) -> Column:
    return utc_hour(time).cast("string")


def _profile_small_groups(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build profiles for small groups by collecting each group's posts into an array."""
    post = struct("place", "engagement", "created_at", "subreddit", "tags")
    collected = posts.groupBy(*keys).agg(sort_array(collect_set(post)).alias("posts"))
    total = aggregate("posts.engagement", lit(0).cast("long"), lambda acc, x: acc + x)
    keywords = F.slice(array_distinct(flatten("posts.tags")), 1, KEYWORDS_PER_PROFILE)
    return collected.select(
        *keys,
        size("posts").cast("long").alias("post_count"),
        total.alias("total_engagement"),
        keywords.alias("top_keywords"),
        histogram(transform("posts.created_at", _hour_label)).alias("active_hours"),
        histogram(F.filter("posts.subreddit", lambda name: name != "")).alias(
            "top_subreddits"
        ),
        array_min("posts.created_at").alias("first_seen"),
        array_max("posts.created_at").alias("last_seen"),
    )


def _profile_large_groups(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build profiles for groups of any size using two-stage aggregation.

    Each post is exploded into one row for its hour, one for its subreddit and one per tag, then
    aggregated by (kind, label). Only the aggregates that appear in the profile are collected.
    """

    def make_dimension(kind: str, label: Column, index: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), label.alias("label"), index.alias("index")
        )

    def when_kind(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    def collect_sorted(kind: str, *fields: str) -> Column:
        return sort_array(collect_list(when_kind(kind, struct(*fields))))

    hour = make_dimension("hour", _hour_label(col("created_at")), lit(0))
    subreddit = make_dimension("subreddit", col("subreddit"), lit(0))
    tags = transform("tags", lambda tag, index: make_dimension("tag", tag, index))
    dimension_stats = (
        posts.distinct()
        .select("*", inline(concat(array(hour, subreddit), tags)))
        .filter((col("kind") != "subreddit") | (col("label") != ""))
        .groupBy(*keys, "kind", "label")
        .agg(
            count("*").alias("posts"),
            F.sum("engagement").alias("engagement"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            struct(F.min("place"), min_by("index", "place")).alias("appearance"),
        )
        # Rank tags in one window partition. Other rows partition by label, so all survive top-N.
        .withColumn("contest", when(col("kind") != "tag", col("label")))
    )
    ranked = top_n_per_group(
        dimension_stats,
        [*keys, "contest"],
        ["appearance"],
        KEYWORDS_PER_PROFILE,
        "rank",
    )
    return ranked.groupBy(*keys).agg(
        F.sum(when_kind("hour", col("posts"))).alias("post_count"),
        F.sum(when_kind("hour", col("engagement"))).alias("total_engagement"),
        collect_sorted("tag", "rank", "label")["label"].alias("top_keywords"),
        map_from_entries(collect_sorted("hour", "label", "posts")).alias(
            "active_hours"
        ),
        map_from_entries(collect_sorted("subreddit", "label", "posts")).alias(
            "top_subreddits"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
