"""Queries that build and score author profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, size, sort_array

from crowdlens.functions.columns import joined
from crowdlens.jobs.snapshot import snapshot_profiles
from crowdlens.operators import profiles, signals
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.plans.common import flatten_columns, or_now
from crowdlens.schemas import PROFILE
from crowdlens.session import new_scratch_folder
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.dictionary import load_named_topics, resolve_effective_topics


def _read_fetched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("fetched_posts", spread=True)


def topic_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary file's effective topics, using the defaults if it is invalid."""
    return resolve_effective_topics(
        Dataset(spark, data_dir).read("topic_files")
    ).select(
        "file_name",
        "topic",
        "used_defaults",
        size("keywords").cast("long").alias("list_length"),
        joined(sort_array("keywords")).alias("keywords"),
    )


def cycle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement, keywords, hours, subreddits and time span per cycle and author."""
    profiles_df = profiles.cycle_profiles(_read_fetched_posts(spark, data_dir))
    return flatten_columns(
        profiles_df.select(
            "cycle_id", *(name for name in PROFILE.names if name != "signals")
        )
    )


def profile_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven standard signals for each cycle's profiles."""
    scored_df = signals.with_signals(
        profiles.cycle_profiles(_read_fetched_posts(spark, data_dir))
    )
    return scored_df.select("cycle_id", *AUTHOR_KEY, *signals.signal_columns())


def custom_signals(
    spark: SparkSession, data_dir: str, dictionary: str | None = None
) -> DataFrame:
    """Score each author's latest profile with a custom dictionary instead of the defaults."""
    topics = load_named_topics(Dataset(spark, data_dir).read("topic_files"), dictionary)
    scored_df = signals.with_signals(
        profiles.latest_profiles(_read_fetched_posts(spark, data_dir)), topics
    )
    return scored_df.select(
        *AUTHOR_KEY, explode_outer("signals").alias("signal_name", "score")
    )


def alltime_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build profiles and signals from each author's full stored history."""
    profiles_df = profiles.alltime_profiles(
        Dataset(spark, data_dir).read("stored_posts"), or_now(as_of)
    )
    return flatten_columns(signals.with_signals(profiles_df).select(*PROFILE.names))


def rescore_stored_profiles(
    spark: SparkSession, data_dir: str, dictionary: str | None = None
) -> DataFrame:
    """Rescore stored profiles against a new dictionary, which may have hundreds of topics."""
    dataset = Dataset(spark, data_dir)
    topics = load_named_topics(dataset.read("topic_files"), dictionary)
    return signals.rescore_profiles(dataset.read("stored_profiles"), topics)


def refresh_recency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a snapshot of the profile table with recomputed recency and return the changes."""
    stored_df = Dataset(spark, data_dir).read("stored_profiles", spread=True)
    as_of = or_now(as_of)
    snapshot_profiles(
        stored_df,
        Dataset(spark, output or new_scratch_folder(spark, "refreshed")),
        as_of,
    )
    refreshed_df = signals.refresh_recency(stored_df, as_of)
    return refreshed_df.select(
        *AUTHOR_KEY, "idle_days", "recency", "old_recency", "went_stale"
    )
