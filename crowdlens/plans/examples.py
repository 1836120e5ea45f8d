"""Example invocations of the queries parameterized by date, author or topic dictionary.

Each example passes the arguments expected by the query's SQL definition and tests, chosen for the
early 2025 sample crawl. Neither the queries nor the CLI depend on these values.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators.ingest import HACKER_NEWS, REDDIT
from crowdlens.plans import models, posts, profiles, service, store

AS_OF = datetime(2025, 3, 1, tzinfo=UTC)
POST_CUTOFF = datetime(2025, 2, 15, tzinfo=UTC)
FETCH_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def post_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post virality and freshness as of 1 March."""
    return posts.post_signals(spark, data_dir, AS_OF)


def alltime_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all-time profiles as of 1 March."""
    return profiles.alltime_profiles(spark, data_dir, AS_OF)


def refresh_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute profile recency as of 1 March."""
    return profiles.refresh_recency(spark, data_dir, AS_OF)


def custom_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals using a small custom dictionary."""
    return profiles.custom_signals(spark, data_dir, "custom.json")


def rescore_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored profiles against a dictionary with hundreds of topics."""
    return profiles.rescore_stored_profiles(spark, data_dir, "wide.json")


def lookup_posts_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up posts tagged `python`."""
    return store.lookup_posts_by_tag(spark, data_dir, "python")


def lookup_posts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a high-volume bot's Reddit posts from February."""
    february_range = datetime(2025, 2, 1, tzinfo=UTC), AS_OF
    return store.lookup_posts_by_author(
        spark, data_dir, REDDIT, "zuvo_digest_bot", *february_range
    )


def lookup_recent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up Hacker News authors seen since 15 February."""
    return store.lookup_recent_profiles(spark, data_dir, HACKER_NEWS, POST_CUTOFF)


def lookup_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run author, time range, tag and recent-profile lookups before and after upserts."""

    def build_time_filter(days: int) -> dict[str, datetime]:
        return {
            "created_from": AS_OF - timedelta(days),
            "created_before": AS_OF + timedelta(days),
        }

    lookups = {
        "author": {
            "source": REDDIT,
            "author": "zuvo_digest_bot",
            **build_time_filter(14),
        },
        "time": build_time_filter(1),
        "tag": {"tag": "python"},
    }
    return store.lookup_live_store(spark, data_dir, lookups, HACKER_NEWS, POST_CUTOFF)


def switch_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch from the default topics to the custom dictionary."""
    return service.switch_dictionary(spark, data_dir, "custom.json")


def predict_breakout_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict breakout probabilities for posts created on or after 15 February."""
    return models.predict_breakout_posts(spark, data_dir, POST_CUTOFF)


def forecast_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast engagement for posts first fetched on or after 22 March."""
    return models.forecast_engagement(spark, data_dir, FETCH_CUTOFF)


def classify_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subreddits for posts created on or after 15 February."""
    return models.classify_subreddit(spark, data_dir, POST_CUTOFF)


def recommend_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend subreddits based on posting history before 15 February."""
    return models.recommend_subreddits(spark, data_dir, POST_CUTOFF)


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of the keywords in the default and custom dictionaries."""
    return models.keyword_neighbours(spark, data_dir, "custom.json")
