"""Queries that train a model and run inference with it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_seconds

from crowdlens.learning import audiences, engagement, subreddits, vocabulary
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.dictionary import (
    DEFAULT_TOPICS,
    load_named_topics,
    build_topic_words,
)

# When no cutoff is given, train on this fraction of the rows (oldest first) and score the rest.
_TRAINING_SHARE = 0.8


def _resolve_cutoff(df: DataFrame, time: str, cutoff: datetime | None) -> datetime:
    if cutoff:
        return cutoff
    epoch_seconds = df.agg(
        percentile_approx(unix_seconds(time), _TRAINING_SHARE)
    ).first()[0]
    return datetime.fromtimestamp(epoch_seconds or 0, UTC)


def lookalike_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each profile with up to five others that have similar keywords, across all sources."""
    profiles_df = Dataset(spark, data_dir).read("stored_profiles", spread=True)
    return audiences.lookalike_authors(profiles_df)


def cluster_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster profiles into audience segments using the seven signals as features."""
    profiles_df = Dataset(spark, data_dir).read("stored_profiles", spread=True)
    return audiences.cluster_profiles(profiles_df, clusters)


def predict_breakout_posts(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Predict the probability of high engagement for each new post."""
    posts_df = Dataset(spark, data_dir).read("stored_posts", spread=True)
    return engagement.predict_breakouts(
        posts_df, _resolve_cutoff(posts_df, "created_at", cutoff)
    )


def forecast_engagement(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Forecast each new post's engagement ten hours ahead, based on its first fetch."""
    fetched_df = Dataset(spark, data_dir).read("fetched_posts")
    return engagement.forecast_engagement(
        fetched_df, _resolve_cutoff(fetched_df, "fetched_at", cutoff)
    )


def classify_subreddit(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Predict the best-matching subreddit for each new post, regardless of its source."""
    posts_df = Dataset(spark, data_dir).read("stored_posts", spread=True)
    return subreddits.classify_subreddit(
        posts_df, _resolve_cutoff(posts_df, "created_at", cutoff)
    )


def recommend_subreddits(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Recommend three subreddits that each Reddit author is likely to post in next."""
    posts_df = Dataset(spark, data_dir).read("stored_posts")
    return subreddits.recommend_subreddits(
        posts_df, _resolve_cutoff(posts_df, "created_at", cutoff)
    )


def discover_topics(spark: SparkSession, data_dir: str, topics: int = 12) -> DataFrame:
    """Fit a topic model on post text and return each topic's keywords."""
    posts_df = Dataset(spark, data_dir).read("stored_posts", spread=True)
    return vocabulary.discover_topics(posts_df, topics)


def keyword_neighbours(
    spark: SparkSession,
    data_dir: str,
    dictionary: str | None = None,
    min_count: int = 3,
) -> DataFrame:
    """Find the five nearest neighbours of each keyword in the default and custom dictionaries."""
    dataset = Dataset(spark, data_dir)
    custom_topics = load_named_topics(dataset.read("topic_files"), dictionary)
    keywords_df = build_topic_words(spark, DEFAULT_TOPICS).union(
        build_topic_words(spark, custom_topics)
    )
    posts_df = dataset.read("stored_posts", spread=True)
    return vocabulary.keyword_neighbours(posts_df, keywords_df, min_count=min_count)
