"""Reports on authors."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import authors
from crowdlens.operators.merging import post_changes
from crowdlens.operators.profiles import cycle_profiles
from crowdlens.operators.signals import with_signals
from crowdlens.sources.dataset import Dataset


def topic_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 authors by engagement for each topic and source."""
    return authors.topic_leaders(
        post_changes(Dataset(spark, data_dir).read("fetched_posts"))
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each profile, with its validity period and changes."""
    fetched_posts = Dataset(spark, data_dir).read("fetched_posts", spread=True)
    return authors.profile_history(cycle_profiles(fetched_posts))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every stored signal per source, for choosing segment thresholds."""
    profiles = Dataset(spark, data_dir).read("stored_profiles", spread=True)
    return authors.signal_distribution(profiles)


def engagement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source's engagement by author decile."""
    return authors.engagement_concentration(
        Dataset(spark, data_dir).read("stored_posts")
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors in each weekly cohort who post again in later weeks."""
    return authors.author_retention(Dataset(spark, data_dir).read("stored_posts"))


def author_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time author activity and influence features for each post."""
    return authors.author_history_features(
        Dataset(spark, data_dir).read("stored_posts")
    )


def rolling_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 28-day active authors per source."""
    return authors.rolling_active_authors(
        Dataset(spark, data_dir).read("fetched_posts")
    )


def signal_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each signal between an author's consecutive cycles."""
    fetched_posts = Dataset(spark, data_dir).read("fetched_posts", spread=True)
    return authors.signal_stability(with_signals(cycle_profiles(fetched_posts)))


def posting_rhythm(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Measure how regularly each frequent author posts, to detect automated accounts."""
    return authors.posting_rhythm(
        Dataset(spark, data_dir).read("stored_posts"), min_posts
    )
