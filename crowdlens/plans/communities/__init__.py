"""Reports that compare subreddits and sources."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import communities
from crowdlens.sources.dataset import Dataset


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the author overlap between each pair of subreddits."""
    memberships = communities.subreddit_memberships(
        Dataset(spark, data_dir).read("stored_posts")
    )
    return communities.audience_overlap(memberships)


def subreddit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each community's post volume, authors, typical engagement and top post."""
    return communities.subreddit_scorecard(
        Dataset(spark, data_dir).read("stored_posts")
    )


def subreddit_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags that are characteristic of each subreddit."""
    return communities.subreddit_keywords(Dataset(spark, data_dir).read("stored_posts"))


def posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's posting activity and engagement by time of week."""
    return communities.posting_hours(Dataset(spark, data_dir).read("stored_posts"))


def engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement percentiles per source, for comparison with the score ceilings."""
    return communities.engagement_quantiles(
        Dataset(spark, data_dir).read("stored_posts")
    )
