"""Reports on tags, keywords and topics."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import tags, topics
from crowdlens.sources.dataset import Dataset


def _read_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("stored_posts", spread=True)


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tags by growth relative to the preceding week."""
    return tags.trending_tags(_read_stored_posts(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tags and their lift."""
    return tags.tag_cooccurrence(_read_stored_posts(spark, data_dir))


def tag_communities(
    spark: SparkSession, data_dir: str, min_posts: int = 3, min_lift: float = 3.0
) -> DataFrame:
    """Detect communities of co-occurring tags to use as candidate topics."""
    return tags.tag_communities(
        _read_stored_posts(spark, data_dir), min_posts, min_lift
    )


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per tag."""
    return tags.tag_reach(_read_stored_posts(spark, data_dir))


def heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords across all posts, as candidate stop words or topics."""
    return tags.frequent_keywords(_read_stored_posts(spark, data_dir))


def topic_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each default topic's share of posts and its engagement, by day and source."""
    return topics.topic_share_daily(_read_stored_posts(spark, data_dir))


def expand_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tags as candidate keywords for each default topic by proximity to its keywords."""
    return topics.expand_topic_keywords(_read_stored_posts(spark, data_dir))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles matching each dictionary keyword and flag those that can never match."""
    dataset = Dataset(spark, data_dir)
    return topics.dictionary_coverage(
        dataset.read("topic_files"), dataset.read("stored_profiles")
    )
