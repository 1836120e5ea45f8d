"""Reports on shared links."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import links
from crowdlens.sources.dataset import Dataset


def cross_source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that spread from one source to another, with the propagation delay."""
    return links.cross_source_links(Dataset(spark, data_dir).read("stored_posts"))


def link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post engagement by linked domain."""
    return links.link_domains(Dataset(spark, data_dir).read("stored_posts"))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by how widely others reshare the links they posted first."""
    return links.author_influence_rank(Dataset(spark, data_dir).read("stored_posts"))


def link_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of authors connected by shared links, across all sources."""
    return links.link_sharing_groups(Dataset(spark, data_dir).read("stored_posts"))
