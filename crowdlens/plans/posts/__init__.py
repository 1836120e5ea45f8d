"""Post-level queries: tokenization, scoring and changes over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import fetches
from crowdlens.functions.columns import joined
from crowdlens.functions.scores import engagement
from crowdlens.functions.text import is_keyword, post_text
from crowdlens.operators import posts, signals
from crowdlens.operators.merging import deduplicate_posts
from crowdlens.plans.common import flatten_columns, or_now
from crowdlens.sources.dataset import Dataset


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tags and engagement for every fetch of a post."""
    tagged_df = posts.with_tags(
        Dataset(spark, data_dir).read("fetched_posts", spread=True)
    )
    return tagged_df.select(
        "cycle_id",
        "seq",
        "id",
        joined("tags").alias("tags"),
        engagement().alias("engagement"),
    ).distinct()


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize stored posts into one row per token, with its position and a keyword flag."""
    stored_df = Dataset(spark, data_dir).read("stored_posts", spread=True)
    tokens_df = posts.explode_tokens(stored_df, ["id"], post_text())
    return tokens_df.withColumn("is_keyword", is_keyword(tokens_df["token"]))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's frequency and first position in each post's first-fetched text."""
    deduplicated_df = deduplicate_posts(Dataset(spark, data_dir).read("fetched_posts"))
    return posts.term_frequencies(deduplicated_df, ["id"], post_text())


def document_keywords(
    spark: SparkSession, data_dir: str, limit: int = posts.TAGS_PER_POST
) -> DataFrame:
    """Compute token counts and top keywords for long documents."""
    documents_df = Dataset(spark, data_dir).read("documents", spread=True)
    return flatten_columns(
        posts.keyword_summary(documents_df, ["doc_id"], "text", limit)
    )


def post_signals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute virality and freshness for every stored post."""
    return signals.post_signals(
        Dataset(spark, data_dir).read("stored_posts"), or_now(as_of)
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's engagement across fetches."""
    return fetches.engagement_growth(Dataset(spark, data_dir).read("fetched_posts"))


def rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending posts in each crawl cycle."""
    return fetches.rising_posts(Dataset(spark, data_dir).read("fetched_posts"))


def post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect edits and deletions between fetches of a post."""
    return fetches.post_edits(
        Dataset(spark, data_dir).read("fetched_posts", spread=True)
    )


def refetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a refetch returns updated counts, by source and post age."""
    return fetches.refetch_yield(Dataset(spark, data_dir).read("fetched_posts"))
