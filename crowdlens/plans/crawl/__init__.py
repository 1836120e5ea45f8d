"""Queries on the landed API responses."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.analytics import crawl
from crowdlens.jobs import landing
from crowdlens.operators import ingest
from crowdlens.operators.responses import REQUEST_KEY, decode_responses
from crowdlens.session import new_scratch_folder
from crowdlens.sources.dataset import Dataset


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_responses(Dataset(spark, data_dir).read("api_responses").distinct())


def split_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate responses, write valid and invalid ones separately, and return the verdicts."""
    responses = Dataset(spark, data_dir).read("api_responses")
    written = landing.split_responses(responses, new_scratch_folder(spark, "responses"))
    return written.select(*REQUEST_KEY, "verdict", "entries")


def hn_top_ids(
    spark: SparkSession, data_dir: str, limit: int = ingest.STORY_LIMIT
) -> DataFrame:
    """Return the first `limit` story ids of each top-stories snapshot, with their ranks."""
    return ingest.hn_top_ids(_read_decoded_responses(spark, data_dir), limit)


def hn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid Hacker News item to a post, whether or not it was a top story."""
    return ingest.hn_posts(_read_decoded_responses(spark, data_dir))


def hn_top_stories(
    spark: SparkSession, data_dir: str, limit: int = ingest.STORY_LIMIT
) -> DataFrame:
    """Return each cycle's top stories as posts."""
    return ingest.hn_top_stories(_read_decoded_responses(spark, data_dir), limit)


def reddit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid subreddit listing to posts, in listing order."""
    return ingest.reddit_posts(_read_decoded_responses(spark, data_dir))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each completed cycle's responses from both sites as one numbered batch of posts."""
    return landing.ingest(
        Dataset(spark, data_dir), new_scratch_folder(spark, "batches")
    )


def subreddit_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch result for each configured subreddit in each cycle."""
    dataset = Dataset(spark, data_dir)
    return crawl.subreddit_fetch_report(
        dataset.read("api_responses", spread=True),
        dataset.read("crawl_cycles"),
        dataset.targets(),
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aborted cycles, failed responses and the longest outage for each day."""
    dataset = Dataset(spark, data_dir)
    return crawl.crawl_health(
        dataset.read("api_responses", spread=True), dataset.read("crawl_cycles")
    )


def front_page_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each story's time among the top stories and its peak rank."""
    return crawl.front_page_tenure(hn_top_ids(spark, data_dir))


def front_page_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top stories that entered, exited or changed rank between consecutive snapshots."""
    return crawl.front_page_churn(hn_top_ids(spark, data_dir))
