"""Queries that publish, replay and consume the post feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_object_keys,
    lit,
    when,
)
from crowdlens.functions.columns import joined
from crowdlens.jobs.batches import split_by_cycle
from crowdlens.jobs.replay import FeedReader, replay
from crowdlens.operators.messages import (
    POSITION_KEY,
    VALUE_TYPE,
    accepted_posts,
    log_order,
    topic_sizes,
)
from crowdlens.operators.skew import join_lookup, with_running_values
from crowdlens.plans.common import flatten_columns, create_scratch_store
from crowdlens.schemas import POST
from crowdlens.session import materialize_as_table, new_scratch_folder
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.feeds import FolderFeed
from crowdlens.streaming.authors import AuthorSessions, AuthorTotals
from crowdlens.streaming.consumer import Consumer
from crowdlens.streaming.feed import publish_posts
from crowdlens.streaming.posts import InfluencerPosts, NewPosts, PostMirror, ViralAlerts
from crowdlens.streaming.windows import HourlyVolume, TrendingTags


def _consume(consumer: Consumer, data_dir: str) -> DataFrame:
    return consumer.catch_up(
        Dataset(consumer.spark, data_dir).stream("message_log", spread=True)
    )


def stream_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all fetched posts to a feed and return the messages with selected parsed fields."""
    scratch_dir = new_scratch_folder(spark, "feed")
    feed = FolderFeed(f"{scratch_dir}/messages")
    fetched_stream = Dataset(spark, data_dir).stream("fetched_posts", spread=True)
    publish_posts(fetched_stream, feed, f"{scratch_dir}/checkpoint").awaitTermination()
    output_fields = (
        "author",
        "title",
        "score",
        "num_comments",
        "created_at",
        "fetched_at",
    )
    return (
        feed.read(spark)
        .select(col("msg_key").cast("string"), col("msg_value").cast("string"))
        .withColumn("fields", from_json("msg_value", VALUE_TYPE))
        .select(
            "msg_key",
            "msg_value",
            array_join(json_object_keys("msg_value"), ",").alias("field_names"),
            *(f"fields.{name}" for name in output_fields),
            joined("fields.tags").alias("tags"),
        )
    )


def replay_posts(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Replay retained messages with their partitions and offsets, decoding the valid posts."""
    feed = FolderFeed(Dataset(spark, data_dir).path("message_log"))
    replayed_df = replay(spark, feed, new_scratch_folder(spark, "replay"), limit)
    flat_df = flatten_columns(
        replayed_df.select(*POSITION_KEY, "sent_at", "accepted", *POST.names)
    )
    return flat_df.withColumn("tags", when(col("accepted"), col("tags")))


def resume_feed_reads(
    spark: SparkSession, data_dir: str, first_limit: int = 3
) -> DataFrame:
    """Read the feed in three batches: up to `first_limit`, to the midpoint, and to the end."""
    feed = FolderFeed(Dataset(spark, data_dir).path("message_log"))
    reader = FeedReader(spark, feed, new_scratch_folder(spark, "reader"))
    offset_ranges = feed.extents(spark)
    midpoints = {
        partition: (offsets.start + offsets.stop) // 2
        for partition, offsets in offset_ranges.items()
    }
    batches = [
        reader.read(limit=first_limit),
        reader.read(ends=midpoints),
        reader.read(),
    ]
    batch_dfs = (
        join_lookup(batch.messages, batch.positions, ["partition_id"]).select(
            *POSITION_KEY,
            lit(batch.number).alias("read_no"),
            *("accepted", "id", "source", "author", "title", "fetched_at"),
            *("next_offset", "offsets_left"),
        )
        for batch in batches
    )
    return reduce(DataFrame.union, batch_dfs)


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, retained and expired messages per topic."""
    return topic_sizes(Dataset(spark, data_dir).read("message_log"))


def stream_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the post table from the feed."""
    stored_df = Dataset(spark, data_dir).read_or_empty("stored_posts")
    return flatten_columns(
        _consume(
            PostMirror(spark, new_scratch_folder(spark, "mirror"), stored_df), data_dir
        )
    )


def stream_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one record per post, excluding posts that are already stored."""
    stored_df = Dataset(spark, data_dir).read_or_empty("stored_posts")
    return _consume(
        NewPosts(spark, new_scratch_folder(spark, "new-posts"), stored_df), data_dir
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's messages, resends, posts and late arrivals by hour and source."""
    return _consume(HourlyVolume(spark, new_scratch_folder(spark, "volume")), data_dir)


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ten most frequent tags in each one-day sliding window."""
    return _consume(
        TrendingTags(spark, new_scratch_folder(spark, "trending")), data_dir
    )


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per viral post in the feed, including how long it took to go viral."""
    return _consume(ViralAlerts(spark, new_scratch_folder(spark, "alerts")), data_dir)


def stream_author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running all-time totals and influence for each author in the feed."""
    return _consume(AuthorTotals(spark, new_scratch_folder(spark, "totals")), data_dir)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts in the feed."""
    return _consume(
        AuthorSessions(spark, new_scratch_folder(spark, "sessions")), data_dir
    )


def stream_influencer_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from influential authors, enriched with their profile signals."""
    profiles_df = Dataset(spark, data_dir).read_or_empty("stored_profiles")
    consumer = InfluencerPosts(
        spark, new_scratch_folder(spark, "influencers"), profiles_df
    )
    return _consume(consumer, data_dir)
