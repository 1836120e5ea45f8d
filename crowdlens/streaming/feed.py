"""Streaming job that publishes tagged posts to a feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crowdlens.operators.messages import encode_posts
from crowdlens.operators.posts import with_tags
from crowdlens.session import materialize_as_table, temporary_tables
from crowdlens.sources.feeds import BatchIdentity, Feed
from crowdlens.streaming import control


def publish_posts(
    fetched: DataFrame, feed: Feed | None, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Tag a stream of posts and publish them in arrival order, including refetched posts.

    The query is stateless. Batches replayed after a crash are identified by query ID and batch ID.
    Returns None without starting a query if `feed` is None.
    """
    if feed is None:
        return None

    @temporary_tables()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Materialize first: sorting scans its input twice, and tagging is expensive.
        feed.publish(
            materialize_as_table(batch_df), BatchIdentity(query_id, batch_id, batch_id)
        )

    writer = encode_posts(with_tags(fetched)).writeStream.foreachBatch(publish_batch)
    return control.start(fetched.sparkSession, writer, checkpoint, every)
