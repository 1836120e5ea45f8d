"""Feed consumers that store or forward individual posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from crowdlens.files import Location, NewLocation
from crowdlens.functions.scores import engagement, virality
from crowdlens.functions.times import HOUR, elapsed
from crowdlens.operators.merging import (
    arrival_key,
    with_arrival,
    distinct_rule,
    upsert_rule,
)
from crowdlens.operators.messages import (
    POSITION_KEY,
    accepted_posts,
    decode_messages,
    log_order,
)
from crowdlens.operators.signals import signal_columns, with_parsed_signals
from crowdlens.schemas import DOUBLE, LONG, MESSAGE, TEXT, TIMESTAMP, schema
from crowdlens.session import materialize
from crowdlens.sinks.store import Store
from crowdlens.sources.dataset import create_empty_df
from crowdlens.streaming.consumer import Consumer, TableConsumer, aggregate_first_seen


class PostMirror(TableConsumer):
    """A post table replica with text from each post's first message and counts from its latest."""

    def __init__(
        self, spark: SparkSession, folder: str, inherited_df: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._inherited = inherited_df
        self._store = Store(spark, self.folder)
        self._rejects = self.table(
            "rejected_messages", distinct_rule(MESSAGE, POSITION_KEY)
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        self._store.create_posts(self._inherited)
        return super().writer(messages_df)

    def updates(self, messages_df: DataFrame) -> DataFrame:
        rejected_payload = when(~col("accepted"), col("msg_value"))
        return decode_messages(messages_df).withColumn("msg_value", rejected_payload)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize(batch_df)
        self._rejects.append(decoded_df.filter(~col("accepted")), batch_id)
        self._store.post_table.merge(
            with_arrival(decoded_df.filter("accepted"), log_order()), batch_id
        )

    def result(self) -> DataFrame:
        return self._store.posts()

    def rejects(self) -> DataFrame:
        """Return messages that are not valid posts, with their partition, offset and raw bytes."""
        return self._rejects.read()


class NewPosts(TableConsumer):
    """One record per post not in `stored_posts`, appended when the post is first seen.

    The state store tracks seen IDs and is seeded with the stored IDs in the first batch, so later
    batches rescan neither set. Each batch atomically adds an immutable subdirectory to `new_posts`.
    """

    RECORD = schema(
        id=TEXT,
        partition_id=LONG,
        msg_offset=LONG,
        source=TEXT,
        author=TEXT,
        title=TEXT,
        created_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str, stored_posts: DataFrame):
        super().__init__(spark, folder)
        self._stored_ids = stored_posts.select("id")
        self._output = f"{self.folder}/new_posts"

    def updates(self, messages_df: DataFrame) -> DataFrame:
        seed_path = f"{self.folder}/stored_ids"
        if not Location(self.spark, seed_path).exists():
            self._write_whole(self._stored_ids, seed_path)
        seed_df = self.spark.readStream.schema(self._stored_ids.schema).parquet(
            seed_path
        )
        posts_df = accepted_posts(messages_df).select(
            "id", log_order().alias("place"), struct(*self.RECORD.names).alias("record")
        )
        # Stored IDs sort before all messages and have a null record, so they are filtered out.
        combined_df = posts_df.unionByName(
            seed_df.withColumn("place", arrival_key()), allowMissingColumns=True
        )
        first_seen_df = aggregate_first_seen(
            combined_df, ["id"], min_by("record", "place").alias("record")
        )
        return first_seen_df.filter(col("record").isNotNull()).select("record.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        path = f"{self._output}/batch={batch_id}"
        if Location(self.spark, path).exists():
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._write_whole(batch_df, path)

    def result(self) -> DataFrame:
        if not Location(self.spark, self._output).exists():
            return create_empty_df(self.spark, self.RECORD)
        return self.spark.read.schema(self.RECORD).parquet(self._output).drop("batch")

    def _write_whole(self, df: DataFrame, path: str) -> None:
        staging_dir = NewLocation(self.spark, f"{self.folder}/_staged")
        df.write.parquet(staging_dir.path)
        staging_dir.publish_as(Location(self.spark, path))


class ViralAlerts(TableConsumer):
    """One alert per post that reaches the virality threshold.

    The alert is corrected if an earlier qualifying fetch arrives late.
    """

    ALERT = schema(
        id=TEXT,
        source=TEXT,
        author=TEXT,
        virality=DOUBLE,
        crossed_at=TIMESTAMP,
        hours_to_cross=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.2):
        super().__init__(spark, folder)
        self.threshold = threshold
        self._alerts = self.table(
            "alerts", upsert_rule(self.ALERT, ["id"], refreshed=())
        )

    def updates(self, messages_df: DataFrame) -> DataFrame:
        scored_df = accepted_posts(messages_df).withColumns(
            {
                "virality": virality(engagement()),
                "crossed_at": col("fetched_at"),
                "hours_to_cross": elapsed("created_at", "fetched_at", HOUR),
            }
        )
        sequenced_df = with_arrival(
            scored_df, arrival_key(unix_micros("fetched_at"), *POSITION_KEY)
        )
        return sequenced_df.filter(col("virality") >= self.threshold).select(
            *self._alerts.rule.schema.names
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().select(*self.ALERT.names)


class InfluencerPosts(Consumer):
    """All messages from authors whose profile influence score exceeds a threshold."""

    MATCH = schema(
        partition_id=LONG,
        msg_offset=LONG,
        id=TEXT,
        source=TEXT,
        author=TEXT,
        engagement=LONG,
        influence_score=DOUBLE,
        ai_interest=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles_df: DataFrame,
        threshold: float = 0.5,
    ):
        super().__init__(spark, folder)
        self._path = f"{self.folder}/matches"
        self._influencers = (
            with_parsed_signals(profiles_df)
            .select(
                "source",
                col("username").alias("author"),
                *signal_columns(["influence_score", "ai_interest"]),
            )
            .filter(col("influence_score") > threshold)
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        # The query is stateless, so AQE can split partitions skewed by high-volume authors.
        matches_df = (
            accepted_posts(messages_df)
            .withColumn("engagement", engagement())
            .join(materialize(self._influencers), ["source", "author"])
            .select(*self.MATCH.names)
        )
        return matches_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.MATCH).parquet(self._path)
