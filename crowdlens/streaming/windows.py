"""Feed consumers that compute time-windowed aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import ArrayType, IntegerType

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.times import HOUR, MINUTE, micros_between, period_start
from crowdlens.operators.merging import MergeRule, sum_rule
from crowdlens.operators.messages import accepted_posts
from crowdlens.operators.skew import top_n_per_group
from crowdlens.schemas import LONG, TEXT, TEXT_ARRAY, TIMESTAMP, schema
from crowdlens.streaming.consumer import TableConsumer, aggregate_first_seen


class HourlyVolume(TableConsumer):
    """Counts of messages, resends, distinct posts and late deliveries by source and fetch hour.

    Each message is exploded into three deduplication keys: batch, fetch and post. Counting only
    first-seen keys turns the two distinct counts into sums that each batch can increment.
    """

    VOLUME = schema(
        window_start=TIMESTAMP,
        source=TEXT,
        messages=LONG,
        resent=LONG,
        posts=LONG,
        late_messages=LONG,
    )
    _KEYS = ["window_start", "source"]

    def __init__(self, spark: SparkSession, folder: str, late_after_minutes: int = 15):
        super().__init__(spark, folder)
        self.late_after = late_after_minutes * MINUTE
        self._volume = self.table("volume", sum_rule(self.VOLUME, self._KEYS))

    def updates(self, messages_df: DataFrame) -> DataFrame:
        def build_dedup_key(kind: str, post_id: Column, time: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), post_id.alias("post"), time.alias("time")
            )

        dedup_keys = array(
            build_dedup_key("batch", lit(None), current_timestamp()),
            build_dedup_key("fetch", col("id"), col("fetched_at")),
            build_dedup_key("post", col("id"), lit(None)),
        )
        exploded_df = accepted_posts(messages_df).select(
            period_start("fetched_at", HOUR).alias("window_start"),
            "source",
            (micros_between("fetched_at", "sent_at") > self.late_after).alias(
                "is_late"
            ),
            inline(dedup_keys),
        )
        return aggregate_first_seen(
            exploded_df,
            [*self._KEYS, "kind", "post", "time"],
            count("*").alias("copies"),
            count_if("is_late").alias("late"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def value_if_kind(kind: str, value: Column) -> Column:
            return null_to_zero(when(col("kind") == kind, value))

        message_count = value_if_kind("batch", col("copies"))
        increments_df = batch_df.select(
            *self._KEYS,
            message_count.alias("messages"),
            (message_count - value_if_kind("fetch", lit(1))).alias("resent"),
            value_if_kind("post", lit(1)).alias("posts"),
            value_if_kind("batch", col("late")).alias("late_messages"),
        )
        self._volume.merge(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self._volume.read()


class TrendingTags(TableConsumer):
    """Top tags by distinct post count in each sliding window of creation time.

    A ledger table stores one row per post with its distinct (created_at, tags) versions. Only new
    (post, window, tag) combinations increment the counts. Counts never decrease, so a window's top
    tags can be recomputed from its previous top tags and the tags just incremented, and only the
    affected windows are read.
    """

    LEDGER = schema(
        id=TEXT, forms=ArrayType(schema(created_at=TIMESTAMP, tags=TEXT_ARRAY))
    )
    COUNT = schema(start_micros=LONG, tag=TEXT, posts=LONG)
    LEADER = schema(
        window_start=TIMESTAMP, tag_rank=IntegerType(), tag=TEXT, posts=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        limit: int = 10,
    ):
        super().__init__(spark, folder)
        self.length = window_duration
        self.slide = slide_duration
        self.limit = limit
        self._ledger = self.table(
            "ledger", MergeRule(self.LEDGER, ["id"], self._gather_forms)
        )
        self._counts = self.table(
            "counts", sum_rule(self.COUNT, ["start_micros", "tag"])
        )
        self._leaders = self.table(
            "leaders", MergeRule(self.LEADER, ["window_start"], self._rank)
        )

    def updates(self, messages_df: DataFrame) -> DataFrame:
        tags = sort_array(distinct_elements("tags")).alias("tags")
        versions = array(struct("created_at", tags))
        return accepted_posts(messages_df).select("id", versions.alias("forms"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        posts_df = self._ledger.merge(batch_df, batch_id)
        counted_df = self._uses(self._ledger.versions(posts_df, without_batch=batch_id))
        uncounted_df = self._uses(posts_df).subtract(counted_df)
        increments_df = self._counts.merge(
            uncounted_df.withColumn("posts", lit(1)), batch_id
        )
        counts_df = self._counts.lookup(increments_df)
        window_start = timestamp_micros("start_micros")
        self._leaders.merge(
            counts_df.withColumn("window_start", window_start), batch_id
        )

    def result(self) -> DataFrame:
        return self._leaders.read()

    @staticmethod
    def _gather_forms(posts_df: DataFrame) -> DataFrame:
        versions_df = posts_df.select("id", explode("forms").alias("form"))
        return versions_df.groupBy("id").agg(collect_set("form").alias("forms"))

    def _uses(self, posts_df: DataFrame) -> DataFrame:
        return (
            posts_df.select("id", inline("forms"))
            .withColumn("window", window("created_at", self.length, self.slide))
            .withColumn("start_micros", unix_micros("window.start"))
            .select("id", "start_micros", explode("tags").alias("tag"))
        )

    def _rank(self, counts_df: DataFrame) -> DataFrame:
        latest_df = counts_df.groupBy("window_start", "tag").agg(
            F.max("posts").alias("posts")
        )
        order_by = [desc("posts"), "tag"]
        ranked_df = top_n_per_group(
            latest_df, ["window_start"], order_by, self.limit, "tag_rank"
        )
        return ranked_df.select(*self.LEADER.names)
