"""Feed consumers that maintain per-author aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from crowdlens.functions.scores import engagement, influence
from crowdlens.functions.times import MINUTE
from crowdlens.operators.merging import (
    MergeRule,
    arrival_key,
    with_arrival,
    upsert_rule,
)
from crowdlens.operators.messages import accepted_posts, log_order
from crowdlens.operators.posts import filter_authored_posts, has_author
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.pruning import prune_by_keys
from crowdlens.operators.sessions import merge_sessions
from crowdlens.operators.skew import join_lookup
from crowdlens.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, schema
from crowdlens.session import materialize_as_table, temporary_tables
from crowdlens.streaming.consumer import TableConsumer, aggregate_first_seen


class AuthorTotals(TableConsumer):
    """All-time totals and influence per author, counting each post once with its latest metrics.

    A narrow ledger table stores one row per post. Each batch retracts its posts' previous rows from
    the totals and adds the updated ones. Min and max timestamps cannot be retracted, so an author's
    totals are recomputed if a late message changes the author or creation time of one of their posts.
    """

    LEDGER = schema(
        id=TEXT, source=TEXT, author=TEXT, created_at=TIMESTAMP, engagement=LONG
    )
    TOTALS = schema(
        username=TEXT,
        source=TEXT,
        post_count=LONG,
        total_engagement=LONG,
        influence_score=DOUBLE,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = self.table(
            "ledger", upsert_rule(self.LEDGER, ["id"], ["engagement"])
        )
        self._totals = self.table(
            "totals", upsert_rule(self.TOTALS, AUTHOR_KEY, self.TOTALS.names)
        )

    def updates(self, messages_df: DataFrame) -> DataFrame:
        posts_df = accepted_posts(messages_df).withColumn("engagement", engagement())
        return with_arrival(posts_df, log_order()).select(
            *self._ledger.rule.schema.names
        )

    @temporary_tables()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self._ledger.merge(batch_df, batch_id)
        old_posts_df = materialize_as_table(
            self._ledger.lookup(changed_df, without_batch=batch_id)
        )
        new_posts_df = self._ledger.rule.fold(old_posts_df.unionByName(changed_df))
        deltas_df = materialize_as_table(
            self._as_totals(new_posts_df, 1)
            .union(self._as_totals(old_posts_df, -1))
            .groupBy(*AUTHOR_KEY, "first_seen", "last_seen")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("post_count", "total_engagement")
                )
            )
        )
        old_totals_df = self._totals.lookup(deltas_df, without_batch=batch_id).filter(
            "post_count > 0"
        )
        partials_df = old_totals_df.select(*deltas_df.columns).union(deltas_df)
        recompute_keys_df = (
            deltas_df.filter("post_count < 0").select(*AUTHOR_KEY).distinct()
        )
        if not recompute_keys_df.isEmpty():
            incremental_df = join_lookup(
                partials_df, recompute_keys_df, AUTHOR_KEY, "anti"
            )
            partials_df = incremental_df.unionByName(self._recount(recompute_keys_df))
        post_count = F.sum("post_count")
        total_engagement = F.sum("total_engagement")
        totals_df = partials_df.groupBy(*AUTHOR_KEY).agg(
            post_count.alias("post_count"),
            total_engagement.alias("total_engagement"),
            influence(try_divide(total_engagement, post_count)).alias(
                "influence_score"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        self._totals.append(
            with_arrival(totals_df, arrival_key(lit(batch_id))), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self._totals.read().filter(col("post_count") > 0).select(*self.TOTALS.names)
        )

    @staticmethod
    def _as_totals(posts_df: DataFrame, sign: int) -> DataFrame:
        return filter_authored_posts(posts_df).select(
            *AUTHOR_KEY,
            col("created_at").alias("first_seen"),
            col("created_at").alias("last_seen"),
            lit(sign).alias("post_count"),
            (sign * col("engagement")).alias("total_engagement"),
        )

    def _recount(self, authors_df: DataFrame) -> DataFrame:
        """Return a partial totals row for each of the authors' current posts.

        Adds a null-filled row per author so that authors with no remaining posts are reset.
        """
        ledger_df = prune_by_keys(
            filter_authored_posts(self._ledger.unfolded()), authors_df, "username"
        )
        history_df = materialize_as_table(
            join_lookup(ledger_df, authors_df, AUTHOR_KEY, "semi")
        )
        current_df = self._as_totals(self._ledger.lookup(history_df), 1)
        matched_df = join_lookup(current_df, authors_df, AUTHOR_KEY, "semi")
        return matched_df.unionByName(authors_df, allowMissingColumns=True)


class AuthorSessions(TableConsumer):
    """Per-author sessions of distinct posts, separated by an inactivity gap.

    Spark's session windows require a watermark and process each author in a single task. Instead,
    each new post starts as its own session and the table merges it with adjacent sessions, so a
    late post can bridge two existing sessions.
    """

    SESSION = schema(
        source=TEXT,
        author=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        posts=LONG,
    )
    _KEYS = ["source", "author"]

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap = gap_minutes * MINUTE
        self._sessions = self.table(
            "sessions", MergeRule(self.SESSION, self._KEYS, self._merge)
        )

    def updates(self, messages_df: DataFrame) -> DataFrame:
        posts_df = accepted_posts(messages_df).filter(has_author())
        return aggregate_first_seen(posts_df, [*self._KEYS, "id", "created_at"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        created_at = col("created_at")
        sessions_df = batch_df.withColumns(
            {"session_start": created_at, "session_end": created_at, "posts": lit(1)}
        )
        self._sessions.merge(sessions_df, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        return merge_sessions(sessions_df, self._KEYS, self.gap)
