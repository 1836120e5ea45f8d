"""Base classes and helpers for post feed consumers.

Posts are processed however late they arrive, so no consumer uses a watermark. Results are
independent of batch boundaries, read order and restarts.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdlens.operators.merging import MergeRule
from crowdlens.operators.messages import accepted_posts
from crowdlens.sinks.tables import MergedTable
from crowdlens.streaming import control


class Consumer(ABC):
    """A streaming message consumer that stores its output and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if it is unset."""
        return control.start(
            self.spark, self.writer(messages_df), f"{self.folder}/checkpoint", every
        )

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(messages_df).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""


class TableConsumer(Consumer):
    """A consumer that merges each micro-batch into tables."""

    def table(self, name: str, rule: MergeRule) -> MergedTable:
        """Return the named table in this consumer's directory."""
        return MergedTable(self.spark, f"{self.folder}/{name}", rule)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return control.build_foreach_batch_writer(self.updates(messages_df), self.apply)

    def updates(self, messages_df: DataFrame) -> DataFrame:
        """Transform the message stream into the rows passed to `apply`."""
        return accepted_posts(messages_df)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. The last batch may be replayed after a restart."""


def aggregate_first_seen(
    stream_df: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with `agg_exprs` computed over that batch's rows.

    `dropDuplicates` would send every duplicate of a hot key to one task, whereas partial
    aggregation combines them before the shuffle. The batch timestamp is checkpointed and stable on
    replay, so a key is new if and only if its min and max batch timestamps are equal. Requires
    update output mode.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *agg_exprs)
        .filter("is_new")
        .drop("is_new")
    )
