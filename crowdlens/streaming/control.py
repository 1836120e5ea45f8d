"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdlens.session import overridden, is_local_mode

# Late data is always accepted, so state is never evicted and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "15 minutes"), or `availableNow` if unset.

    Reusing an earlier query's `checkpoint` resumes from where that query stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state store, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, overrides):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def build_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch's updated rows and ID."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE. The streaming plan is already fixed, so re-enable it here.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_aqe
    )


def run_until(query: StreamingQuery, stop_requested: Callable[[], bool]) -> None:
    """Wait for the query to terminate, or stop it after the current batch when requested."""
    while not query.awaitTermination(_POLL_SECONDS):
        if stop_requested():
            _wait_for_current_batch(query)
            query.stop()


def _wait_for_current_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        if query.awaitTermination(_POLL_SECONDS):
            return
