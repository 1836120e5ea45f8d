"""Keyed message feeds backed by a Kafka topic or a directory.

Both backends accept rows of msg_key, msg_value and arrival, and are read as `schemas.MESSAGE`. In
log order, each key's messages are ordered by publish call and then by arrival.
"""

import json
import re
import time
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    timestamp_micros,
)

from crowdlens.files import Location, NewLocation
from crowdlens.operators.merging import ARRIVAL_TYPE
from crowdlens.operators.skew import join_lookup
from crowdlens.schemas import MESSAGE, schema
from crowdlens.sources.dataset import (
    create_empty_df,
    read_parquet_folders,
    repartition_if_small,
    stream_files,
)
from crowdlens.sources.offsets import Ranges, get_offset_ranges, filter_by_offset_ranges

_KAFKA_SCHEME = "kafka://"
# monotonically_increasing_id() puts the 0-based row index in the low bits and the task index above.
_ROW_BITS, _TASK_BITS = 33, 30
_MESSAGES_PER_TASK = 250_000


class BatchIdentity(NamedTuple):
    """Idempotency key for a batch: its sender and an inclusive range of sender sequence numbers."""

    sender: str
    first: int
    last: int


class Feed(Protocol):
    """Interface for publishing and reading messages."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the feed so that consumers can start before the first message is published."""

    def extents(self, spark: SparkSession) -> Ranges:
        """Return the full offset range of each partition without reading message values."""

    def read(self, spark: SparkSession, ranges: Ranges | None = None) -> DataFrame:
        """Read all available messages, or only those in the given offset ranges."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages, starting from the earliest offset."""

    def publish(
        self, messages_df: DataFrame, batch_identity: BatchIdentity | None = None
    ) -> int:
        """Publish a batch of messages in order and return the number sent.

        Skips arrivals that the same sender already published under an overlapping `batch_identity`.
        """


class _CommitLog:
    """A directory with one subdirectory per committed batch, recording the arrivals it published.

    Commits are atomic: each is staged under a hidden name and then renamed. The final name encodes
    the batch identity, so earlier commits are only read when a batch is replayed.
    """

    _NAME = re.compile(r"sending_\d+_(?P<sender>.+)_(?P<first>-?\d+)_(?P<last>-?\d+)")

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def unsent(
        self, messages_df: DataFrame, batch_identity: BatchIdentity | None
    ) -> DataFrame:
        names = Location(self.spark, self.path).names() if batch_identity else []
        overlapping_paths = [
            f"{self.path}/{match[0]}"
            for match in filter(None, map(self._NAME.fullmatch, names))
            if match["sender"] == batch_identity.sender
            and int(match["first"]) <= batch_identity.last
            and batch_identity.first <= int(match["last"])
        ]
        if not overlapping_paths:
            return messages_df
        sent_df = read_parquet_folders(
            self.spark, schema(arrival=ARRIVAL_TYPE), overlapping_paths
        )
        # Checking for gaps up to the last sent arrival needs only the arrival column. Usually there
        # are none, which avoids computing or shuffling the values of already published messages.
        max_sent_arrival = lit(sent_df.agg(F.max("arrival")).first()[0]).cast(
            ARRIVAL_TYPE
        )
        is_newer = (col("arrival") > max_sent_arrival).eqNullSafe(True)
        missed_df = join_lookup(
            messages_df.filter(~is_newer), sent_df, ["arrival"], "anti"
        )
        newer_df = messages_df.filter(is_newer)
        return newer_df if missed_df.isEmpty() else newer_df.unionByName(missed_df)

    def add(
        self, df: DataFrame, commit_micros: int, batch_identity: BatchIdentity | None
    ) -> int:
        """Write `df` as a single commit, unless it is empty, and return the row count."""
        commit_name = "_".join(
            map(str, ["sending", commit_micros, *(batch_identity or ())])
        )
        staging_dir = NewLocation(self.spark, f"{self.path}/_staged")
        observation = Observation()
        try:
            df.observe(observation, count("*").alias("rows")).write.parquet(
                staging_dir.path
            )
            if observation.get["rows"]:
                staging_dir.publish_as(
                    Location(self.spark, f"{self.path}/{commit_name}")
                )
        finally:
            staging_dir.remove()
        return observation.get["rows"]


@dataclass(frozen=True)
class FolderFeed:
    """A feed stored as Parquet with partitions and offsets: a topic dump or a standalone feed.

    Each published file is one partition, numbered in message order. A single rename commits both
    the batch and its delivery record, giving exactly-once delivery on file systems with atomic
    directory renames. Concurrent writers are not supported.
    """

    path: str

    def create(self, spark: SparkSession) -> None:
        Location(spark, self.path).create_folder()

    def extents(self, spark: SparkSession) -> Ranges:
        return (
            get_offset_ranges(self._scan(spark))
            if Location(spark, self.path).exists()
            else {}
        )

    def read(self, spark: SparkSession, ranges: Ranges | None = None) -> DataFrame:
        if not Location(spark, self.path).exists():
            return create_empty_df(spark, MESSAGE)
        messages_df = self._scan(spark)
        return repartition_if_small(
            (
                messages_df
                if ranges is None
                else filter_by_offset_ranges(messages_df, ranges)
            ),
            self.path,
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            raise FileNotFoundError(f"nothing has been published to {self.path} yet")
        return stream_files(spark, self.path, MESSAGE, **self._read_options(spark))

    def publish(
        self, messages_df: DataFrame, batch_identity: BatchIdentity | None = None
    ) -> int:
        commit_log = _CommitLog(messages_df.sparkSession, self.path)
        commit_seq, commit_micros = self._next_sending(messages_df.sparkSession)
        # Range partitioning by arrival spreads a hot key across tasks.
        sorted_df = commit_log.unsent(messages_df, batch_identity).orderBy("arrival")
        records_df = sorted_df.withColumn(
            "place", monotonically_increasing_id()
        ).select(
            (shiftright("place", _ROW_BITS) + (commit_seq << _TASK_BITS)).alias(
                "partition_id"
            ),
            col("place").bitwiseAND(2**_ROW_BITS - 1).alias("msg_offset"),
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            "msg_key",
            "msg_value",
            timestamp_micros(lit(commit_micros)).alias("sent_at"),
            "arrival",
        )
        return commit_log.add(records_df, commit_micros, batch_identity)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(
            self.path, **self._read_options(spark)
        )

    def _read_options(self, spark: SparkSession) -> dict[str, bool]:
        """Enable recursive lookup of commit directories, unless this is a Hive-partitioned dump."""
        names = Location(spark, self.path).names()
        return {"recursiveFileLookup": not any("=" in name for name in names)}

    def _next_sending(self, spark: SparkSession) -> tuple[int, int]:
        """Reserve a sequence number and timestamp that increase even if the clock is set back."""
        if Location(spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} shows only the files of the stream that wrote it"
            )
        markers = Location(spark, f"{self.path}/_sendings").names()
        commit_micros = max(
            time.time_ns() // 1000, max(map(int, markers), default=0) + 1
        )
        Location(spark, f"{self.path}/_sendings/{commit_micros}").create_empty_file()
        return len(markers), commit_micros


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package.

    Spark's Kafka sink is not transactional. If `receipts` is set, completed batches are recorded in
    that directory and skipped on replay. A batch that fails partway is resent in full.
    """

    brokers: str
    topic: str
    receipts: str | None = None

    def create(self, spark: SparkSession) -> None:
        """Do nothing; topics are provisioned on the brokers."""

    def extents(self, spark: SparkSession) -> Ranges:
        kafka = spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        config = {"bootstrap.servers": self.brokers}
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as client:
            partition_ids = sorted(
                info.partition() for info in client.partitionsFor(self.topic)
            )
            partitions = [
                kafka.common.TopicPartition(self.topic, p) for p in partition_ids
            ]
            starts = client.beginningOffsets(partitions)
            ends = client.endOffsets(partitions)
        return {
            p: range(starts[tp], ends[tp]) for p, tp in zip(partition_ids, partitions)
        }

    def read(self, spark: SparkSession, ranges: Ranges | None = None) -> DataFrame:
        options = self._read_options(spark)
        if ranges:
            del options["subscribe"]
            assignment = {
                "assign": list(ranges),
                "startingOffsets": {
                    partition: offsets.start for partition, offsets in ranges.items()
                },
                "endingOffsets": {
                    partition: offsets.stop for partition, offsets in ranges.items()
                },
            }
            options |= {
                name: json.dumps({self.topic: value})
                for name, value in assignment.items()
            }
        elif ranges is not None:
            return create_empty_df(spark, MESSAGE)
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = _MESSAGES_PER_TASK * spark.sparkContext.defaultParallelism
        options = self._read_options(spark) | {"maxOffsetsPerTrigger": max_offsets}
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(
        self, messages_df: DataFrame, batch_identity: BatchIdentity | None = None
    ) -> int:
        if not (self.receipts and batch_identity):
            self.send(messages_df)
            return messages_df.count()
        commit_log = _CommitLog(messages_df.sparkSession, self.receipts)
        unsent_df = commit_log.unsent(messages_df, batch_identity)
        self.send(unsent_df)
        return commit_log.add(
            unsent_df.select("arrival"), time.time_ns() // 1000, batch_identity
        )

    def send(self, messages_df: DataFrame) -> None:
        """Write the messages to Kafka without checking whether they were already sent."""
        # An idempotent producer preserves message order across retries.
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.enable.idempotence": "true",
        }
        to_kafka_records(messages_df).write.save(
            format="kafka", topic=self.topic, **options
        )

    def _read_options(self, spark: SparkSession) -> dict[str, str | int]:
        """Return options that split offset ranges so even one partition is read in parallel."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": spark.sparkContext.defaultParallelism,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("sent_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. The producer sets the timestamp.

    Kafka only guarantees ordering per producer, so all messages for a key are sent from one task.
    """
    sorted_df = messages_df.repartition("msg_key").sortWithinPartitions("arrival")
    return sorted_df.select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def open_feed(address: str | None, receipts: str | None = None) -> Feed | None:
    """Return the feed at `kafka://broker,broker/topic` or a directory, or None if unset."""
    if not address:
        return None
    if not address.startswith(_KAFKA_SCHEME):
        return FolderFeed(address)
    brokers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected {_KAFKA_SCHEME}<brokers>/<topic>, got {address!r}")
    return KafkaFeed(brokers, topic, receipts)
