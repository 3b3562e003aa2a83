"""Keyed message logs backed by a directory or a Kafka topic.

Jobs depend only on the ``MessageLog`` protocol, so the same job runs on either backend.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    raise_error,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from featuretide.functions.columns import record
from featuretide.functions.strict_json import to_json_object
from featuretide.operators.lookup import apply_bloom_filter
from featuretide.session import max_rows_per_task, required_task_count
from featuretide.sources.outputs import BatchTable
from featuretide.sources.schemas import MESSAGE_FIELDS, WIDE_POSITION_TYPE

ARRIVAL_SEQ = "arrival_seq"
LOG_OFFSET = "log_offset"

# A Kafka record's arrival_seq packs its millisecond timestamp, partition and offset into 38 digits.
PARTITION_DIGITS, OFFSET_DIGITS = 5, 19

# Assumed message size, needed because Kafka limits a micro-batch by message count, not bytes.
MESSAGE_BYTES = 256


class MessageSource(Protocol):
    """A source of messages with a position, ``log_partition``, ``received_at``, key and payload.

    The position column is ``arrival_seq`` in an event log, where it orders messages globally,
    and ``log_offset`` in a changelog, where it orders messages per key.
    """

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream messages from the start of the log, optionally limiting the micro-batch size."""


class MessageLog(MessageSource, Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving position order within each key.

        Struct payloads are serialized as JSON objects.
        """


class FolderLog:
    """A Parquet-backed log in which each file holds a sorted range of one partition's messages."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        position: str = LOG_OFFSET,
        partitions: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = "messages"
        self.position = position
        self.partitions = partitions
        self.schema = f"{position} bigint, log_partition int, received_at timestamp, {MESSAGE_FIELDS}"
        self._table = BatchTable(
            spark, path, self.schema, partition_by=["log_partition"]
        )

    def size_in_bytes(self) -> int:
        return self._table.folder.size_in_bytes()

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        return self._table.stream(max_batch_bytes)

    def publish(self, messages: DataFrame) -> None:
        """Append only the messages not already in the log, so that reruns are idempotent.

        A different payload for an existing position and key raises an error. Writes are
        range-partitioned by position, so neither hot keys nor a low log partition count limit
        parallelism. The input is evaluated several times, so materialize it first if expensive.
        """
        row_count, min_position = messages.agg(count("*"), F.min(self.position)).first()
        if self._table.batches():
            # Deduplicate against the log's tail only; predicate pushdown skips the rest.
            tail = self.read().filter(col(self.position) >= min_position)
            if not tail.isEmpty():
                messages = self._missing(_serialize_payload(messages), tail)
                row_count = messages.count()
            if not row_count:
                return
        partition_args = (
            [required_task_count(self.spark, row_count)]
            if row_count > max_rows_per_task(self.spark)
            else []
        )
        partition_key = coalesce("message_key", col(self.position).cast("string"))
        sorted_messages = (
            messages.repartitionByRange(*partition_args, self.position, "message_key")
            .withColumn(
                "log_partition", pmod(F.hash(partition_key), lit(self.partitions))
            )
            .sortWithinPartitions("log_partition", self.position)
        )
        self._table.append(_serialize_payload(sorted_messages))

    def _missing(self, messages: DataFrame, tail: DataFrame) -> DataFrame:
        position = col(self.position)
        incoming = messages.withColumn(self.position, position.cast("long"))
        tail = apply_bloom_filter(tail, incoming, [self.position, "message_key"])
        join_key = record(position=position, key="message_key").alias("place")
        existing = tail.select(join_key, struct("payload").alias("held"))
        is_duplicate = col("held.payload").eqNullSafe(col("payload"))
        conflict_error = concat(
            lit("the log holds another payload at position "), position
        )
        is_new = when(isnull("held"), True).when(
            ~is_duplicate, raise_error(conflict_error)
        )
        joined = messages.select("*", join_key).join(existing, "place", "left")
        return joined.filter(is_new).select(*messages.columns)


class ResumablePublisher:
    """Publishes an append-only input, such as events, to a log that cannot deduplicate writes.

    The last published position and the message count are checkpointed in ``folder``, and a rerun
    resumes from there. If a run fails while publishing, its whole batch is sent again.
    """

    def __init__(self, log: KafkaLog, folder: str) -> None:
        self.read, self.stream = log.read, log.stream
        self._log = log
        self._sent = BatchTable(log.spark, folder, "through bigint, messages bigint")

    def publish(self, messages: DataFrame) -> None:
        last_position, sent_count = self._sent.read_last().first() or (None, 0)
        position = col(self._log.position)
        is_new = lit(True) if last_position is None else position > last_position
        new_count, total_count = messages.agg(count_if(is_new), count("*")).first()
        if total_count - new_count > sent_count:
            raise ValueError(
                f"the input has gained messages before position {last_position}"
            )
        if new_count:
            self._log.publish(messages.filter(is_new))
            progress = messages.agg(
                F.max(position), lit(sent_count + new_count).cast("long")
            )
            self._sent.append(progress.toDF(*self._sent.columns))


class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once. That is harmless in a compacted changelog, where a duplicate
    overwrites the original. For events, wrap the log in a ``ResumablePublisher``.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        position: str = LOG_OFFSET,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.position = position
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        reader = self.spark.readStream
        if max_batch_bytes is not None:
            reader = reader.option(
                "maxOffsetsPerTrigger", max_batch_bytes // MESSAGE_BYTES + 1
            )
        return self._load(reader)

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.acks": "all", **self.options, "topic": self.topic}
        records = to_kafka_records(messages, self.position)
        records.write.format(self.connector).options(**options).mode("append").save()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topic,
        }
        records = reader.format(self.connector).options(**options).load()
        return from_kafka_records(records, self.position)


def from_kafka_records(records: DataFrame, position: str) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema.

    A key stays in one partition, so the offset is enough to order a changelog. Events need
    ordering across partitions, which only the record timestamp provides, so configure the topic
    with ``LogAppendTime``. Ties within a millisecond are broken by partition, then by offset.
    """
    seq_prefix = unix_millis("timestamp") * 10**PARTITION_DIGITS + col("partition")
    shifted_prefix = seq_prefix.cast("decimal(19,0)") * lit(Decimal(10**OFFSET_DIGITS))
    arrival_seq = (shifted_prefix + col("offset")).cast(WIDE_POSITION_TYPE)
    return records.select(
        (arrival_seq if position == ARRIVAL_SEQ else col("offset")).alias(position),
        col("partition").alias("log_partition"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, position: str) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka preserves order only per producer, so one task sends all messages for a key. Messages
    with a null key need no ordering and are distributed across tasks.
    """
    partition_key = coalesce("message_key", col(position).cast("string"))
    sorted_messages = _serialize_payload(
        messages.repartition(partition_key).sortWithinPartitions(position)
    )
    return sorted_messages.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )


def _serialize_payload(messages: DataFrame) -> DataFrame:
    if dict(messages.dtypes)["payload"] == "string":
        return messages
    return messages.withColumn("payload", to_json_object("payload"))
