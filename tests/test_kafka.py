"""Tests for Kafka-backed logs. A fake data source with the connector schema replaces the broker."""

from __future__ import annotations

import json
import pickle
import uuid
from collections import defaultdict
from datetime import timedelta, timezone
from pathlib import Path
from time import time_ns

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import col, spark_partition_id
from featuretide.sources import logs
from tests.comparison import records, to_sorted_tuples
from tests.rows import at, frame


class FakeKafkaLog(logs.KafkaLog):
    connector = "StandIn"


@pytest.fixture
def broker(spark, tmp_path) -> Path:
    """Return a fake broker directory with one file per input topic and one per write task."""

    class FakeKafkaReader(datasource.DataSourceReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.topic = Path(options["kafka.bootstrap.servers"], options["subscribe"])

        def read(self, partition):
            return iter(pickle.loads(self.topic.read_bytes()))

    class FakeKafkaStreamReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.reader = FakeKafkaReader(options)

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            topic_records = list(self.reader.read(None))
            return iter(topic_records[start["next"] :]), {"next": len(topic_records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.reader.read(None))[start["next"] : end["next"]])

    class FakeKafkaWriter(datasource.DataSourceWriter):
        def __init__(self, options):
            assert options["kafka.acks"] == "all"
            self.topic = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, iterator):
            messages = [(row.key, row.value) for row in iterator]
            Path(f"{self.topic}-{time_ns()}-{uuid.uuid4()}").write_bytes(
                pickle.dumps(messages)
            )
            return datasource.WriterCommitMessage()

    class StandIn(datasource.DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(StandIn)
    return tmp_path


def populate_topic(
    topic_path: Path, messages: list[tuple], num_partitions: int
) -> None:
    """Write messages to a fake topic with timestamps one millisecond apart."""
    start_time = at("10:00").replace(tzinfo=timezone.utc)
    topic_records = []
    for n, message in enumerate(messages):
        key, value = (None if text is None else text.encode() for text in message[-2:])
        offset, partition = divmod(n, num_partitions)
        topic_records.append(
            (key, value, partition, offset, start_time + timedelta(milliseconds=n))
        )
    topic_path.write_bytes(pickle.dumps(topic_records))


def test_kafka_events_get_unique_positions_in_timestamp_order(spark):
    ordered_metadata = [
        (at("10:00:00.001"), 2, 900),
        (at("10:00:00.002"), 0, 0),
        (at("10:00:00.002"), 0, 4095),
        (at("10:00:00.002"), 0, 4096),
        (at("10:00:00.002"), 0, 2**63 - 1),
        (at("10:00:00.002"), 1, 3),
        (at("10:00:00.002"), 512, 0),
        (at("10:00:00.003"), 0, 4097),
    ]
    rows = [(*metadata, "ü", str(n)) for n, metadata in enumerate(ordered_metadata)]
    schema = (
        "timestamp timestamp, partition int, offset bigint, key string, value string"
    )
    binary_cols = {name: col(name).cast("binary") for name in ("key", "value")}
    kafka_df = frame(spark, schema, rows[::-1]).withColumns(binary_cols)
    events_df = logs.from_kafka_records(kafka_df, logs.ARRIVAL_SEQ)
    positions, timestamps = zip(
        *to_sorted_tuples(events_df.select("arrival_seq", "received_at"))
    )
    assert len(set(positions)) == len(rows)
    assert list(timestamps) == [metadata[0] for metadata in ordered_metadata]
    ordered_payloads = to_sorted_tuples(events_df.select("arrival_seq", "payload"))
    assert [payload for _, payload in ordered_payloads] == [row[-1] for row in rows]
    assert to_sorted_tuples(events_df.select("message_key", "payload")) == [
        row[3:] for row in rows
    ]
    offsets_df = logs.from_kafka_records(kafka_df, logs.LOG_OFFSET).select("log_offset")
    assert to_sorted_tuples(offsets_df) == sorted(
        metadata[2:] for metadata in ordered_metadata
    )


def test_kafka_records_are_partitioned_by_key_and_ordered_by_offset(spark):
    rows = [(offset, f"k{offset % 3}", str(offset)) for offset in range(60, 0, -1)]
    messages_df = frame(
        spark, "log_offset bigint, message_key string, payload string", rows
    )
    kafka_df = logs.to_kafka_records(messages_df, logs.LOG_OFFSET)
    offsets_by_key_and_task = defaultdict(list)
    for row in records(kafka_df.withColumn("task", spark_partition_id())):
        offsets_by_key_and_task[row["key"], row["task"]].append(int(row["value"]))
    assert sorted(offsets_by_key_and_task.values()) == [
        list(range(start, 61, 3)) for start in (1, 2, 3)
    ]
