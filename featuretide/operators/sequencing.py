"""Merge a broker's partitioned topic into a single ordered log.

Offsets are per partition, with no ordering across partitions, and rewinding a consumer redelivers
messages. The watermark, and therefore every feature, needs a deduplicated, totally ordered log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from featuretide.operators.ordered import max_before, number_rows, running
from featuretide.session import materialize

LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]


def sequenced(topic: DataFrame) -> DataFrame:
    """Deduplicate the topic and return event messages with a 1-based ``arrival_seq``.

    Partitions are interleaved by ``received_at``, with ties broken by partition. Order within a
    partition is always preserved: if its timestamps go backwards, their running maximum is used.
    Rows with the same partition and offset are duplicates; a producer retry with a new offset is a
    separate message. Only message metadata is sorted, in parallel blocks for large partitions.
    """
    metadata = materialize(
        topic.groupBy(*LOG_POSITION_COLUMNS).agg(
            F.min("received_at").alias("received_at")
        )
    )
    with_running_max = running(
        metadata, "log_offset", ["log_partition"], last=max_before("received_at")
    )
    monotonic_times = with_running_max.select(
        *LOG_POSITION_COLUMNS, greatest("last", "received_at").alias("clock")
    )
    numbered = number_rows(monotonic_times, ["clock", *LOG_POSITION_COLUMNS])
    sequence_numbers = numbered.select(
        *LOG_POSITION_COLUMNS, col("row_number").alias("arrival_seq")
    )
    deduplicated = topic.dropDuplicates(LOG_POSITION_COLUMNS).join(
        sequence_numbers, LOG_POSITION_COLUMNS
    )
    return deduplicated.select(
        "arrival_seq", "log_partition", "received_at", "message_key", "payload"
    )
