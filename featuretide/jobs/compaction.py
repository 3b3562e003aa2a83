"""Compact a stored changelog to the latest message per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from featuretide.functions.columns import all_not_null
from featuretide.operators.latest import latest_per_key
from featuretide.sources.outputs import BatchTable
from featuretide.sources.schemas import CHANGELOG_ENVELOPE, CHANGELOG_MESSAGE_SCHEMA

COMPACTED_SCHEMA = (
    f"message_key string, {CHANGELOG_ENVELOPE}, payload string, superseded bigint"
)


def compact_log(messages: DataFrame, output: str) -> DataFrame:
    """Write the latest message per key, with its original offset, to ``output/log`` and return it.

    A key whose latest payload is null (a tombstone) is deleted. Messages with a null key can't be
    compacted and go to ``output/keyless``. Each run appends a full snapshot as a new batch and
    never modifies its input, so an interrupted run loses no data.
    """
    spark = messages.sparkSession
    keyless_table = BatchTable(spark, f"{output}/keyless", CHANGELOG_MESSAGE_SCHEMA)
    messages = messages.select(*keyless_table.columns)
    has_key = col("message_key").isNotNull()
    keyless_table.append(messages.filter(~has_key).hint("rebalance"))
    latest = latest_per_key(
        messages.filter(has_key),
        ["message_key"],
        "log_offset",
        superseded=count("*") - 1,
    )
    compacted_table = BatchTable(spark, f"{output}/log", COMPACTED_SCHEMA)
    compacted_table.append(latest.filter(all_not_null("payload")))
    return compacted_table.read_last()
