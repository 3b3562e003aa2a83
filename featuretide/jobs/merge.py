"""Upsert newly computed features into an existing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from featuretide.functions.numbers import parse_number
from featuretide.operators.latest import latest_features
from featuretide.sources.outputs import KeyedTable

SERVING_SCHEMA = (
    "entity_id string, feature_name string, value double, computed_at string"
)


def get_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SERVING_SCHEMA, ["entity_id"])


def import_changelog(table: KeyedTable, feature_log: DataFrame) -> None:
    """Upsert the latest record per key from another store's changelog."""
    table.upsert(
        latest_features(feature_log).withColumn("value", parse_number("feature_value"))
    )


def merge_features(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert feature rows that are unique by key; each replaces the entire stored record.

    The merge is atomic: readers see either the old store or the new one. Returns the merged store
    with each key's previous value and whether it was inserted, updated or kept.
    """
    table.upsert(updates)
    batch_id = table.last_batch()
    previous = table.read(before=batch_id).select(
        "entity_id", struct("value").alias("before")
    )
    upserted = table.changes_of(batch_id).select(
        "entity_id", lit(True).alias("is_touched")
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("is_touched"), "updated")
        .otherwise("kept")
    )
    merged = (
        table.read()
        .join(previous, "entity_id", "left")
        .join(upserted, "entity_id", "left")
    )
    return merged.select(
        *table.columns,
        col("before.value").alias("previous_value"),
        action.alias("action"),
    )
