"""Reports on category enrichment issues: missing metadata, late metadata and stale snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from featuretide.functions.columns import explode_records, all_not_null, record
from featuretide.functions.times import floor_time, instant
from featuretide.operators.as_of import as_of_join
from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import (
    UNKNOWN,
    category_records,
    category_snapshot,
    current_metadata,
    with_record_as_of,
)
from featuretide.settings import HOUR


def unknown_content(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return items that resolve to the unknown category, with the reason and traffic metrics."""
    category_lookup = Lookup(current_metadata(metadata, "category"), ["content_id"])
    reason = (
        when(col("log_offset").isNull(), "no_record")
        .when(col("category").isNull(), "null_category")
        .when(col("category") == UNKNOWN, "named_unknown")
    )
    enriched = category_lookup.attach(
        events.filter(all_not_null("content_id"))
    ).withColumn("reason", reason)
    return (
        enriched.filter(all_not_null("reason"))
        .groupBy("content_id", "reason")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("event_share", col("events") / events.agg(count("*")).scalar())
    )


def affinity_join_divergence(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return hourly affinity scores that differ between final and point-in-time metadata joins.

    Each join drops the timestamped events that have no matching record. One as-of join computes
    both: to resolve the final category, a copy of each record is backdated to ``datetime.min``.
    """
    records = category_records(metadata)
    time_col = "received_at"
    version = struct("log_offset", "category")
    backdated = records.withColumns({time_col: instant(datetime.min), "final": version})
    point_in_time = records.withColumn("known", version)
    versions = point_in_time.unionByName(backdated, allowMissingColumns=True)
    version_cols = {"known": col("known"), "final": col("final")}
    user_events = events.filter(all_not_null("user_id"))
    enriched = as_of_join(
        user_events, versions, "content_id", time_col, time_col, **version_cols
    )
    unpivoted = enriched.select(
        "user_id",
        floor_time("event_time", HOUR).alias("window_start"),
        explode_records(
            record(category="final.category", is_final=lit(True)),
            record(category="known.category", is_final=lit(False)),
        ),
    )
    return (
        unpivoted.filter(all_not_null("category"))
        .groupBy("user_id", "category", "window_start")
        .agg(
            count_if("is_final").alias("batch_score"),
            count_if(~col("is_final")).alias("stream_score"),
        )
        .filter(col("batch_score") != col("stream_score"))
    )


def snapshot_drift(
    events: DataFrame, metadata: DataFrame, job_start: datetime
) -> DataFrame:
    """Count events per hour whose category is missing or stale in the ``job_start`` snapshot."""
    snapshot = category_snapshot(
        metadata.filter(col("received_at") <= instant(job_start))
    )
    snapshot_lookup = Lookup(
        snapshot.selectExpr("content_id", "category AS frozen"), ["content_id"]
    )
    flagged_records = snapshot_lookup.attach(category_records(metadata)).withColumns(
        {
            "is_missing": col("frozen").isNull(),
            "is_changed": col("frozen") != col("category"),
        }
    )
    is_missing = col("known.is_missing")
    is_changed = col("known.is_changed")
    affected_content_id = when(is_missing | is_changed, col("content_id"))
    return (
        with_record_as_of(events, flagged_records, "is_missing", "is_changed")
        .groupBy(floor_time("received_at", HOUR).alias("received_hour"))
        .agg(
            count("*").alias("events"),
            count_if(is_missing).alias("missing"),
            count_if(is_changed).alias("changed"),
            count_distinct(affected_content_id).alias("items_affected"),
        )
        .withColumn("drift_share", (col("missing") + col("changed")) / col("events"))
    )
