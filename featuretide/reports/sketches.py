"""Approximate quantiles, distinct counts and hot keys from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from featuretide.functions.columns import explode_records, all_not_null, record
from featuretide.functions.times import floor_time, utc_date
from featuretide.operators.latest import with_store_key
from featuretide.operators.ticks import so_far
from featuretide.operators.watermarks import lateness_seconds, assign_watermarks
from featuretide.settings import HOUR

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^13 HyperLogLog registers give a standard error of 1.2%.
HLL_BITS = 13

# A frequent-items sketch undercounts a key by at most 3.5 / MAX_TRACKED_KEYS of all rows.
MAX_TRACKED_KEYS = 4_096
MERGE_GROUPS = 256

REACH_SKETCH_SCHEMA = "content_id string, event_date date, events bigint, users binary"


def _percentiles(value: Column, percentiles: Sequence[int], unit: str) -> list[Column]:
    estimates = percentile_approx(
        value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{p}_{unit}") for index, p in enumerate(percentiles)
    ]


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which are valid IDs here.
    return hll_sketch_agg(xxhash64(col_name), HLL_BITS)


def lateness_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate lateness percentiles of raw events per ingestion hour."""
    return (
        assign_watermarks(events, 0)
        .groupBy(floor_time("received_at", HOUR).alias("received_hour"))
        .agg(
            count("*").alias("events"),
            F.max(lateness_seconds()).alias("max_seconds"),
            *_percentiles(lateness_seconds(), percentiles, "seconds"),
        )
    )


def dwell_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time percentiles of timestamped, categorized events per category and day."""
    return (
        events.filter(all_not_null("dwell_time_ms"))
        .groupBy("category", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("events"),
            *_percentiles(col("dwell_time_ms"), percentiles, "ms"),
        )
    )


def build_reach_sketches(events: DataFrame) -> DataFrame:
    """Count timestamped events and build an HLL sketch of their users, per item and day."""
    return (
        events.filter(all_not_null("user_id", "content_id"))
        .groupBy("content_id", utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("events"), _hll_sketch("user_id").alias("users"))
    )


def content_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per item from ``build_reach_sketches``."""
    # Each item has only one sketch per day.
    cumulative_window = Window.partitionBy("content_id").orderBy("event_date")
    return sketches.select(
        "content_id",
        "event_date",
        "events",
        hll_sketch_estimate("users").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def store_growth(feature_log: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct feature keys by ingestion hour."""
    hourly_sketches = (
        with_store_key(feature_log)
        .groupBy(floor_time("received_at", HOUR).alias("received_hour"))
        .agg(count("*").alias("records"), _hll_sketch("entity_id").alias("keys"))
    )
    cumulative_sketch = hll_union_agg("keys").over(so_far("received_hour"))
    return hourly_sketches.select(
        "received_hour",
        "records",
        hll_sketch_estimate("keys").alias("active_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def hot_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and items with at least ``min_share`` of the events, in a single pass.

    There are no false negatives, but a key within the sketch's error bound below the threshold
    may also be reported. Per-task sketches are merged in two stages, so that no single task has
    to read them all.
    """
    error_bound = 3.5 / MAX_TRACKED_KEYS
    if min_share <= 2 * error_bound:
        raise ValueError(f"the share must be above {2 * error_bound:.4f}")
    top_k = int(1 / (min_share - error_bound)) + 1
    keys = events.select(
        explode_records(
            record(key_kind=lit("user"), key_id="user_id"),
            record(key_kind=lit("content"), key_id="content_id"),
        )
    ).dropna()
    partial_sketches = (
        keys.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("key_kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_id, {MAX_TRACKED_KEYS})").alias(
                "summary"
            ),
            count("*").alias("events"),
        )
    )
    merged = partial_sketches.groupBy("key_kind").agg(
        expr(f"approx_top_k_combine(summary, {MAX_TRACKED_KEYS})").alias("summary"),
        F.sum("events").alias("total_events"),
    )
    top_keys = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    return merged.select(
        "key_kind", top_keys.alias("key_id", "estimated_events"), "total_events"
    ).filter(col("estimated_events") >= (min_share - error_bound) * col("total_events"))
