"""Data quality reports for the event log: malformed messages, invalid fields and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from featuretide.functions.columns import all_not_null, sum_columns
from featuretide.functions.measures import EVENT_TYPES, TOTALS, Measures
from featuretide.functions.numbers import null_to_false
from featuretide.functions.times import floor_time
from featuretide.settings import HOUR, MINUTE
from featuretide.sources.messages import ACCEPTED, BAD_PAYLOAD, BAD_TIME, is_accepted

# Events have no ID, so duplicates can only be identified by comparing all payload fields.
EVENT_DEDUP_KEYS = (
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "event_time",
)


def message_quality(decoded: DataFrame) -> DataFrame:
    """Count messages by status, and accepted ones by failed check, per log partition and hour."""

    def null_to_empty(col_name: str) -> Column:
        return coalesce(col_name, lit(""))

    violations = {
        "no_user": null_to_empty("user_id") == "",
        "no_content": null_to_empty("content_id") == "",
        "odd_type": ~null_to_empty("event_type").isin(*EVENT_TYPES),
        "bad_dwell": ~null_to_false(col("dwell_time_ms") >= 0),
        "key_mismatch": null_to_empty("message_key") != null_to_empty("user_id"),
    }
    statuses = (BAD_PAYLOAD, BAD_TIME, ACCEPTED)
    hour = floor_time("received_at", HOUR).alias("received_hour")
    return decoded.groupBy("log_partition", hour).agg(
        count("*").alias("messages"),
        *[count_if(col("status") == status).alias(status) for status in statuses],
        *[
            count_if(is_accepted() & condition).alias(name)
            for name, condition in violations.items()
        ],
    )


def redelivery_impact(events: DataFrame, window_size: int = MINUTE) -> DataFrame:
    """Compare features before and after deduplication for user windows with duplicates.

    Expects timestamped events.
    """
    deduplicated = (
        events.filter(all_not_null("user_id"))
        .groupBy(*EVENT_DEDUP_KEYS)
        .agg(*TOTALS.aggregates())
    )
    dedup_totals = Measures("once_")
    windows = deduplicated.groupBy(
        "user_id", floor_time("event_time", window_size).alias("window_start")
    ).agg(
        *sum_columns("events", "clicks", "dwell_sum", "dwell_count"),
        *dedup_totals.aggregates(),
    )
    return windows.filter(TOTALS["events"] > dedup_totals["events"]).select(
        "user_id",
        "window_start",
        "events",
        (TOTALS["events"] - dedup_totals["events"]).alias("repeats"),
        TOTALS.click_rate().alias("click_rate"),
        dedup_totals.click_rate().alias("click_rate_once"),
        TOTALS.avg_dwell_time().alias("avg_dwell_time"),
        dedup_totals.avg_dwell_time().alias("avg_dwell_time_once"),
    )
