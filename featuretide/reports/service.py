"""Health and latency metrics for the feature job, reconstructed from timestamped events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, size, when

from featuretide.functions.freshness import STALE_SECONDS, lag_status
from featuretide.functions.numbers import or_zero
from featuretide.functions.times import (
    floor_time,
    instant,
    add_seconds,
    seconds_between_truncated,
)
from featuretide.operators.features import (
    Scope,
    expand_arrivals,
    group_keys,
    feature_names_in_scope,
    aggregate_arrivals,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.watermarks import is_emitted
from featuretide.settings import DEFAULTS, HOUR, FeatureSettings


def job_health(
    events: DataFrame,
    categories: Lookup,
    as_of: datetime,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Return a one-row summary of the job's output, dropped events and watermark at ``as_of``.

    The store's own health report cannot include drops or the watermark, because neither is
    written to the store.
    """
    received = events.filter(col("received_at") <= instant(as_of))
    emitted_at = when(is_emitted() & col("subject").isNotNull(), col("closed_at"))

    def aggregate_metrics(arrivals: DataFrame) -> DataFrame:
        return arrivals.groupBy(*group_keys(arrivals)).agg(
            F.max(emitted_at).alias("sent"),
            count_if(~col("on_time") & (col("scope") == Scope.USER.value)).alias(
                "late"
            ),
            F.max("event_time").alias("newest"),
        )

    group_metrics = aggregate_arrivals(
        received, categories, settings, aggregate_metrics
    )
    record_count = when(col("sent").isNotNull(), size(feature_names_in_scope()))
    totals = group_metrics.agg(
        or_zero(F.sum(record_count)).alias("feature_records"),
        F.max("sent").alias("last_update_at"),
        or_zero(F.sum("late")).alias("late_events"),
        add_seconds(F.max("newest"), -settings.delay).alias("watermark"),
    )
    lag = seconds_between_truncated("watermark", instant(as_of))
    # Subtract the configured delay, since even an up-to-date watermark lags by that much.
    status = lag_status(lag - settings.delay)
    return totals.withColumns({"watermark_lag_seconds": lag, "lag_status": status})


def feature_latency(
    events: DataFrame, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Report latency from event ingestion to window emission, per feature and ingestion hour.

    An event contributes one sample for each of its sliding windows. ``fresh_share`` is the
    fraction of samples below the staleness threshold, which the monitor shows as green.
    """
    latency = seconds_between_truncated("received_at", "closed_at")
    # Latency does not depend on the category, so a placeholder is enough.
    latency_by_scope = (
        expand_arrivals(events.withColumn("category", lit("")), None, settings)
        .filter(is_emitted() & col("subject").isNotNull())
        .groupBy("scope", floor_time("received_at", HOUR).alias("received_hour"))
        .agg(
            count("*").alias("waits"),
            avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
            (count_if(latency < STALE_SECONDS) / count("*")).alias("fresh_share"),
        )
    )
    return latency_by_scope.select(
        explode(feature_names_in_scope()).alias("feature_name"), "*"
    ).drop("scope")
