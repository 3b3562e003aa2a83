"""Batch vs. stream divergence reports. ``comparison`` is the output of ``compare_features``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
)

from featuretide.functions.columns import explode_records, all_not_null, record
from featuretide.functions.measures import TOTALS
from featuretide.functions.numbers import relative_difference
from featuretide.functions.times import instant
from featuretide.operators.features import (
    ENGAGEMENT_RATE,
    IN_BATCH,
    IN_STREAM,
    count_groups,
    group_keys,
    latest_groups,
    aggregate_arrivals,
    to_feature_rows,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.ordered import running, sum_before
from featuretide.operators.watermarks import is_emitted
from featuretide.reports.features import rank_by_engagement
from featuretide.session import materialize, overridden, scaled_shuffle_settings
from featuretide.settings import DEFAULTS, FeatureSettings

# Counts and ratios have low cardinality, but each event can add a distinct batch and stream mean.
VALUES_PER_EVENT = 2


def window_divergence(comparison: DataFrame) -> DataFrame:
    """Compare batch and stream values per entity and window, with relative difference and cause."""
    cause = (
        when(~col("closed"), "open")
        .when(IN_STREAM["events"] == 0, "all_late")
        .when(IN_STREAM["events"] < IN_BATCH["events"], "some_late")
        .otherwise("none")
    )
    return comparison.select(
        "entity_id",
        "window_start",
        "feature_name",
        "batch_value",
        "stream_value",
        "batch_events",
        "stream_events",
        relative_difference("batch_value", "stream_value").alias("relative_difference"),
        cause.alias("cause"),
    )


def latest_divergence(comparison: DataFrame) -> DataFrame:
    """Compare each entity's latest batch value with the latest value emitted by the stream."""
    emitted_window_end = when(IN_STREAM["events"] > 0, col("window_end"))
    latest = comparison.groupBy("entity_id", "feature_name").agg(
        F.max("window_end").alias("batch_window_end"),
        max_by("batch_value", "window_end").alias("batch_value"),
        F.max(emitted_window_end).alias("stream_window_end"),
        max_by("stream_value", emitted_window_end).alias("stream_value"),
    )
    difference = relative_difference("batch_value", "stream_value")
    return latest.withColumn("relative_difference", difference)


def serving_view(
    events: DataFrame,
    categories: Lookup,
    cutoff: datetime,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Return the latest value per key across the batch and speed layers.

    The batch layer covers windows ending at or before ``cutoff``; the speed layer covers the rest.
    The layers don't overlap, so a single aggregation of the timestamped events computes both.
    """
    is_batch = col("window.end") <= instant(cutoff)
    groups = aggregate_arrivals(
        events,
        categories,
        settings,
        lambda df: count_groups(df.filter(is_batch | is_emitted())),
    )
    window_counts = {
        "batch_windows": count_if(is_batch),
        "speed_windows": count_if(~is_batch),
    }
    return to_feature_rows(latest_groups(groups, **window_counts), TOTALS).select(
        "entity_id",
        "feature_name",
        "value",
        "computed_at",
        "window_end",
        when(is_batch, "batch").otherwise("speed").alias("layer"),
        *window_counts,
    )


def distribution_skew(comparison: DataFrame, event_count: float = 0) -> DataFrame:
    """Compare each feature's batch and stream value distributions over closed windows.

    ``max_cdf_gap`` is the exact two-sample Kolmogorov-Smirnov statistic, computed from a running
    sum over the value histogram. The histogram grows with the input unless values repeat, so
    ``event_count`` is used to size the aggregation and sort shuffles for the worst case.
    """
    spark = comparison.sparkSession
    with overridden(
        spark, scaled_shuffle_settings(spark, VALUES_PER_EVENT * event_count)
    ):
        return materialize(_distribution_skew(comparison))


def _distribution_skew(comparison: DataFrame) -> DataFrame:
    batch = IN_BATCH["value"]
    stream = IN_STREAM["value"]
    unpivoted_values = explode_records(
        record(
            value=batch,
            is_batch=lit(True),
            shift=F.abs(try_divide(batch - stream, batch)),
        ),
        record(value=stream, is_batch=lit(False), shift=lit(None)),
    )
    histogram = materialize(
        comparison.filter("closed")
        .select("feature_name", unpivoted_values)
        .filter(all_not_null("value"))
        .groupBy("feature_name", "value")
        .agg(
            count_if("is_batch").alias("in_batch"),
            count_if(~col("is_batch")).alias("in_stream"),
            F.sum("shift").alias("shift_sum"),
            count("shift").alias("shift_count"),
        )
    )
    sample_sizes = histogram.groupBy("feature_name").agg(
        F.sum("in_batch").alias("batch_count"), F.sum("in_stream").alias("stream_count")
    )
    cumulative = running(
        histogram,
        "value",
        ["feature_name"],
        batch_below=sum_before("in_batch"),
        stream_below=sum_before("in_stream"),
    )

    def empirical_cdf(side: str) -> Column:
        return try_divide(col(f"{side}_below") + col(f"in_{side}"), f"{side}_count")

    def mean(side: str) -> Column:
        return try_divide(F.sum(col("value") * col(f"in_{side}")), F.sum(f"in_{side}"))

    mean_relative_difference = try_divide(F.sum("shift_sum"), F.sum("shift_count"))
    # Safe to broadcast: sample_sizes has one row per feature.
    return (
        cumulative.join(broadcast(sample_sizes), "feature_name")
        .groupBy(*sample_sizes.columns)
        .agg(
            mean("batch").alias("batch_mean"),
            mean("stream").alias("stream_mean"),
            F.max(F.abs(empirical_cdf("batch") - empirical_cdf("stream"))).alias(
                "max_cdf_gap"
            ),
            mean_relative_difference.alias("mean_relative_difference"),
        )
    )


def ranking_divergence(
    events: DataFrame, settings: FeatureSettings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Compare the top items per closed window with and without late events.

    All ``events`` must have an event time.
    """

    def aggregate_closed_windows(df: DataFrame) -> DataFrame:
        groups = df.filter(col("closed") & all_not_null("subject")).groupBy(
            *group_keys(df)
        )
        return groups.agg(*IN_BATCH.aggregates(), *IN_STREAM.aggregates(col("on_time")))

    counts = aggregate_arrivals(
        events, None, settings, aggregate_closed_windows, [ENGAGEMENT_RATE]
    ).withColumns({"window_start": col("window.start"), "content_id": col("subject")})
    rate_structs = [
        record(
            is_batch=lit(side is IN_BATCH),
            views=side["views"],
            engagement_rate=side.engagement_rate(),
        )
        for side in (IN_BATCH, IN_STREAM)
    ]
    rates = counts.select("window_start", "content_id", explode_records(*rate_structs))
    ranks = (
        rank_by_engagement(rates, ["window_start", "is_batch"], top_n)
        .groupBy("window_start", "content_id")
        .agg(
            F.max(when(col("is_batch"), col("place"))).alias("batch_place"),
            F.max(when(~col("is_batch"), col("place"))).alias("stream_place"),
        )
    )
    in_batch = IN_BATCH["place"].isNotNull()
    in_stream = IN_STREAM["place"].isNotNull()
    conditions = {
        "batch_items": in_batch,
        "stream_items": in_stream,
        "shared_items": in_batch & in_stream,
        "same_places": IN_BATCH["place"] == IN_STREAM["place"],
    }
    return ranks.groupBy("window_start").agg(
        *[
            count_if(condition).cast("int").alias(name)
            for name, condition in conditions.items()
        ]
    )
