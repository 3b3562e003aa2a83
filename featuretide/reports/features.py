"""Individual features with their underlying counts, plus derived profiles and rankings.

Input events must have an event time, and reports that group by category need events enriched
with one. The four individual features also run on a watermarked stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from featuretide.functions.columns import (
    explode_records,
    all_not_null,
    record,
    sum_columns,
)
from featuretide.functions.measures import TOTALS
from featuretide.functions.times import floor_time, utc_date
from featuretide.operators.features import (
    AVG_DWELL_TIME,
    CATEGORY_AFFINITY,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    Feature,
)
from featuretide.operators.metadata import UNKNOWN, current_metadata, or_unknown
from featuretide.operators.ordered import top_n_per_group
from featuretide.operators.windows import windowed_aggregate
from featuretide.settings import DAY, EVERY_MINUTE, HOUR, SLIDING_15_MINUTES, Windowing

ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def _aggregate_feature(
    events: DataFrame, keys: list[str], window: Windowing, feature: Feature
) -> DataFrame:
    groups = windowed_aggregate(
        events.filter(all_not_null(*keys)), keys, window, TOTALS.aggregates()
    )
    return groups.withColumns(
        {"entity_id": feature.key(), "computed_at": TOTALS.computed_at()}
    )


def click_rate(events: DataFrame, window: Windowing = EVERY_MINUTE) -> DataFrame:
    """Compute clicks / total events per user and window. The total includes unknown event types."""
    return _aggregate_feature(events, ["user_id"], window, CLICK_RATE).select(
        "user_id",
        "window_start",
        "entity_id",
        "events",
        col("clicks").alias("click_events"),
        TOTALS.click_rate().alias("click_rate"),
        "computed_at",
    )


def avg_dwell_time(events: DataFrame, window: Windowing = EVERY_MINUTE) -> DataFrame:
    """Compute the truncated and exact mean of non-null dwell times per user and window."""
    return _aggregate_feature(events, ["user_id"], window, AVG_DWELL_TIME).select(
        "user_id",
        "window_start",
        "entity_id",
        TOTALS.avg_dwell_time().alias("avg_dwell_time"),
        TOTALS.exact_mean_dwell().alias("exact_mean"),
        "computed_at",
    )


def engagement_rate(
    events: DataFrame, window: Windowing = SLIDING_15_MINUTES
) -> DataFrame:
    """Compute (likes + shares) / views per item and window, including events with no user ID."""
    return _aggregate_feature(events, ["content_id"], window, ENGAGEMENT_RATE).select(
        "content_id",
        "window_start",
        "window_end",
        "entity_id",
        "views",
        "reactions",
        TOTALS.engagement_rate().alias("engagement_rate"),
        "computed_at",
    )


def category_affinity(events: DataFrame, window: Windowing = EVERY_MINUTE) -> DataFrame:
    """Count events per user, category and window."""
    return _aggregate_feature(
        events, ["user_id", "category"], window, CATEGORY_AFFINITY
    ).select(
        "user_id",
        "category",
        "window_start",
        "entity_id",
        TOTALS.affinity().alias("score"),
        "computed_at",
    )


def user_rollup(events: DataFrame) -> DataFrame:
    """Roll up user features by hour and day in wide format, deriving ratios from summed counts."""
    periods = [
        record(grain=lit(grain), window_start=floor_time("event_time", seconds))
        for grain, seconds in ROLLUP_GRAINS.items()
    ]
    keys = ["user_id", "grain", "window_start"]
    per_category = (
        events.filter(all_not_null("user_id"))
        .select("*", explode_records(*periods))
        .groupBy(*keys, "category")
        .agg(*TOTALS.aggregates())
    )
    top_category = F.min(record(shortfall=-col("events"), category="category"))
    per_user = per_category.groupBy(*keys).agg(
        *sum_columns("events", "clicks", "dwell_sum", "dwell_count"),
        top_category.alias("top"),
    )
    return per_user.select(
        *keys,
        "events",
        TOTALS.click_rate().alias("click_rate"),
        TOTALS.avg_dwell_time().alias("avg_dwell_time"),
        col("top.category").alias("top_category"),
        (-col("top.shortfall")).alias("top_affinity"),
    )


def top_categories(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's top known categories, with their share of the user's total events."""
    scores = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", "category")
        .agg(count("*").alias("score"), F.max("event_time").alias("last_event_time"))
    )
    # Aggregation leaves one row per user and category, so high-volume users don't skew the window.
    share = col("score") / F.sum("score").over(Window.partitionBy("user_id"))
    known_categories = scores.withColumn("share", share).filter(
        col("category") != UNKNOWN
    )
    order_by = [desc("score"), desc("last_event_time"), "category"]
    return top_n_per_group(known_categories, ["user_id"], order_by, top_n).select(
        "user_id", "place", "category", "score", "share", "last_event_time"
    )


def rank_by_engagement(
    rates: DataFrame, partition_cols: list[str], top_n: int
) -> DataFrame:
    """Return the top items per group by ``engagement_rate``, excluding those with no ``views``."""
    order_by = [desc("engagement_rate"), desc("views"), "content_id"]
    return top_n_per_group(
        rates.filter(col("views") > 0), partition_cols, order_by, top_n
    )


def top_content(
    events: DataFrame, window: Windowing = SLIDING_15_MINUTES, top_n: int = 10
) -> DataFrame:
    return rank_by_engagement(
        engagement_rate(events, window), ["window_start"], top_n
    ).select("window_start", "place", "content_id", "views", "engagement_rate")


def engagement_rollup(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute daily engagement per creator, per category and site-wide.

    Events are pre-aggregated to one row per item and day to avoid hot keys in the join.
    """
    per_item = events.groupBy(
        utc_date("event_time").alias("event_date"), "content_id"
    ).agg(*TOTALS.aggregates())
    item_metadata = current_metadata(metadata, "category", "creator_id")
    rollup_levels = explode_records(
        record(rollup_level=lit("creator"), group_id=or_unknown("creator_id")),
        record(rollup_level=lit("category"), group_id=or_unknown("category")),
        record(rollup_level=lit("all"), group_id=lit("")),
    )
    return (
        per_item.join(item_metadata, "content_id", "left")
        .select("*", rollup_levels)
        .groupBy("event_date", "rollup_level", "group_id")
        .agg(
            *sum_columns("events"),
            count("content_id").alias("content_items"),
            *sum_columns("views", "reactions"),
        )
        .withColumn("engagement_rate", TOTALS.engagement_rate())
    )
