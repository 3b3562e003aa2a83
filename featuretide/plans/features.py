"""Queries for individual features and derived profiles and rankings. Late events are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from featuretide.models.behaviour import build_type_profiles
from featuretide.operators.windows import windowed_aggregate
from featuretide.plans.inputs import Inputs
from featuretide.reports import features
from featuretide.settings import SLIDING_15_MINUTES


def click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each user's events that are clicks, per minute."""
    return features.click_rate(Inputs(spark, data_dir).timed_events())


def avg_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean dwell time per minute, both truncated and exact."""
    return features.avg_dwell_time(Inputs(spark, data_dir).timed_events())


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's likes and shares per view, in 15-minute windows with a 5-minute slide."""
    return features.engagement_rate(Inputs(spark, data_dir).timed_events())


def category_affinity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, category and minute."""
    return features.category_affinity(Inputs(spark, data_dir).categorized_events())


def user_feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's click rate, dwell time and top category, per hour and per day."""
    return features.user_rollup(Inputs(spark, data_dir).categorized_events())


def sliding_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and distinct users per category with a custom sliding-window aggregation."""
    aggregates = [
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("dwell_time_ms").alias("dwell_sum"),
        F.max("dwell_time_ms").alias("dwell_max"),
        F.max("event_time").alias("last_event_time"),
    ]
    events = Inputs(spark, data_dir).categorized_events()
    return windowed_aggregate(events, ["category"], SLIDING_15_MINUTES, aggregates)


def top_content_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by engagement rate in each sliding window."""
    return features.top_content(Inputs(spark, data_dir).timed_events())


def user_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three categories by event count over the full history."""
    return features.top_categories(Inputs(spark, data_dir).categorized_events())


def creator_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily engagement per creator, per category and site-wide."""
    inputs = Inputs(spark, data_dir)
    return features.engagement_rollup(
        inputs.timed_events(), inputs.read("content_metadata")
    )


def user_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event type distribution and typical dwell time of each labelled behaviour type."""
    inputs = Inputs(spark, data_dir)
    return build_type_profiles(inputs.read("user_events"), inputs.read("user_labels"))
