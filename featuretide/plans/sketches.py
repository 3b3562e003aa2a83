"""Approximate aggregations using bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.jobs.reach import update_reach
from featuretide.plans.inputs import Inputs
from featuretide.reports import sketches
from featuretide.session import new_scratch_path


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly lateness percentiles for tuning the watermark delay."""
    return sketches.lateness_quantiles(Inputs(spark, data_dir).read("user_events"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time percentiles, which are robust to outliers, per category and day."""
    return sketches.dwell_quantiles(Inputs(spark, data_dir).categorized_events())


def approx_content_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per item from stored, mergeable sketches."""
    return update_reach(
        Inputs(spark, data_dir).read("user_events"), new_scratch_path(spark, "reach")
    )


def approx_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of feature keys updated per hour and the growth of the store."""
    return sketches.store_growth(Inputs(spark, data_dir).read("feature_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as bots and viral items, that account for at least 1% of events."""
    return sketches.hot_keys(Inputs(spark, data_dir).read("user_events"))
