"""Queries for watermarks, late events and other data quality issues in the event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featuretide.operators.ticks import Ticks
from featuretide.plans.inputs import AS_OF, PERIOD_TICKS, Inputs
from featuretide.reports import lateness, quality, service
from featuretide.sources.messages import decode_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("user_events")


def event_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each event with its watermark, lateness and whether its minute window had closed."""
    return lateness.annotate_lateness(_events(spark, data_dir))


def late_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events dropped by minute, hour and sliding windows."""
    return lateness.late_counts(_events(spark, data_dir))


def lateness_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by lateness band and by whether they were kept or dropped."""
    return lateness.lateness_bands(_events(spark, data_dir))


def watermark_lag(
    spark: SparkSession, data_dir: str, ticks: Ticks = PERIOD_TICKS
) -> DataFrame:
    """Report the watermark's lag behind wall-clock time at each tick (every minute by default)."""
    return lateness.watermark_lag(_events(spark, data_dir), ticks)


def window_finalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's close time and finalization delay, and which windows are still open."""
    return lateness.window_finalization(_events(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss for each candidate watermark delay, to weigh completeness against latency."""
    return lateness.delay_tradeoff(_events(spark, data_dir))


def partition_watermark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped only because log partitions are interleaved."""
    return lateness.partition_drops(_events(spark, data_dir))


def watermark_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watermark jumps caused by clock skew and the on-time events dropped as a result."""
    return lateness.watermark_jumps(_events(spark, data_dir))


def feature_job_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the feature job's health metrics: records computed, late events and watermark lag."""
    inputs = Inputs(spark, data_dir)
    return service.job_health(inputs.timed_events(), inputs.categories, as_of)


def feature_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-feature latency for each feature, per hour."""
    return service.feature_latency(Inputs(spark, data_dir).timed_events())


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed messages and invalid fields per log partition and hour."""
    messages = Inputs(spark, data_dir).table("event_messages")
    return quality.message_quality(decode_events(messages.spread(messages.read())))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate deliveries distort the user features."""
    return quality.redelivery_impact(Inputs(spark, data_dir).timed_events())
