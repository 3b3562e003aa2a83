"""Category snapshots, event enrichment, and enrichment quality reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuretide.jobs.snapshot import load_snapshot
from featuretide.operators import metadata
from featuretide.plans.inputs import AS_OF, PERIOD_START, Inputs
from featuretide.reports import enrichment
from featuretide.session import new_scratch_path

JOB_STARTS = (
    PERIOD_START - timedelta(days=1),
    PERIOD_START - timedelta(minutes=30),
    AS_OF,
)


def load_metadata_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature job's initial category snapshot from raw messages or the defaults."""
    inputs = Inputs(spark, data_dir)
    log = inputs.table("metadata_messages")
    defaults = inputs.read("default_categories")
    return load_snapshot(spark, log, new_scratch_path(spark, "snapshot"), defaults)


def metadata_or_defaults(
    spark: SparkSession, data_dir: str, starts: Sequence[datetime] = JOB_STARTS
) -> DataFrame:
    """Return the category snapshot as of each job start time, falling back to the defaults."""
    inputs = Inputs(spark, data_dir)
    changelog = inputs.read("content_metadata")
    defaults = inputs.read("default_categories")
    return metadata.snapshots_at(changelog, defaults, starts)


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its item's current category."""
    inputs = Inputs(spark, data_dir)
    enriched = metadata.with_category(inputs.read("user_events"), inputs.categories)
    return enriched.select(
        "arrival_seq", "user_id", "content_id", "category", "matched"
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its item's category as of the event's arrival time, if any."""
    inputs = Inputs(spark, data_dir)
    records = metadata.category_records(inputs.read("content_metadata"))
    enriched = metadata.with_record_as_of(
        inputs.read("user_events"), records, "category"
    )
    offset = col("known.log_offset").alias("metadata_offset")
    return enriched.select("arrival_seq", "content_id", "known.category", offset)


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's category history as SCD Type 2 validity intervals."""
    return metadata.category_periods(Inputs(spark, data_dir).read("content_metadata"))


def unknown_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items whose events resolve to the unknown category, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    return enrichment.unknown_content(
        inputs.read("user_events"), inputs.read("content_metadata")
    )


def affinity_join_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affinity scores that differ between latest and point-in-time metadata joins."""
    inputs = Inputs(spark, data_dir)
    changelog = inputs.read("content_metadata")
    return enrichment.affinity_join_divergence(inputs.timed_events(), changelog)


def frozen_snapshot_drift(
    spark: SparkSession, data_dir: str, job_start: datetime = PERIOD_START
) -> DataFrame:
    """Report hourly drift of a category snapshot taken at ``job_start`` and never refreshed."""
    inputs = Inputs(spark, data_dir)
    events = inputs.read("user_events")
    changelog = inputs.read("content_metadata")
    return enrichment.snapshot_drift(events, changelog, job_start)
