"""Backfills, replays, corrections, and batch/stream divergence reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuretide.functions.times import instant
from featuretide.jobs import backfill
from featuretide.jobs.correction import correct_features, load_history
from featuretide.jobs.restatement import restate_affinity
from featuretide.jobs.snapshot import logged_snapshot
from featuretide.jobs.study import SNAPSHOT_SIZE, run_divergence_study
from featuretide.operators.features import (
    CATEGORY_AFFINITY,
    compare_features,
    compute_features,
)
from featuretide.operators.metadata import category_lookup
from featuretide.plans.inputs import AS_OF, LAST_MIDNIGHT, PERIOD_START, Inputs
from featuretide.reports import divergence
from featuretide.session import new_scratch_path
from featuretide.sources.feature_store import FeatureStore
from featuretide.sources.job_tables import JobTables
from featuretide.sources.logs import FolderLog

BACKFILL_CUTOFF = AS_OF - timedelta(hours=1)


def _compare_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return compare_features(inputs.timed_events(), inputs.categories)


def feature_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Backfill all four features into an offline table from all events before ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    output = new_scratch_path(spark, "backfill")
    table = backfill.backfill(
        inputs.read("user_events"), inputs.categories, output, cutoff
    )
    return table.drop("window_date")


def feature_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the exact streaming output in batch: closed windows, excluding late events."""
    return Inputs(spark, data_dir).replayed_features()


def training_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write replayed features as training data, excluding windows that end on the next day."""
    inputs = Inputs(spark, data_dir)
    output = new_scratch_path(spark, "training")
    return backfill.training_replay(
        inputs.read("user_events"), inputs.categories, output
    )


def daily_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the streaming history into a store, then correct windows that dropped late events."""
    inputs = Inputs(spark, data_dir)
    events = inputs.read("user_events")
    metadata = inputs.read("content_metadata")
    output = new_scratch_path(spark, "history")
    return correct_features(*load_history(events, metadata, output), events)


def affinity_restatement(
    spark: SparkSession, data_dir: str, built_at: datetime = PERIOD_START
) -> DataFrame:
    """Restate an affinity history built with stale categories and return the changes."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "restatement")
    events = inputs.read("user_events")
    metadata = inputs.read("content_metadata")
    store = FeatureStore(spark, f"{root}/store")
    snapshots = JobTables(spark, root).categories
    snapshots.append(
        logged_snapshot(metadata.filter(col("received_at") <= instant(built_at)))
    )
    categories = category_lookup(snapshots.read_last())
    store.add(
        compute_features(
            inputs.timed_events(), categories, features=[CATEGORY_AFFINITY]
        )
    )
    return restate_affinity(
        store, snapshots, events, metadata, FolderLog(spark, f"{root}/log")
    )


def batch_stream_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and stream values per entity and window, with the cause of any difference."""
    return divergence.window_divergence(_compare_batch_and_stream(spark, data_dir))


def snapshot_divergence_study(
    spark: SparkSession, data_dir: str, size: int = SNAPSHOT_SIZE
) -> DataFrame:
    """Export the first ``size`` event messages and compare their batch and stream features."""
    messages = Inputs(spark, data_dir).read("event_messages")
    return run_divergence_study(messages, new_scratch_path(spark, "export"), size)


def batch_speed_serving_view(
    spark: SparkSession, data_dir: str, boundary: datetime = LAST_MIDNIGHT
) -> DataFrame:
    """Return the latest value per key: batch layer up to ``boundary``, speed layer after it."""
    inputs = Inputs(spark, data_dir)
    return divergence.serving_view(inputs.timed_events(), inputs.categories, boundary)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and stream distributions of each feature."""
    event_count = Inputs(spark, data_dir).read("user_events").count()
    return divergence.distribution_skew(
        _compare_batch_and_stream(spark, data_dir), event_count
    )


def ranking_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping late events changes each window's top ten items."""
    return divergence.ranking_divergence(Inputs(spark, data_dir).timed_events())
