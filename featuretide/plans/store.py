"""Feature store monitoring panels, reports and maintenance jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from featuretide.jobs.compaction import compact_log
from featuretide.jobs.merge import import_changelog, merge_features, get_serving_table
from featuretide.jobs.validation import validate_records
from featuretide.operators.features import replay_latest
from featuretide.operators.latest import latest_features
from featuretide.operators.serving import served_features
from featuretide.operators.ticks import Ticks
from featuretide.plans.inputs import AS_OF, PERIOD_TICKS, Inputs
from featuretide.reports import monitor, store
from featuretide.session import new_scratch_path


def _read_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("feature_log")


def _read_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_features(_read_feature_log(spark, data_dir))


def latest_feature_listing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List each key's latest value and its age, ranked from newest to oldest."""
    return monitor.listing(_read_latest_features(spark, data_dir), as_of)


def feature_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how recently each of the four features was computed."""
    latest = latest_features(_read_feature_log(spark, data_dir), **monitor.key_totals())
    return monitor.freshness(monitor.feature_totals(latest), as_of)


def store_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the store's record count, distinct key count and time since its last update."""
    return monitor.health(monitor.log_totals(_read_feature_log(spark, data_dir)), as_of)


def search_entities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """For each search term, return the latest features whose key contains it."""
    search_terms = Inputs(spark, data_dir).read("search_terms")
    return monitor.search(_read_latest_features(spark, data_dir), search_terms, as_of)


def store_health_timeline(
    spark: SparkSession, data_dir: str, ticks: Ticks = PERIOD_TICKS
) -> DataFrame:
    """Reconstruct per-minute store health metrics to identify past outages."""
    return monitor.health_timeline(_read_feature_log(spark, data_dir), ticks)


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validity interval and flag out-of-order overwrites."""
    return store.record_history(_read_feature_log(spark, data_dir))


def feature_update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature's keys are updated."""
    return store.update_cadence(_read_feature_log(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the store has current features for each active user and item."""
    return store.coverage(
        Inputs(spark, data_dir).categorized_events(),
        _read_latest_features(spark, data_dir),
    )


def user_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest features into one row per user for model input."""
    return store.user_vectors(_read_latest_features(spark, data_dir))


def served_features_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four feature values in the store as of each event's arrival time."""
    inputs = Inputs(spark, data_dir)
    events = inputs.read("user_events")
    feature_log = inputs.read("feature_log")
    return served_features(events, inputs.categories, feature_log)


def feature_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into valid and quarantine tables, and return one row per validation error."""
    output = new_scratch_path(spark, "validation")
    quarantined = validate_records(_read_feature_log(spark, data_dir), output)
    return quarantined.select(
        "log_offset", explode("faults").alias("fault"), "entity_id"
    )


def feature_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw feature changelog to the latest message per key, applying tombstones."""
    messages = Inputs(spark, data_dir).read("feature_messages")
    return compact_log(messages, new_scratch_path(spark, "compaction"))


def feature_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert replayed features into the existing store, preserving keys with no new value."""
    inputs = Inputs(spark, data_dir)
    table = get_serving_table(spark, new_scratch_path(spark, "merge"))
    import_changelog(table, inputs.read("feature_log"))
    return merge_features(
        table, replay_latest(inputs.timed_events(), inputs.categories)
    )
