"""Restate the affinity history after content is newly categorized or recategorized."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from featuretide.functions.columns import all_not_null, record
from featuretide.functions.measures import TOTALS
from featuretide.functions.times import floor_time
from featuretide.jobs.publish import publish_corrections
from featuretide.jobs.snapshot import logged_snapshot
from featuretide.operators.features import (
    CATEGORY_AFFINITY,
    Scope,
    group_keys,
    aggregate_expanded_events,
    to_feature_rows,
)
from featuretide.operators.lookup import Lookup, apply_bloom_filter
from featuretide.operators.metadata import (
    FROM_RESTATEMENT,
    category_lookup,
    or_unknown,
    with_category,
)
from featuretide.operators.windows import filter_timed_events
from featuretide.session import materialize, stored
from featuretide.settings import DEFAULTS, FeatureSettings
from featuretide.sources.feature_store import WINDOW_KEY, FeatureStore
from featuretide.sources.logs import MessageLog
from featuretide.sources.outputs import BatchTable


def restate_affinity(
    store: FeatureStore,
    snapshots: BatchTable,
    events: DataFrame,
    metadata: DataFrame,
    log: MessageLog | None = None,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Restate affinity history from the latest of ``snapshots`` to the categories in ``metadata``.

    Only stored windows in which a user interacted with a recategorized item are recomputed, using
    all their raw events. Rows left with no events are deleted, and changes visible to readers are
    published to the log. The new snapshot is committed last, so a retry completes an interrupted
    run and further reruns are no-ops. Returns the old and new values for each key whose served
    value changed.
    """
    old_snapshot = snapshots.read_last()
    new_snapshot = materialize(logged_snapshot(metadata))
    recomputed = _recompute_affinity(
        store, filter_timed_events(events), old_snapshot, new_snapshot, settings
    )
    value_struct = record(value="value", computed_at="computed_at")
    existing = store.history().select(*WINDOW_KEY, value_struct.alias("held"))
    changes = stored(
        recomputed.withColumn("is_removed", isnull("value"))
        .join(existing.filter(CATEGORY_AFFINITY.owns_key()), WINDOW_KEY, "left")
        .filter(~col("held").eqNullSafe(when(all_not_null("value"), value_struct)))
        .drop("held"),
        "changes",
    )

    before = stored(_read_served_features(store, changes, "before"), "served")
    if not changes.isEmpty():
        store.correct(changes)
    if log is not None:
        publish_corrections(store, log)
    if not _find_recategorized_items(old_snapshot, new_snapshot).isEmpty():
        snapshots.append(new_snapshot.withColumn("source", lit(FROM_RESTATEMENT)))

    action = when(isnull("before"), "insert").when(isnull("after"), "delete")
    comparison = before.join(
        _read_served_features(store, changes, "after"), "entity_id", "full"
    )
    return comparison.filter(~col("before").eqNullSafe(col("after"))).select(
        "entity_id",
        action.otherwise("update").alias("action"),
        col("before.window_start").alias("old_window_start"),
        col("before.score").alias("old_score"),
        "after.*",
    )


def _read_served_features(
    store: FeatureStore, keys: DataFrame, output_col: str
) -> DataFrame:
    """Read the served values for ``keys``, including deterministic Bloom filter false positives."""
    served = struct(
        "window_start", col("value").cast("long").alias("score"), "computed_at"
    )
    latest = apply_bloom_filter(store.latest(), keys, ["entity_id"])
    return latest.select("entity_id", served.alias(output_col))


def _find_recategorized_items(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    old_categories = old_snapshot.select("content_id", col("category").alias("was"))
    joined = old_categories.join(
        new_snapshot.select("content_id", "category"), "content_id", "full"
    )
    recategorized = joined.filter(or_unknown("was") != or_unknown("category"))
    return recategorized.select("content_id", or_unknown("was").alias("was"))


def _recompute_affinity(
    store: FeatureStore,
    events: DataFrame,
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    settings: FeatureSettings,
) -> DataFrame:
    """Recompute scores for each user and stored window with an event on a recategorized item.

    Each such event is also emitted under its old category but excluded from that count, so a
    score left with no events still gets a row with a null ``value``.
    """
    window_size = settings.user_window.size
    keys = ["user_id", "period"]
    events = events.select("user_id", "content_id", "event_time")
    events = events.filter(all_not_null("user_id")).withColumn(
        "period", floor_time("event_time", window_size)
    )
    events = events.filter(
        unix_seconds("period") + window_size <= lit(store.changelog.last_batch())
    )
    events = Lookup(
        _find_recategorized_items(old_snapshot, new_snapshot), ["content_id"]
    ).attach(events)
    candidates = with_category(
        apply_bloom_filter(events, events.filter(all_not_null("was")), keys),
        category_lookup(new_snapshot),
    )
    candidates = stored(
        candidates.select("user_id", "event_time", "category", "was"), "touched"
    )

    def aggregate_affected_windows(expanded: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*group_keys(expanded, ["user_id", "window"]))
        affected = expanded.withColumn("moves", count("was").over(window_spec)).filter(
            "moves > 0"
        )
        category_versions = posexplode(array("now", "was")).alias("age", "category")
        exploded = affected.withColumnRenamed("category", "now").select(
            "*", category_versions
        )
        exploded = exploded.filter(all_not_null("category")).withColumn(
            "subject", Scope.USER_CATEGORY.subject()
        )
        counted_event_time = when(col("age") == 0, col("event_time"))
        return exploded.groupBy(*group_keys(exploded)).agg(
            nullif(count(counted_event_time), lit(0)).alias("events"),
            F.max(counted_event_time).alias("last_event_time"),
        )

    aggregated = aggregate_expanded_events(
        candidates, None, settings, aggregate_affected_windows, [CATEGORY_AFFINITY]
    )
    feature_rows = to_feature_rows(aggregated, TOTALS, features=[CATEGORY_AFFINITY])
    return feature_rows.select(
        *WINDOW_KEY, "window_end", "feature_name", "value", "computed_at"
    )
