"""Daily correction of stored feature windows that dropped late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from featuretide.functions.columns import all_not_null
from featuretide.functions.measures import TOTALS
from featuretide.jobs.snapshot import logged_snapshot
from featuretide.operators.days import ALL_DATES, DateRange
from featuretide.operators.features import (
    GROUP,
    expand_events,
    replay_features,
    to_feature_rows,
)
from featuretide.operators.lookup import Lookup, apply_bloom_filter
from featuretide.operators.metadata import (
    FROM_RESTATEMENT,
    category_lookup,
    with_category,
)
from featuretide.operators.watermarks import (
    is_window_closed,
    assign_watermarks,
    with_routing,
)
from featuretide.operators.windows import filter_timed_events
from featuretide.session import stored
from featuretide.settings import DEFAULTS, FeatureSettings
from featuretide.sources.feature_store import WINDOW_KEY, FeatureStore
from featuretide.sources.job_tables import JobTables


def load_history(
    events: DataFrame,
    metadata: DataFrame,
    output: str,
    settings: FeatureSettings = DEFAULTS,
) -> tuple[FeatureStore, JobTables]:
    """Bootstrap a store and its late-event and category tables as if raw events had been streamed.

    Later calls can load newer or older ranges of history; they reuse the first category snapshot.
    """
    spark = events.sparkSession
    store = FeatureStore(spark, f"{output}/store")
    tables = JobTables(spark, output, events)
    tables.categories.append(logged_snapshot(metadata), batch=0)
    categories = category_lookup(tables.categories.read_last())
    store.add(
        replay_features(filter_timed_events(events), categories, settings),
        keep_older=True,
    )
    routed = with_routing(assign_watermarks(events, settings.delay), settings)
    tables.late.append(with_category(routed.filter(col("is_late")), categories))
    return store, tables


def correct_features(
    store: FeatureStore,
    tables: JobTables,
    raw_events: DataFrame | None = None,
    days: DateRange = ALL_DATES,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Recompute the windows in ``days`` that dropped late events and merge them into the store.

    The job's late events only identify the affected windows. Ratios can't be updated incrementally,
    so those windows are re-aggregated from the job's event log, or from ``raw_events`` for a
    bootstrapped history. In both cases an event keeps the category used in the store and is never
    double-counted.

    Only rows that differ from the stored ones are written, so a rerun writes nothing. Returns
    every affected window with its old and new values.
    """
    repairs = stored(plan_repairs(store, tables, raw_events, days, settings), "repairs")
    changes = repairs.filter(~col("stored").eqNullSafe(struct("value", "computed_at")))
    if not changes.isEmpty():
        store.correct(changes)
    return repairs.select(
        *WINDOW_KEY,
        "feature_name",
        "late_events",
        col("stored.value").alias("old_value"),
        col("value").alias("new_value"),
        "computed_at",
        when(col("stored").isNull(), "insert").otherwise("update").alias("action"),
    )


def find_affected_windows(
    tables: JobTables,
    categories: Lookup | None,
    days: DateRange,
    settings: FeatureSettings,
) -> DataFrame:
    """Count the dropped ``late_events`` for each subject and window in ``days``."""
    late_events = tables.late.read().filter(
        days.hold_date("event_date", settings.longest_window)
    )
    dropped = expand_events(late_events, categories, settings).filter(
        is_window_closed(col("window.end"))
    )
    groups = dropped.filter(days.hold("window.start")).groupBy(*GROUP)
    return groups.agg(count("*").alias("late_events"))


def plan_repairs(
    store: FeatureStore,
    tables: JobTables,
    raw_events: DataFrame | None,
    days: DateRange,
    settings: FeatureSettings,
) -> DataFrame:
    """Recompute affected windows and join them to their ``stored`` values. Reads only ``days``."""
    has_log = tables.events.last_batch() is not None
    snapshot = tables.categories.read_last()
    if has_log:
        events = tables.events.read().filter(
            days.hold_date("event_date", settings.longest_window)
        )
    elif raw_events is not None:
        events = filter_timed_events(
            raw_events.filter(days.may_hold_raw(settings.longest_window))
        )
    else:
        raise ValueError("the job has no event log, so the raw events must be given")
    # Logged events include their category, which stays valid until the history is restated.
    use_logged_categories = (
        has_log and snapshot.filter(col("source") == FROM_RESTATEMENT).isEmpty()
    )
    categories = None if use_logged_categories else category_lookup(snapshot)
    affected = Lookup(
        stored(find_affected_windows(tables, categories, days, settings), "missed"),
        GROUP,
    )
    expanded = expand_events(events, categories, settings)
    aggregated = (
        affected.attach(
            expanded
            if affected.is_small
            else apply_bloom_filter(expanded, affected.rows, GROUP)
        )
        .filter(all_not_null("late_events"))
        .groupBy(*GROUP, "late_events")
        .agg(*TOTALS.aggregates())
    )
    recomputed = to_feature_rows(aggregated, TOTALS).select(
        *WINDOW_KEY, "window_end", "feature_name", "value", "computed_at", "late_events"
    )
    recomputed = stored(recomputed, "recounts")
    stored_value = struct("value", "computed_at").alias("stored")
    history = apply_bloom_filter(store.history(days), recomputed, WINDOW_KEY).select(
        *WINDOW_KEY, stored_value
    )
    return recomputed.join(history, WINDOW_KEY, "left")
