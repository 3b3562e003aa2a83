"""Reports on event lateness and watermark drops. All reports take raw events as input."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    unix_seconds,
    when,
)

from featuretide.functions.columns import (
    create_literal_df,
    explode_records,
    all_not_null,
    record,
)
from featuretide.functions.numbers import null_to_false, or_zero, ratio_or_zero
from featuretide.functions.times import (
    floor_time,
    seconds_between_floored,
    add_seconds,
    seconds_between_truncated,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.ordered import (
    with_running_extreme,
    max_before,
    min_before,
    running,
)
from featuretide.operators.ticks import Ticks, so_far
from featuretide.operators.watermarks import (
    deadline_arrivals,
    is_behind_watermark,
    is_late,
    lateness_seconds,
    missed_deadline,
    assign_watermarks,
    with_window_status,
)
from featuretide.operators.windows import (
    event_window,
    filter_timed_events,
    window_ends,
    with_event_time,
)
from featuretide.session import materialize
from featuretide.settings import (
    DEFAULTS,
    EVERY_HOUR,
    EVERY_MINUTE,
    HOUR,
    MINUTE,
    SLIDING_15_MINUTES,
    FeatureSettings,
    Windowing,
)

WINDOW_KINDS = {
    "minute": EVERY_MINUTE,
    "hour": EVERY_HOUR,
    "sliding": SLIDING_15_MINUTES,
}
FEATURE_WINDOW_KINDS = {"minute": EVERY_MINUTE, "sliding": SLIDING_15_MINUTES}

# Sentinel upper bound for arrival_seq.
MAX_ARRIVAL_SEQ = 2**63 - 1


def annotate_lateness(
    events: DataFrame, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Return each timestamped event's watermark, lateness and whether its window had closed."""
    return assign_watermarks(events, settings.delay).select(
        "arrival_seq",
        "event_time",
        "watermark",
        lateness_seconds().alias("lateness_seconds"),
        is_behind_watermark().alias("behind"),
        is_late(settings.user_window).alias("dropped"),
    )


def _window_outcomes(
    events: DataFrame, window_kinds: Mapping[str, Windowing], delay: int
) -> DataFrame:
    """Explode timestamped events by ``window_kind`` and ``window``, and add the window status."""
    windows = [
        record(
            window_kind=lit(kind),
            window=record(start=add_seconds(end, -windowing.size), end=end),
        )
        for kind, windowing in window_kinds.items()
        for end in window_ends("event_time", windowing)
    ]
    events = filter_timed_events(events)
    windowed = events.select("*", explode_records(*windows)).filter(
        all_not_null("window.end")
    )
    return with_window_status(windowed, events, list(window_kinds.values()), delay)


def late_counts(
    events: DataFrame,
    window_kinds: Mapping[str, Windowing] = WINDOW_KINDS,
    delay: int = DEFAULTS.delay,
) -> DataFrame:
    """Count the events that were late for some or all of their windows, per window kind.

    Windows close in order, so only an event's first and last windows need to be checked.
    """
    kind = col("window_kind")
    slide = coalesce(
        *[
            when(kind == name, windowing.slide)
            for name, windowing in window_kinds.items()
        ]
    )
    is_first_window = add_seconds("window.end", -slide) <= col("event_time")
    is_last_window = add_seconds("window.start", slide) > col("event_time")
    missed_window = ~col("on_time")
    counts = (
        _window_outcomes(events, window_kinds, delay)
        .groupBy(kind)
        .agg(
            count_if(is_last_window).alias("events"),
            count_if(missed_window & is_first_window).alias("late_events"),
            count_if(missed_window & is_last_window).alias("lost_events"),
            count_if(missed_window).alias("missed_windows"),
        )
    )
    kind_names = explode(lit(list(window_kinds))).alias("window_kind")
    all_kinds = create_literal_df(events.sparkSession, kind_names).join(
        counts, "window_kind", "left"
    )
    status = when(col("late_events") > 0, "orange").otherwise("green")
    return all_kinds.fillna(0).withColumn("status", status)


def lateness_bands(
    events: DataFrame,
    settings: FeatureSettings = DEFAULTS,
    thresholds: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Count events by lateness band and outcome (kept or dropped)."""
    low, high = thresholds
    lateness = col("lateness_seconds")
    band = (
        when(lateness <= low, f"0-{low}")
        .when(lateness <= high, f"{low + 1}-{high}")
        .otherwise(f"over_{high}")
    )
    outcome = when(col("dropped"), "dropped").otherwise("kept")
    band_counts = (
        annotate_lateness(events, settings)
        .groupBy(band.alias("band"), outcome.alias("outcome"))
        .agg(count("*").alias("events"), F.max(lateness).alias("max_lateness_seconds"))
    )
    # The unpartitioned window is safe: three bands and two outcomes give at most six rows.
    share = col("events") / F.sum("events").over(Window.partitionBy())
    return band_counts.select(
        "band", "outcome", "events", share.alias("share"), "max_lateness_seconds"
    )


def watermark_lag(
    events: DataFrame, ticks: Ticks, delay: int = DEFAULTS.delay
) -> DataFrame:
    """Return the watermark and its lag behind processing time at each tick."""
    arrivals = (
        filter_timed_events(events)
        .groupBy(ticks.first_showing("received_at"))
        .agg(F.max("event_time").alias("newest"), count("*").alias("arrived"))
    )
    series = ticks.frame(events.sparkSession).join(arrivals, "tick", "left")
    watermark = add_seconds(F.max("newest").over(so_far("tick")), -delay)
    return series.select(
        "tick",
        watermark.alias("watermark"),
        seconds_between_truncated(watermark, "tick").alias("lag_seconds"),
        or_zero(F.sum("arrived").over(so_far("tick"))).alias("events_seen"),
    )


def window_finalization(
    events: DataFrame,
    window_kinds: Mapping[str, Windowing] = FEATURE_WINDOW_KINDS,
    delay: int = DEFAULTS.delay,
) -> DataFrame:
    """Report each window's closing arrival, finalization delay, and kept and dropped counts."""
    outcomes = (
        _window_outcomes(events, window_kinds, delay)
        .groupBy("window_kind", "window", "closed_by", "closed_at")
        .agg(
            count_if("on_time").alias("kept"),
            count_if(~col("on_time")).alias("dropped"),
        )
    )
    return outcomes.select(
        "window_kind",
        col("window.start").alias("window_start"),
        "closed_by",
        "closed_at",
        seconds_between_truncated("window.end", "closed_at").alias("wait_seconds"),
        col("kept").alias("kept_events"),
        col("dropped").alias("dropped_events"),
    )


def delay_tradeoff(
    events: DataFrame,
    delays: Sequence[int] = (0, 30, 60, 90, 300),
    window_sizes: Sequence[int] = (MINUTE, HOUR),
) -> DataFrame:
    """Count dropped events and affected user windows per tumbling window size and delay."""
    config_cols = ["window_seconds", "delay_seconds"]
    configs = list(product(window_sizes, delays))
    exploded_configs = explode_records(
        *[record(window_seconds=lit(w), delay_seconds=lit(d)) for w, d in configs]
    )

    def compute_deadline(size: int | Column, delay: int | Column) -> Column:
        return add_seconds(floor_time("event_time", size), size + delay)

    events = filter_timed_events(events)
    step = math.gcd(*window_sizes, *delays)
    closing_arrivals = deadline_arrivals(
        events, step, [compute_deadline(*config) for config in configs]
    )
    expanded = events.select("*", exploded_configs).withColumn(
        "deadline", compute_deadline(*map(col, config_cols))
    )
    window_start = floor_time("event_time", col("window_seconds"))
    drop_counts = (
        closing_arrivals.attach(expanded)
        .filter(missed_deadline())
        .groupBy(*config_cols)
        .agg(
            count("*").alias("dropped_events"),
            count_distinct("user_id", window_start).alias("user_windows_hit"),
        )
    )
    all_configs = create_literal_df(events.sparkSession, exploded_configs)
    share = ratio_or_zero("dropped_events", events.agg(count("*")).scalar())
    return (
        all_configs.join(drop_counts, config_cols, "left")
        .fillna(0)
        .select(
            *config_cols,
            "dropped_events",
            share.alias("dropped_share"),
            "user_windows_hit",
        )
    )


def _slowest_partition_closings(
    events: DataFrame, window_size: int, delay: int
) -> DataFrame:
    """Find the arrival by which every log partition's watermark had passed each ``window_end``.

    One arrival closes a contiguous range of windows for its partition, and only the start of
    each range is recorded. Closing arrivals are non-decreasing in event time, so a running
    maximum gives the slowest partition's value without a cross join of partitions and windows.
    """
    watermark_bucket = floor_time(add_seconds("event_time", -delay), window_size).alias(
        "passes"
    )
    # Events in the same watermark bucket span at most two windows, so this set stays small.
    distinct_ends = collect_set(
        add_seconds(floor_time("event_time", window_size), window_size)
    ).alias("ends")
    first_arrival = F.min("arrival_seq").alias("arrival")
    buckets = materialize(
        events.groupBy("log_partition", watermark_bucket).agg(
            first_arrival, distinct_ends
        )
    )
    latest_first = -unix_seconds("passes")
    window_ranges = running(
        buckets, latest_first, ["log_partition"], beyond=min_before("arrival")
    )
    # Nulls sort first, so a null moment represents the unbounded start of the first range.
    timeline = (
        window_ranges.select(
            add_seconds("passes", window_size), coalesce("beyond", lit(MAX_ARRIVAL_SEQ))
        )
        .union(
            buckets.groupBy("log_partition")
            .min("arrival")
            .select(lit(None), "min(arrival)")
        )
        .union(buckets.select(explode("ends"), lit(None)))
        .toDF("moment", "closing")
    )
    boundaries = timeline.groupBy("moment", isnull("closing")).agg(
        F.max("closing").alias("closing")
    )
    epoch_seconds = unix_seconds("moment")
    return (
        with_running_extreme(
            materialize(boundaries),
            epoch_seconds,
            "closing",
            "held_until",
            greatest=True,
        )
        .filter(col("closing").isNull())
        .select(col("moment").alias("window_end"), "held_until")
        .distinct()
    )


def partition_drops(
    events: DataFrame, window_size: int = MINUTE, delay: int = DEFAULTS.delay
) -> DataFrame:
    """Compare drop counts under a global watermark and the minimum per-partition watermark."""
    events = filter_timed_events(events)
    windowing = Windowing.tumbling(window_size)
    windowed = with_window_status(
        events.select("*", event_window(windowing)), events, [windowing], delay
    )
    closing_arrivals = Lookup(
        materialize(_slowest_partition_closings(events, window_size, delay)),
        ["window_end"],
    )
    return (
        closing_arrivals.attach(windowed.withColumn("window_end", col("window.end")))
        .groupBy(
            "log_partition", floor_time("received_at", HOUR).alias("received_hour")
        )
        .agg(
            count("*").alias("events"),
            count_if(~col("on_time")).alias("dropped_global"),
            count_if(col("arrival_seq") > col("held_until")).alias("dropped_held"),
        )
    )


def watermark_jumps(
    events: DataFrame, window_size: int = MINUTE, delay: int = DEFAULTS.delay
) -> DataFrame:
    """Report clock-skewed events that moved the watermark into the future, and the drops caused.

    An event's leader is the earlier event that set its watermark. A drop is attributed to the
    leader if the event's window would still have been open based on ingestion time.
    """
    is_ahead = add_seconds("event_time", -delay) > col("received_at")
    # Invert arrival_seq so that the earlier arrival wins ties on event time.
    leader_candidate = record(
        time="event_time", precedence=bitwise_not("arrival_seq"), is_ahead=is_ahead
    )
    events_with_leader = running(
        with_event_time(events), "arrival_seq", leader=max_before(leader_candidate)
    )
    is_jump = is_ahead & ~null_to_false(col("event_time") <= col("leader.time"))
    closes_at = add_seconds(floor_time("event_time", window_size), window_size + delay)
    is_dropped_by_skew = (closes_at <= col("leader.time")) & (
        closes_at > col("received_at")
    )
    own_jump_seq = when(is_jump, col("arrival_seq"))
    leader_jump_seq = when(col("leader.is_ahead"), bitwise_not("leader.precedence"))
    is_affected = col("jump") != col("arrival_seq")
    details = record(
        user_id="user_id",
        event_time="event_time",
        ahead_seconds=seconds_between_floored("received_at", "event_time"),
    )
    jumps = (
        events_with_leader.filter(all_not_null("event_time"))
        .withColumn("jump", explode(array(own_jump_seq, leader_jump_seq)))
        .filter(all_not_null("jump"))
        .groupBy("jump")
        .agg(
            min_by(details, "arrival_seq").alias("details"),
            count_if(is_affected).alias("events_led"),
            count_if(is_affected & is_dropped_by_skew).alias("events_lost"),
        )
    )
    return jumps.selectExpr(
        "jump AS arrival_seq", "details.*", "events_led", "events_lost"
    )
