"""Offline feature tables: exact backfills and training data with streaming semantics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featuretide.functions.times import floor_time, instant, add_seconds, utc_date
from featuretide.operators.days import ALL_DATES, DateRange
from featuretide.operators.features import (
    FEATURE_ROW_SCHEMA,
    compute_features,
    replay_features,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.windows import filter_timed_events, with_event_time
from featuretide.settings import DAY, DEFAULTS, FeatureSettings
from featuretide.sources.outputs import PartitionedTable
from featuretide.sources.schemas import TABLE_SCHEMAS


def backfill(
    events: DataFrame,
    categories: Lookup,
    output: str,
    cutoff: datetime | None = None,
    days: DateRange = ALL_DATES,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Recompute features from all raw events with an event time before the cutoff, even late ones.

    ``output/features`` is partitioned by window start date. A run overwrites every partition in
    ``days``, including those it produces no rows for, and leaves the others unchanged. Events in
    that range without a parseable event time go to ``output/untimed``, partitioned by received
    date. Returns the feature table.

    Each task writes one file per day, so backfill a long history a few days at a time.
    """
    spark = events.sparkSession
    untimed = with_event_time(events.filter(days.hold("received_at"))).filter(
        "event_time is null"
    )
    schema = f"{TABLE_SCHEMAS['user_events']}, received_date date"
    PartitionedTable(spark, f"{output}/untimed", schema, "received_date").replace(
        untimed.withColumn("received_date", utc_date("received_at")).hint("rebalance"),
        days,
    )

    timed_events = filter_timed_events(
        events.filter(days.may_hold_raw(settings.longest_window))
    )
    if cutoff is not None:
        timed_events = timed_events.filter(col("event_time") < instant(cutoff))
    features = compute_features(timed_events, categories, settings).filter(
        days.hold("window_start")
    )
    schema = f"{FEATURE_ROW_SCHEMA}, window_date date"
    table = PartitionedTable(spark, f"{output}/features", schema, "window_date")
    table.replace(features.withColumn("window_date", utc_date("window_start")), days)
    return table.read()


def training_replay(
    events: DataFrame,
    categories: Lookup,
    output: str,
    period_days: int = 1,
    days: DateRange = ALL_DATES,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Write training features that match what the stream served, partitioned by ``period_date``.

    Windows that reach the end of their period are excluded because they depend on events from
    the next period. A run overwrites the periods that start within ``days``; the watermark
    reflects all raw events. Returns the full table.
    """
    period = period_days * DAY
    timed_events = filter_timed_events(
        events.filter(days.may_hold_raw(overhang=period - DAY))
    )
    watermark_events = _filter_watermark_events(
        events, days, period - DAY + settings.delay
    )
    replayed = replay_features(timed_events, categories, settings, watermark_events)
    features = replayed.withColumn("period_start", floor_time("window_start", period))
    in_period = days.hold("period_start") & (
        col("window_end") < add_seconds("period_start", period)
    )
    schema = f"{FEATURE_ROW_SCHEMA}, period_date date"
    table = PartitionedTable(events.sparkSession, output, schema, "period_date")
    table.replace(
        features.filter(in_period).withColumn("period_date", utc_date("period_start")),
        days,
    )
    return table.read()


def _filter_watermark_events(
    events: DataFrame, days: DateRange, lookahead: int
) -> DataFrame:
    """Select the timed events that determine when windows in ``days`` close, using filter pushdown.

    Earlier events close none of these windows. An event past the lookahead closes all of them, so
    it is kept if it arrived before the last in-range event. For the remaining future events, a
    single sentinel is enough to show that one exists.
    """
    in_range = events.filter(days.may_hold_raw(lookahead))
    if days.last is None:
        return filter_timed_events(in_range)
    future = events.filter(~DateRange(last=days.last).may_hold_raw(lookahead))
    early_arrivals = future.filter(
        col("arrival_seq") < in_range.agg(F.max("arrival_seq")).first()[0]
    )
    sentinel_seqs = [
        row.arrival_seq
        for row in filter_timed_events(future).select("arrival_seq").take(1)
    ]
    return filter_timed_events(
        in_range.union(early_arrivals).union(
            future.filter(col("arrival_seq").isin(sentinel_seqs))
        )
    )
