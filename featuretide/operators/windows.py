"""Event-time parsing and window assignment for both batch and streaming input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from featuretide.functions.columns import (
    ColumnOrName,
    to_column,
    evaluate_once,
    all_not_null,
    record,
)
from featuretide.functions.times import (
    EPOCH,
    floor_time,
    instant,
    parse_sender_time,
    add_seconds,
)
from featuretide.settings import Windowing


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where the sender's timestamp cannot be parsed."""
    return events.withColumn("event_time", parse_sender_time("event_timestamp"))


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop events whose timestamp cannot be parsed."""
    parsed = events.withColumn(
        "event_time", evaluate_once(parse_sender_time("event_timestamp"))
    )
    return parsed.filter(all_not_null("event_time"))


def event_window(windowing: Windowing) -> Column:
    """Return the event-time window column. Selecting it yields one row per event and window."""
    size = f"{windowing.size} seconds"
    slide = f"{windowing.slide} seconds"
    return F.window("event_time", size, slide)


def window_bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def window_ends(timestamp: ColumnOrName, windowing: Windowing) -> list[Column]:
    """Return the end times of the windows containing ``timestamp``, latest first.

    The last one can be null if the window size is not a multiple of the slide.
    """
    latest_start = floor_time(timestamp, windowing.slide)
    ends = [
        add_seconds(latest_start, windowing.size - step * windowing.slide)
        for step in range(math.ceil(windowing.size / windowing.slide))
    ]
    if windowing.size % windowing.slide:
        ends[-1] = when(ends[-1] > to_column(timestamp), ends[-1])
    return ends


def as_event_window(windowed: DataFrame) -> DataFrame:
    """Add metadata so a streaming watermark can close a ``window`` built without ``event_window``."""
    if not windowed.isStreaming:
        return windowed
    metadata = {**windowed.schema["event_time"].metadata, "spark.timeWindow": True}
    return windowed.withMetadata("window", metadata)


def aggregate_per_window(
    windowed: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by key and ``window``, for rows that already have an ``event_window`` column.

    A streaming watermark starts at the Unix epoch and would drop any earlier window, even for the
    log's first event. Such windows are therefore stored in state under a placeholder window that
    covers the first second of 1970.
    """
    if not windowed.isStreaming:
        return windowed.groupBy(*keys, "window").agg(*aggregates)
    window, epoch = col("window"), instant(EPOCH)
    is_pre_epoch = window["end"] <= epoch
    state_window = when(
        is_pre_epoch, record(start=epoch, end=add_seconds(epoch, 1))
    ).otherwise(window)
    return (
        windowed.withColumns(
            {"window": state_window, "early_window": when(is_pre_epoch, window)}
        )
        .withMetadata("window", windowed.schema["window"].metadata)
        .groupBy(*keys, "window", "early_window")
        .agg(*aggregates)
        .withColumn("window", coalesce("early_window", "window"))
        .drop("early_window")
    )


def windowed_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    windowing: Windowing,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate events by key and tumbling or sliding window over ``event_time``."""
    grouped = aggregate_per_window(
        events.select("*", event_window(windowing)), keys, aggregates
    )
    return grouped.select(*keys, *window_bounds(), *grouped.columns[len(keys) + 1 :])
