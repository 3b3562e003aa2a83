"""Per-event watermarks and window finalization.

An event's watermark is the maximum event time among earlier arrivals, minus the delay. The event
is excluded from every window that ends at or before that watermark. Spark's own watermark advances
only between micro-batches, so what it drops depends on timing; this one depends only on the log.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    min_by,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from featuretide.functions.columns import explode_records, all_not_null, record
from featuretide.functions.numbers import null_to_false
from featuretide.functions.times import (
    floor_time,
    add_seconds,
    seconds_between_truncated,
    utc_date,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.ordered import (
    ScanSummary,
    with_running_extreme,
    max_before,
    running,
)
from featuretide.operators.windows import filter_timed_events, window_ends
from featuretide.session import materialize
from featuretide.settings import FeatureSettings, Windowing

# Sample one in this many arrivals to choose the block boundaries for a large log.
ARRIVAL_SAMPLE_SIZE = 256


def with_watermark(
    events: DataFrame,
    delay: int,
    prior_max_time: Column | None = None,
    outline: ScanSummary | None = None,
) -> DataFrame:
    """Add ``newest_before`` (the maximum event time among earlier arrivals) and ``watermark``.

    If ``events`` continues an existing log, ``prior_max_time`` is that log's maximum event time.
    """
    running_max = max_before("event_time")
    result = running(events, "arrival_seq", outline=outline, newest_before=running_max)
    if prior_max_time is not None:
        result = result.withColumn(
            "newest_before", greatest("newest_before", prior_max_time)
        )
    return result.withColumn("watermark", add_seconds("newest_before", -delay))


def assign_watermarks(events: DataFrame, delay: int) -> DataFrame:
    """Filter raw events to those with a valid event time and apply ``with_watermark``.

    The input is read twice. Only the first arrival of each event time can advance the watermark,
    so one aggregation yields both each block's initial state and a sample for the block boundaries.
    """
    events = filter_timed_events(events)
    is_sampled = pmod(xxhash64("arrival_seq"), lit(ARRIVAL_SAMPLE_SIZE)) == 0
    grouped = events.groupBy(
        "event_time", when(is_sampled, col("arrival_seq")).alias("own")
    )
    first_arrivals = materialize(
        grouped.agg(F.min("arrival_seq").alias("arrival_seq")).drop("own")
    )
    return with_watermark(
        events,
        delay,
        outline=ScanSummary(first_arrivals, first_arrivals.filter(is_sampled)),
    )


def lateness_seconds() -> Column:
    """Return the seconds by which an event lags ``newest_before``, or 0 if it is in order."""
    return greatest(seconds_between_truncated("event_time", "newest_before"), lit(0))


def is_behind_watermark() -> Column:
    """Return whether an event is behind the watermark. It is still kept if its window is open."""
    return null_to_false(col("event_time") < col("watermark"))


def is_window_closed(window_end: Column) -> Column:
    return null_to_false(window_end <= col("watermark"))


def missed_windows(windowing: Windowing) -> Column:
    """Count the event's windows that had already closed when it arrived."""
    ends = window_ends("event_time", windowing)
    return reduce(add, [is_window_closed(end).cast("int") for end in ends])


def is_late(*windowings: Windowing) -> Column:
    """Return whether an event arrived after at least one of its windows had closed."""
    return reduce(add, map(missed_windows, windowings)) > 0


def with_routing(watermarked: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add the routing columns ``is_late``, ``sliding_missed`` and ``event_date``."""
    return watermarked.withColumns(
        {
            "is_late": is_late(*settings.windowings),
            "sliding_missed": missed_windows(settings.content_window),
            "event_date": utc_date("event_time"),
        }
    )


def deadline_arrivals(
    events: DataFrame, step: int, deadlines: Sequence[Column]
) -> Lookup:
    """Build a lookup from each ``deadline`` to the first arrival with an event time at or after it.

    ``closed_by`` is that arrival's sequence number and ``closed_at`` its receive time; both are
    null if there is none yet. Deadlines are expressions over ``event_time`` that must evaluate to
    multiples of ``step`` seconds and change only at those multiples. Events are pre-aggregated to
    the earliest arrival per step, so the ordered scan scales with the time range, not event volume.
    """
    first_arrival = record(
        closed_by=F.min("arrival_seq"), closed_at=min_by("received_at", "arrival_seq")
    )
    by_step = events.groupBy(floor_time("event_time", step).alias("event_time"))
    entries = by_step.agg(first_arrival.alias("first")).select(
        explode_records(
            record(deadline="event_time", first="first"),
            *[record(deadline=deadline, first=lit(None)) for deadline in deadlines],
        )
    )
    timeline = materialize(entries.filter(all_not_null("deadline")).distinct())
    deadline_desc = -unix_seconds("deadline")
    scanned = with_running_extreme(
        timeline, deadline_desc, "first", "closing", greatest=False
    )
    closing_arrivals = scanned.filter(col("first").isNull()).select(
        "deadline", "closing.*"
    )
    return Lookup(materialize(closing_arrivals), ["deadline"])


def missed_deadline() -> Column:
    """Return whether an event arrived after the ``closed_by`` joined from ``deadline_arrivals``."""
    return null_to_false(col("arrival_seq") > col("closed_by"))


def with_window_status(
    windowed: DataFrame, events: DataFrame, windowings: Sequence[Windowing], delay: int
) -> DataFrame:
    """Flag whether each event was ``on_time`` for its ``window`` and whether that window is ``closed``.

    This applies the watermark without sorting or shuffling the events: an event is late for a
    window if and only if it arrived after the event that closed that window.
    """
    return make_window_status_transform(events, windowings, delay)(windowed)


def make_window_status_transform(
    events: DataFrame, windowings: Sequence[Windowing], delay: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``with_window_status`` transform from a single pass over the events."""
    step = math.gcd(delay, *[n for w in windowings for n in (w.size, w.slide)])
    ends = [
        end for windowing in windowings for end in window_ends("event_time", windowing)
    ]
    closing_arrivals = deadline_arrivals(
        events, step, [add_seconds(end, delay) for end in ends]
    )

    def add_window_status(windowed: DataFrame) -> DataFrame:
        joined = closing_arrivals.attach(
            windowed.withColumn("deadline", add_seconds("window.end", delay))
        )
        return joined.withColumns(
            {"on_time": ~missed_deadline(), "closed": all_not_null("closed_by")}
        )

    return add_window_status


def with_window_status_from_watermark(
    windowed: DataFrame, watermarked: DataFrame, delay: int
) -> DataFrame:
    """Add the same flags as ``with_window_status``, using each event's ``watermark`` to avoid a join."""
    last_watermark = watermarked.agg(add_seconds(F.max("event_time"), -delay)).scalar()
    end = col("window.end")
    return windowed.withColumns(
        {"on_time": ~is_window_closed(end), "closed": end <= last_watermark}
    )


def is_emitted() -> Column:
    """Return whether a ``with_window_status`` row contributes to a value the stream has emitted."""
    return col("closed") & col("on_time")
