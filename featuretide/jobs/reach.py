"""Maintain a table of daily audience sketches used to estimate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featuretide.operators.days import ALL_DATES, DateRange
from featuretide.operators.windows import filter_timed_events
from featuretide.reports.sketches import (
    REACH_SKETCH_SCHEMA,
    content_reach,
    build_reach_sketches,
)
from featuretide.sources.outputs import PartitionedTable


def update_reach(
    events: DataFrame, output: str, days: DateRange = ALL_DATES
) -> DataFrame:
    """Rebuild the sketches for ``days`` from raw events and return the reach for all dates.

    Updates are incremental: a daily run adds one partition and never rereads earlier events.
    """
    table = PartitionedTable(
        events.sparkSession, output, REACH_SKETCH_SCHEMA, "event_date"
    )
    table.replace(
        build_reach_sketches(filter_timed_events(events.filter(days.may_hold_raw()))),
        days,
    )
    return content_reach(table.read())
