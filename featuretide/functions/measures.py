"""Event aggregates and the feature formulas derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from featuretide.functions.numbers import ratio_or_zero, integer_divide
from featuretide.functions.times import format_store_time

# Event types emitted by producers. Likes and shares count as reactions.
VIEW, CLICK, LIKE, SHARE = EVENT_TYPES = ("view", "click", "like", "share")


def is_view() -> Column:
    return col("event_type") == VIEW


def is_click() -> Column:
    return col("event_type") == CLICK


def is_reaction() -> Column:
    return col("event_type").isin(LIKE, SHARE)


@dataclass(frozen=True)
class Measures:
    """A set of aggregate columns whose names start with ``prefix``.

    Counts, sums and maxima support partial aggregation, so a hot key shuffles only one row
    per task. Unused aggregates are pruned from the query plan.
    """

    prefix: str = ""

    def aggregates(self, condition: Column | None = None) -> list[Column]:
        """Return aggregates over the events matching ``condition`` (all events by default)."""
        condition = lit(True) if condition is None else condition
        dwell_ms = when(condition, col("dwell_time_ms"))
        agg_exprs = {
            "events": count_if(condition),
            "clicks": count_if(condition & is_click()),
            "views": count_if(condition & is_view()),
            "reactions": count_if(condition & is_reaction()),
            "dwell_sum": F.sum(dwell_ms),
            "dwell_count": count(dwell_ms),
            "last_event_time": F.max(when(condition, col("event_time"))),
        }
        return [expr.alias(self.prefix + name) for name, expr in agg_exprs.items()]

    def __getitem__(self, name: str) -> Column:
        return col(self.prefix + name)

    def click_rate(self) -> Column:
        """Return clicks as a fraction of all events."""
        return try_divide(self["clicks"], self["events"])

    def avg_dwell_time(self) -> Column:
        """Return mean dwell time in whole milliseconds, or null if no event has a dwell time."""
        return integer_divide(self["dwell_sum"], self["dwell_count"])

    def exact_mean_dwell(self) -> Column:
        return try_divide(self["dwell_sum"], self["dwell_count"])

    def engagement_rate(self) -> Column:
        """Return reactions per view, or 0 if there are no views. The rate can exceed 1."""
        return ratio_or_zero(self["reactions"], self["views"])

    def affinity(self) -> Column:
        """Return the event count, with all event types weighted equally."""
        return self["events"]

    def computed_at(self) -> Column:
        """Return the maximum event time (not processing time or window end) in store format."""
        return format_store_time(self["last_event_time"])


TOTALS = Measures()
