"""The date range processed by one run of a daily job."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from featuretide.functions.times import instant
from featuretide.settings import DAY


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, lies after the last, {self.last}"
            )

    def hold(self, timestamp_col: str, overhang: int = 0) -> Column:
        """Check whether a timestamp is in the range, with its end extended by ``overhang`` seconds."""
        return self._between(col(timestamp_col), instant, overhang)

    def hold_date(self, date_col: str, overhang: int = 0) -> Column:
        """Like ``hold``, but for a date column, enabling partition pruning on that column."""
        return self._between(
            col(date_col), datetime.date, math.ceil(overhang / DAY) * DAY
        )

    def include(self, iso_date: str) -> bool:
        """Check whether an ISO date string is in the range."""
        return str(self.first or iso_date) <= iso_date <= str(self.last or iso_date)

    def may_hold_raw(self, overhang: int = 0) -> Column:
        """Like ``hold``, but for raw event timestamps. Some unparseable values also match.

        Valid timestamp strings sort chronologically, so they are compared without parsing. The
        predicate is pushed down to the Parquet scan, which skips files outside the range.
        """
        return self._between(col("event_timestamp"), datetime.isoformat, overhang)

    def _between(
        self, value: Column, to_bound: Callable[[datetime], object], overhang: int
    ) -> Column:
        in_range = lit(True)
        if self.first is not None:
            in_range &= value >= to_bound(datetime.combine(self.first, time.min))
        if self.last is not None:
            end = datetime.combine(self.last, time.min) + timedelta(
                days=1, seconds=overhang
            )
            in_range &= value < to_bound(end)
        return in_range


ALL_DATES = DateRange()
