"""A fixed-interval time spine for reports that reconstruct dashboard metrics over time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import greatest, lit, pmod, timestamp_micros, unix_micros

from featuretide.functions.times import MICROS_PER_SECOND, epoch_micros
from featuretide.settings import MINUTE


@dataclass(frozen=True)
class Ticks:
    """A time spine with one tick every ``step`` seconds from ``first`` to ``last``, inclusive.

    The tick count depends only on these three values, so a single task can scan them in order.
    """

    first: datetime
    last: datetime
    step: int = MINUTE

    def frame(self, spark: SparkSession) -> DataFrame:
        micros = spark.range(
            epoch_micros(self.first),
            epoch_micros(self.last) + 1,
            self.step * MICROS_PER_SECOND,
            1,
        )
        return micros.select(timestamp_micros("id").alias("tick"))

    def first_showing(self, timestamp_col: str) -> Column:
        """Return the first ``tick`` at or after ``timestamp_col``."""
        start_micros = epoch_micros(self.first)
        micros = greatest(unix_micros(timestamp_col), lit(start_micros))
        micros_to_tick = pmod(start_micros - micros, lit(self.step * MICROS_PER_SECOND))
        return timestamp_micros(micros + micros_to_tick).alias("tick")


def so_far(order_by: str) -> WindowSpec:
    """Return an unpartitioned cumulative window, for series with one row per calendar period."""
    return Window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
