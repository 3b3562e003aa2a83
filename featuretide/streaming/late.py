"""Streaming jobs that route and count late events. Events must be in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from featuretide.functions.columns import sum_columns
from featuretide.functions.numbers import or_zero
from featuretide.functions.times import floor_time
from featuretide.operators.ticks import so_far
from featuretide.operators.watermarks import is_behind_watermark, is_late, with_routing
from featuretide.operators.windows import filter_timed_events, with_event_time
from featuretide.settings import DEFAULTS, MINUTE, FeatureSettings
from featuretide.sources.outputs import BatchTable, KeyedTable
from featuretide.sources.schemas import ROUTED_EVENT_SCHEMA
from featuretide.streaming.job import Stage, StreamJob, cached
from featuretide.streaming.watermark import HighWater

COUNTERS = ("messages", "untimed", "behind", "dropped")
LATE_COUNT_SCHEMA = (
    "received_minute timestamp, messages bigint, untimed bigint, "
    "behind bigint, dropped bigint, dropped_total bigint"
)


class LateEventRouter(StreamJob):
    """Routes timestamped events to ``late`` if any of their windows had closed, else ``on_time``.

    Both tables are partitioned by event date.
    """

    def __init__(
        self,
        events: DataFrame,
        output: str,
        state: str,
        settings: FeatureSettings = DEFAULTS,
    ) -> None:
        spark = events.sparkSession
        self.settings = settings
        self.late = BatchTable(
            spark, f"{output}/late", ROUTED_EVENT_SCHEMA, ["event_date"]
        )
        self.on_time = BatchTable(
            spark, f"{output}/on_time", ROUTED_EVENT_SCHEMA, ["event_date"]
        )
        self._high_water = HighWater(spark, f"{state}/high_water")
        outputs = [self.late, self.on_time]
        stage = Stage(
            "route",
            filter_timed_events(events),
            self._route,
            outputs,
            settings=settings,
        )
        super().__init__(spark, state, stage)

    def _route(self, events: DataFrame, batch: int) -> None:
        with cached(events):
            watermarked = self._high_water.with_watermark(
                events, self.settings.delay, batch
            )
            routed = with_routing(watermarked, self.settings).select(
                *self.late.columns, "is_late"
            )
            with cached(routed):
                self.late.append(routed.filter(col("is_late")), batch)
                self.on_time.append(routed.filter(~col("is_late")), batch)


class LateEventCounter(StreamJob):
    """Maintains ``counts`` of untimestamped, behind-watermark and dropped events by arrival minute.

    Counts are computed from the data because Spark's dropped-rows metric counts groups after
    partial aggregation rather than individual events.
    """

    def __init__(
        self,
        events: DataFrame,
        output: str,
        state: str,
        settings: FeatureSettings = DEFAULTS,
    ) -> None:
        spark = events.sparkSession
        self.settings = settings
        self.counts = KeyedTable(spark, output, LATE_COUNT_SCHEMA, ["received_minute"])
        self._high_water = HighWater(spark, f"{state}/high_water")
        projected = with_event_time(events).select(
            "arrival_seq", "received_at", "event_time"
        )
        stage = Stage("count", projected, self._count, [self.counts], settings=settings)
        super().__init__(spark, state, stage)

    def _count(self, events: DataFrame, batch: int) -> None:
        with cached(events):
            watermarked = self._high_water.with_watermark(
                events, self.settings.delay, batch
            )
            deltas = watermarked.groupBy(
                floor_time("received_at", MINUTE).alias("received_minute")
            ).agg(
                count("*").alias("messages"),
                count_if(col("event_time").isNull()).alias("untimed"),
                count_if(is_behind_watermark()).alias("behind"),
                count_if(is_late(self.settings.user_window)).alias("dropped"),
            )
            with cached(deltas):
                self.counts.upsert(self._with_totals(deltas, batch), batch)

    def _with_totals(self, deltas: DataFrame, batch: int) -> DataFrame:
        """Merge new counts and recompute running totals from the earliest affected minute on."""
        stored = self.counts.read(before=batch)
        is_earlier = (
            col("received_minute") < deltas.agg(F.min("received_minute")).scalar()
        )
        prior_total = or_zero(
            stored.filter(is_earlier).agg(F.max("dropped_total")).scalar()
        )
        affected = deltas.unionByName(stored.filter(~is_earlier).drop("dropped_total"))
        minute_counts = affected.groupBy("received_minute").agg(*sum_columns(*COUNTERS))
        running_total = F.sum("dropped").over(so_far("received_minute"))
        return minute_counts.withColumn("dropped_total", running_total + prior_total)
