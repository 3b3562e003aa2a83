"""Staleness alerts for feature keys that have stopped receiving updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lead,
    unix_micros,
)

from featuretide.functions.columns import create_literal_df, all_not_null
from featuretide.functions.freshness import STALE_SECONDS
from featuretide.functions.times import floor_time, instant, add_seconds
from featuretide.operators.latest import with_store_key
from featuretide.sources.outputs import KEY_BUCKETS, BatchTable, KeyedTable
from featuretide.streaming.job import Stage, StreamJob, cached
from featuretide.streaming.watermark import HighWater

INACTIVITY_SCHEMA = "entity_id string, silent_from timestamp"
ALERT_SCHEMA = f"{INACTIVITY_SCHEMA}, alert_at timestamp, cleared_at timestamp"


class StalenessJob(StreamJob):
    """Maintains ``alerts``: one per key and inactivity gap, cleared by the key's next update.

    Records must arrive in ``received_at`` order, since that column drives the job's clock. While
    the log is idle, ``tick`` advances the clock so that keys that never update again are reported.
    Records received after ``until`` are ignored.
    """

    def __init__(
        self,
        records: DataFrame,
        output: str,
        state: str,
        threshold_seconds: int = STALE_SECONDS,
        until: datetime | None = None,
    ) -> None:
        spark = records.sparkSession
        if until is not None:
            records = records.filter(col("received_at") <= instant(until))
        self.limit = threshold_seconds
        keys = ["entity_id", "silent_from"]
        self.alerts = KeyedTable(spark, output, ALERT_SCHEMA, keys, buckets=KEY_BUCKETS)
        # Keys updated within the staleness threshold; each batch is a full snapshot.
        self._pending = BatchTable(spark, f"{state}/pending", INACTIVITY_SCHEMA)
        self._clock = HighWater(spark, f"{state}/clock")
        self._ticks = BatchTable(spark, f"{state}/ticks", "received_at timestamp")
        updates = with_store_key(records).select("entity_id", "received_at")
        with_ticks = updates.unionByName(self._ticks.stream(), allowMissingColumns=True)
        settings = threshold_seconds, KEY_BUCKETS
        stage = Stage(
            "staleness", with_ticks, self._watch, [self.alerts], settings=settings
        )
        super().__init__(spark, state, stage)

    def tick(self, now: datetime) -> None:
        """Emit a heartbeat declaring that all records received up to ``now`` were delivered."""
        self._ticks.append(
            create_literal_df(self.spark, instant(now).alias("received_at"))
        )

    def _watch(self, updates: DataFrame, batch: int) -> None:
        # A gap inside a threshold-length period can't trigger an alert, so only the period's first
        # and last updates matter. Even a hot key is reduced to one row per period.
        periods = updates.groupBy(
            "entity_id", floor_time("received_at", self.limit)
        ).agg(
            F.min("received_at").alias("first_update"),
            F.max("received_at").alias("silent_from"),
        )
        with cached(
            periods.select("entity_id", "first_update", "silent_from")
        ) as periods:
            self._clock.advance(
                periods, "silent_from", unix_micros("first_update"), batch
            )
            high_water_mark = self._clock.newest_before(batch + 1)
            active = periods.filter(all_not_null("entity_id"))

            alert_at = add_seconds("silent_from", self.limit)
            prior_alerts = self.alerts.read_matching(active, before=batch)
            open_alerts = prior_alerts.filter(isnull("cleared_at")).select(
                *self._pending.columns
            )
            open_gaps = self._pending.read_last(before=batch).unionByName(open_alerts)
            window_spec = Window.partitionBy("entity_id").orderBy(
                asc_nulls_first("first_update")
            )
            gaps = active.unionByName(open_gaps, allowMissingColumns=True).withColumns(
                {
                    "alert_at": alert_at,
                    "cleared_at": lead("first_update").over(window_spec),
                }
            )
            is_alert = alert_at < coalesce("cleared_at", high_water_mark)
            with cached(gaps):
                self.alerts.upsert(gaps.filter(is_alert), batch)
                self._pending.append(
                    gaps.filter(~is_alert & isnull("cleared_at")), batch
                )
