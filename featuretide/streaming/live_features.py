"""Streaming jobs for individual features, each trading off latency and finality differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from featuretide.functions.columns import all_not_null
from featuretide.functions.measures import TOTALS
from featuretide.operators.metadata import category_records, with_record_as_of
from featuretide.operators.windows import filter_timed_events, windowed_aggregate
from featuretide.settings import DEFAULTS, EVERY_HOUR, FeatureSettings, Windowing
from featuretide.sources.outputs import KEY_BUCKETS, BatchTable, KeyedTable
from featuretide.sources.schemas import CHANGELOG_ENVELOPE
from featuretide.streaming.job import (
    Stage,
    StreamJob,
    cached,
    drain_batch,
    upsert_stage,
)

USER_FEATURE_SCHEMA = (
    "user_id string, window_start timestamp, events bigint, "
    "click_rate double, avg_dwell_time bigint, computed_at string"
)
ENGAGEMENT_SCHEMA = (
    "content_id string, window_start timestamp, window_end timestamp, "
    "views bigint, reactions bigint, engagement_rate double"
)
AFFINITY_SCHEMA = "user_id string, category string, window_start timestamp, score bigint, computed_at string"


class UserFeatureJob(StreamJob):
    """Updates ``features`` while a window is in progress and revises it for any late event.

    Windows never close, so the state store holds one entry per output row.
    """

    def __init__(
        self, events: DataFrame, output: str, state: str, window: Windowing = EVERY_HOUR
    ) -> None:
        spark = events.sparkSession
        self.features = KeyedTable(
            spark, output, USER_FEATURE_SCHEMA, ["user_id", "window_start"]
        )
        user_events = filter_timed_events(events.filter(all_not_null("user_id")))
        windows = windowed_aggregate(
            user_events, ["user_id"], window, TOTALS.aggregates()
        ).select(
            "user_id",
            "window_start",
            "events",
            TOTALS.click_rate().alias("click_rate"),
            TOTALS.avg_dwell_time().alias("avg_dwell_time"),
            TOTALS.computed_at().alias("computed_at"),
        )
        stage = upsert_stage("user_features", windows, self.features, settings=window)
        super().__init__(spark, state, stage)


class EngagementJob(StreamJob):
    """Appends each item's engagement rate to ``rates`` once, when the watermark closes its window.

    Spark's watermark advances between micro-batches. The job needs no sort and keeps state only for
    open windows, but an event that is late only within its own batch is still counted.
    """

    def __init__(
        self,
        events: DataFrame,
        output: str,
        state: str,
        settings: FeatureSettings = DEFAULTS,
    ) -> None:
        spark = events.sparkSession
        self.rates = BatchTable(spark, output, ENGAGEMENT_SCHEMA)
        watermarked = filter_timed_events(events).withWatermark(
            "event_time", f"{settings.delay} seconds"
        )
        windows = (
            windowed_aggregate(
                watermarked,
                ["content_id"],
                settings.content_window,
                TOTALS.aggregates(),
            )
            .withColumn("engagement_rate", TOTALS.engagement_rate())
            .select(*self.rates.columns)
        )
        stage = Stage(
            "engagement", windows, self._append, [self.rates], settings=settings
        )
        super().__init__(spark, state, stage)

    def _append(self, closed_windows: DataFrame, batch: int) -> None:
        # Filter after aggregation: events with a null content_id must still advance the watermark.
        if not self.rates.append(
            closed_windows.filter(all_not_null("content_id")), batch
        ):
            drain_batch(closed_windows)


class LiveAffinityJob(StreamJob):
    """Maintains ``scores`` from the event and metadata streams, without a static snapshot.

    Each event is attributed to its item's category as of the time the event was received, and is
    skipped if the item had no category yet. Metadata may run ahead of the events but never lags:
    each event batch first waits for all published metadata to be processed.
    """

    def __init__(
        self,
        events: DataFrame,
        metadata: DataFrame,
        output: str,
        state: str,
        window: Windowing = EVERY_HOUR,
    ) -> None:
        spark = events.sparkSession
        self.window = window
        self.scores = KeyedTable(
            spark, output, AFFINITY_SCHEMA, ["user_id", "category", "window_start"]
        )
        schema = f"content_id string, category string, {CHANGELOG_ENVELOPE}"
        keys = ["content_id", "log_offset", "received_at", "category"]
        records = KeyedTable(
            spark, f"{state}/category_records", schema, keys, buckets=KEY_BUCKETS
        )
        self._records = records
        changes = category_records(metadata)
        valid_events = filter_timed_events(
            events.filter(all_not_null("user_id", "content_id"))
        ).select("arrival_seq", "received_at", "user_id", "content_id", "event_time")
        super().__init__(
            spark,
            state,
            Stage("metadata", changes, self._keep, [records], settings=KEY_BUCKETS),
            Stage(
                "affinity", valid_events, self._score, [self.scores], settings=window
            ),
        )

    def _keep(self, records: DataFrame, batch: int) -> None:
        self._records.upsert(records.select(*self._records.keys).distinct(), batch)

    def _score(self, events: DataFrame, batch: int) -> None:
        self.queries["metadata"].processAllAvailable()
        with (
            cached(events),
            cached(self._records.read_matching(events)) as records,
            cached(self._count(events, records)) as deltas,
        ):
            min_window_start = deltas.agg(F.min("window_start")).scalar()
            stored = self.scores.read(before=batch).filter(
                col("window_start") >= min_window_start
            )
            totals = (
                stored.join(deltas, self.scores.keys, "left_semi")
                .unionByName(deltas)
                .groupBy(*self.scores.keys)
                .agg(
                    F.sum("score").alias("score"),
                    F.max("computed_at").alias("computed_at"),
                )
            )
            self.scores.upsert(totals, batch)

    def _count(self, events: DataFrame, records: DataFrame) -> DataFrame:
        enriched = with_record_as_of(events, records, "category")
        categorized = enriched.select("*", "known.category").filter(
            all_not_null("category")
        )
        aggregates = [
            count("*").alias("score"),
            F.max("event_time").alias("last_event_time"),
        ]
        counts = windowed_aggregate(
            categorized, ["user_id", "category"], self.window, aggregates
        )
        return counts.withColumn("computed_at", TOTALS.computed_at()).select(
            *self.scores.columns
        )
