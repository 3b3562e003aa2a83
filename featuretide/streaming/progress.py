"""A metrics log for the running feature job: throughput, backlog and watermark lag."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    nullif,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
)

from featuretide.functions.numbers import ratio_or_zero
from featuretide.functions.times import add_seconds, seconds_between_truncated
from featuretide.sources.outputs import BATCH, BatchTable
from featuretide.streaming.features import INTAKE, FeatureJob

METRICS_SCHEMA = (
    "stage string, batch_id bigint, finished_at timestamp, input_rows bigint, duration_ms bigint, "
    "rows_per_second double, state_rows bigint, backlog bigint, "
    "watermark timestamp, watermark_lag_seconds bigint"
)

REPORT_SCHEMA = f"stage string, {BATCH} bigint, report string"

# The StreamingQueryProgress fields used to compute the metrics.
PROGRESS_SCHEMA = (
    "timestamp timestamp, batchDuration bigint, numInputRows bigint, "
    "eventTime struct<watermark timestamp>, stateOperators array<struct<numRowsTotal bigint>>"
)


class ProgressLog:
    """Appends one row to ``metrics`` for each completed micro-batch of each stage.

    The intake stage reports the watermark as of the last ingested event; the window stage reports
    the watermark up to which features have been emitted. Lag is measured against wall-clock time.
    ``count_messages`` returns the source's message count, which is used to compute the backlog.
    """

    def __init__(
        self,
        job: FeatureJob,
        output: str,
        count_messages: Callable[[], int] | None = None,
    ) -> None:
        self.job = job
        self.metrics = BatchTable(job.spark, output, METRICS_SCHEMA)
        self._count_messages = count_messages
        self._recorded: dict[str, int] = {}

    def record(self) -> None:
        """Log batches completed since the last call. Spark retains the last 100 per stage."""
        new_reports = [
            (stage, report.batchId, report.json)
            for stage, query in self.job.queries.items()
            for report in query.recentProgress
            if "addBatch" in report.durationMs
            and report.batchId > self._recorded.get(stage, -1)
        ]
        if not new_reports:
            return
        reports = self.job.spark.createDataFrame(new_reports, REPORT_SCHEMA).coalesce(1)
        intake_batches = [batch for stage, batch, _ in new_reports if stage == INTAKE]
        high_water = self.job.intake.high_water.marks.read_numbered(intake_batches)
        high_water = high_water.withColumn("stage", lit(INTAKE))
        self.metrics.append(
            self._to_metrics(reports.join(high_water, ["stage", BATCH], "left"))
        )
        self._recorded.update({stage: batch for stage, batch, _ in new_reports})

    def _to_metrics(self, reports: DataFrame) -> DataFrame:
        parsed = reports.withColumn("progress", from_json("report", PROGRESS_SCHEMA))
        message_count = lit(
            self._count_messages() if self._count_messages else None
        ).cast("long")
        finished_at = timestamp_millis(unix_millis("timestamp") + col("batchDuration"))
        # Spark reports the Unix epoch until the watermark is initialized.
        query_watermark = nullif(col("eventTime.watermark"), timestamp_seconds(lit(0)))
        watermark = coalesce(
            add_seconds("newest", -self.job.settings.delay), query_watermark
        )
        return parsed.select("*", "progress.*").select(
            "stage",
            col(BATCH).alias("batch_id"),
            finished_at.alias("finished_at"),
            col("numInputRows").alias("input_rows"),
            col("batchDuration").alias("duration_ms"),
            ratio_or_zero(col("numInputRows") * 1000, "batchDuration").alias(
                "rows_per_second"
            ),
            get("stateOperators", 0)["numRowsTotal"].alias("state_rows"),
            (message_count - col("rows_seen")).alias("backlog"),
            watermark.alias("watermark"),
            seconds_between_truncated(watermark, finished_at).alias(
                "watermark_lag_seconds"
            ),
        )
