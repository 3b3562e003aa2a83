"""Ingest the raw event stream into a table and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from featuretide.functions.times import utc_date
from featuretide.sources.messages import (
    ACCEPTED,
    decode_events,
    is_accepted,
    without_accepted_payloads,
)
from featuretide.sources.outputs import BatchTable
from featuretide.sources.schemas import (
    QUARANTINED_EVENT_SCHEMA,
    TIMED_EVENT_SCHEMA,
    match_position_type,
)
from featuretide.streaming.job import Stage, StreamJob, cached


class IngestJob(StreamJob):
    """Writes each message once: to ``events`` by event date, or to ``quarantine`` with a reason."""

    def __init__(self, messages: DataFrame, output: str, state: str) -> None:
        spark = messages.sparkSession
        schema = match_position_type(f"{TIMED_EVENT_SCHEMA}, event_date date", messages)
        self.events = BatchTable(spark, f"{output}/events", schema, ["event_date"])
        schema = match_position_type(QUARANTINED_EVENT_SCHEMA, messages)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", schema)
        decoded = without_accepted_payloads(decode_events(messages))
        stage = Stage("ingest", decoded, self._land, [self.events, self.quarantine])
        super().__init__(spark, state, stage)

    def _land(self, decoded: DataFrame, batch: int) -> None:
        with cached(decoded):
            accepted = decoded.filter(is_accepted())
            self.events.append(
                accepted.withColumn("event_date", utc_date("event_time")), batch
            )
            self.quarantine.append(decoded.filter(~is_accepted()), batch)

    def outcomes(self) -> DataFrame:
        """Union both tables, returning one row per message with its status and decoded fields."""
        accepted = self.events.read().withColumn("status", lit(ACCEPTED))
        return accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        ).select(
            "arrival_seq",
            "status",
            "user_id",
            "content_id",
            "event_type",
            "dwell_time_ms",
            "event_time",
            "event_date",
        )
