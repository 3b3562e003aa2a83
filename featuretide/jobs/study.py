"""Offline comparison of batch and streaming features on an exported prefix of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featuretide.operators.features import (
    AVG_DWELL_TIME,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    compare_features,
)
from featuretide.operators.ordered import first_rows
from featuretide.reports.divergence import latest_divergence
from featuretide.settings import DEFAULTS, FeatureSettings
from featuretide.sources.messages import decode_events, is_accepted
from featuretide.sources.schemas import EVENT_MESSAGE_SCHEMA, match_position_type

SNAPSHOT_SIZE = 10_000
EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_snapshot(
    messages: DataFrame, output: str, size: int = SNAPSHOT_SIZE
) -> DataFrame:
    """Write the first ``size`` messages as JSON Lines in arrival order and read them back.

    Invalid messages are included. An existing export is never overwritten.
    """
    first_rows(messages, "arrival_seq", size).write.options(**EXPORT_OPTIONS).json(
        output
    )
    schema = match_position_type(EVENT_MESSAGE_SCHEMA, messages)
    return (
        messages.sparkSession.read.schema(schema).options(**EXPORT_OPTIONS).json(output)
    )


def run_divergence_study(
    messages: DataFrame,
    output: str,
    size: int = SNAPSHOT_SIZE,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Export a snapshot and compare its batch features with the final streaming values."""
    events = decode_events(export_snapshot(messages, output, size)).filter(
        is_accepted()
    )
    event_only_features = (CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE)
    return latest_divergence(
        compare_features(events, None, settings, event_only_features)
    )
