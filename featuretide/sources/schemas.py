"""Explicit schemas for tables shared across jobs. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Data type for ``arrival_seq`` values that don't fit in 64 bits.
WIDE_POSITION_TYPE = "decimal(38,0)"

EVENT_ENVELOPE = "arrival_seq bigint, log_partition int, received_at timestamp"
CHANGELOG_ENVELOPE = "log_offset bigint, received_at timestamp"
MESSAGE_FIELDS = "message_key string, payload string"

EVENT_FIELDS = "user_id string, content_id string, event_type string, dwell_time_ms int"
METADATA_FIELDS = (
    "content_id string, category string, creator_id string, publish_timestamp string"
)
FEATURE_FIELDS = (
    "entity_id string, feature_name string, feature_value string, computed_at string"
)

EVENT_MESSAGE_SCHEMA = f"{EVENT_ENVELOPE}, {MESSAGE_FIELDS}"
CHANGELOG_MESSAGE_SCHEMA = f"{CHANGELOG_ENVELOPE}, {MESSAGE_FIELDS}"

TIMED_EVENT_SCHEMA = f"{EVENT_ENVELOPE}, {EVENT_FIELDS}, event_time timestamp"
WATERMARKED_EVENT_SCHEMA = f"{TIMED_EVENT_SCHEMA}, watermark timestamp"
ROUTED_EVENT_SCHEMA = f"{WATERMARKED_EVENT_SCHEMA}, sliding_missed int, event_date date"
QUARANTINED_EVENT_SCHEMA = f"{EVENT_MESSAGE_SCHEMA}, status string, {EVENT_FIELDS}"
CATEGORY_SNAPSHOT_SCHEMA = (
    "content_id string, category string, log_offset bigint, source string"
)

TABLE_SCHEMAS = {
    "user_events": f"{EVENT_ENVELOPE}, {EVENT_FIELDS}, event_timestamp string",
    "event_messages": EVENT_MESSAGE_SCHEMA,
    "event_topic": f"log_offset bigint, log_partition int, received_at timestamp, {MESSAGE_FIELDS}",
    "content_metadata": f"{CHANGELOG_ENVELOPE}, {METADATA_FIELDS}",
    "metadata_messages": CHANGELOG_MESSAGE_SCHEMA,
    "feature_log": f"{CHANGELOG_ENVELOPE}, {FEATURE_FIELDS}",
    "feature_messages": CHANGELOG_MESSAGE_SCHEMA,
    "user_labels": "user_id string, user_type string",
    "default_categories": "content_id string, category string",
    "search_terms": "search_id bigint, query_text string",
}


def match_position_type(schema: str, source: DataFrame | None) -> str:
    """Return the schema with its ``arrival_seq`` type changed to match the source."""
    data_type = "bigint" if source is None else dict(source.dtypes)["arrival_seq"]
    return schema.replace("arrival_seq bigint", f"arrival_seq {data_type}")
