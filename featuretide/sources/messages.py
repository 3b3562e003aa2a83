"""Encode and decode keyed JSON messages for the event, metadata and feature logs.

Encoders return the payload as a struct, which the log serializes to JSON after ordering the
messages. Decoders never fail on a malformed message and preserve the input's envelope columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    nullif,
    struct,
    unix_seconds,
    when,
)

from featuretide.functions.columns import evaluate_once, all_not_null, record
from featuretide.functions.strict_json import (
    EMPTY_OBJECT_PATTERN,
    get_json_int,
    get_json_text,
    to_json_object,
    with_json_object,
)
from featuretide.functions.times import parse_sender_time

ACCEPTED = "accepted"
BAD_TIME = "bad_time"
BAD_PAYLOAD = "bad_payload"

EVENT_PAYLOAD_FIELDS = (
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "timestamp",
)
METADATA_COLUMNS = ("content_id", "category", "creator_id", "publish_timestamp")
FEATURE_COLUMNS = ("entity_id", "feature_name", "feature_value", "computed_at")

# Number of feature log offsets reserved per second for window revisions.
MAX_REVISIONS = 2**24


def _plain_key(name: str) -> Column:
    return nullif(col(name), lit("")).alias("message_key")


def _payload(*names: str, **aliases: str) -> Column:
    return record(**{name: name for name in names}, **aliases).alias("payload")


def _body_fields(*names: str) -> dict[str, Column]:
    return {name: get_json_text("payload", "body", name) for name in names}


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event row, valid or not, as a message keyed by ``user_id``."""
    payload = _payload(
        "user_id",
        "content_id",
        "event_type",
        "dwell_time_ms",
        timestamp="event_timestamp",
    )
    return events.select("arrival_seq", "received_at", _plain_key("user_id"), payload)


def decode_events(messages: DataFrame) -> DataFrame:
    """Add the decoded event fields, ``event_time`` and a decoding ``status`` to every message."""
    decoded = with_json_object(messages, "payload", EVENT_PAYLOAD_FIELDS, "body")
    decoded = decoded.withColumn(
        "event_time", evaluate_once(parse_sender_time("body.timestamp"))
    )
    status = (
        when(col("body").isNull(), BAD_PAYLOAD)
        .when(col("event_time").isNull(), BAD_TIME)
        .otherwise(ACCEPTED)
    )
    return decoded.withColumns(
        {
            **_body_fields("user_id", "content_id", "event_type"),
            "dwell_time_ms": get_json_int("payload", "body", "dwell_time_ms"),
            "event_timestamp": col("body.timestamp"),
            "status": status,
        }
    ).drop("body")


def is_accepted() -> Column:
    return col("status") == ACCEPTED


def without_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and payload of accepted messages; only quarantined rows need them."""
    raw_cols = {
        name: when(~is_accepted(), col(name)) for name in ("message_key", "payload")
    }
    return decoded.withColumns(raw_cols).drop("event_timestamp")


def encode_metadata(changelog: DataFrame) -> DataFrame:
    """Drop exact duplicates and encode each metadata record, keyed by ``content_id``."""
    return changelog.distinct().select(
        "log_offset",
        "received_at",
        _plain_key("content_id"),
        _payload(*METADATA_COLUMNS),
    )


def decode_metadata(messages: DataFrame) -> DataFrame:
    """Add the four metadata fields to every message; all are null if the payload is malformed."""
    decoded = with_json_object(messages, "payload", METADATA_COLUMNS, "body")
    return decoded.withColumns(_body_fields(*METADATA_COLUMNS)).drop("body")


def encode_features(features: DataFrame) -> DataFrame:
    """Encode each feature row as an upsert with a JSON key and a JSON value of four string fields.

    The offset is derived from the window end, then ``revision`` if present. It identifies resent
    messages and orders messages within a key. ``computed_at`` can't provide that ordering because
    overlapping windows share it. A row with a null feature name becomes a tombstone for its key.
    """
    revision = col("revision") if "revision" in features.columns else 0
    return features.select(
        (unix_seconds("window_end") * MAX_REVISIONS + revision).alias("log_offset"),
        current_timestamp().alias("received_at"),
        to_json_object(struct("entity_id")).alias("message_key"),
        when(all_not_null("feature_name"), struct(*FEATURE_COLUMNS)).alias("payload"),
    )


def decode_features(messages: DataFrame) -> DataFrame:
    """Decode feature fields, keeping only messages whose payload is a non-empty JSON object."""
    decoded = with_json_object(messages, "payload", FEATURE_COLUMNS, "body")
    valid = decoded.filter(
        col("body").isNotNull() & ~col("payload").rlike(EMPTY_OBJECT_PATTERN)
    )
    return valid.withColumns(_body_fields(*FEATURE_COLUMNS)).drop("body")
