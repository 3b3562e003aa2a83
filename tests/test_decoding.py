"""Tests for JSON, timestamp and number parsing. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from featuretide.functions.numbers import parse_number
from featuretide.functions.times import (
    format_store_time,
    parse_sender_time,
    parse_store_time,
)
from featuretide.sources.messages import decode_events, decode_features
from tests.awkward import INVALID_TIMESTAMPS
from tests.comparison import records, to_sorted_tuples
from tests.rows import at, frame

TIME = '"timestamp": "2025-03-10T10:00:00Z"'
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    '""',
    "12",
    "[]",
    f"[{{{TIME}}}]",
    f"{{{TIME}",
    f"{{{TIME},}}",
    f"{{{TIME}}} trailing",
    f"{{{TIME}}}{{}}",
    f"{{{TIME}}},{{}}",
    f'{{{TIME}}},{{"_seal": "0"}}]}}',
    f'{{{TIME}, "a": NaN}}',
    f'{{{TIME}, "a": 01}}',
    f'{{{TIME}, "a": "raw\nbreak"}}',
    f'{{{TIME}, "a": "\\x"}}',
    f"{{{TIME}, a: 1}}",
    f"{{{TIME} /* note */}}",
    f"{{{TIME}}}".replace('"', "'"),
]
FIELD_DECODING_CASES = {
    '"user_id": 7': ("7", None),
    '"user_id": true': ("true", None),
    '"user_id": {"a":[1,null]}': ('{"a":[1,null]}', None),
    '"user_id": "\\u00fc\\ud83d\\ude00 "': ("ü😀 ", None),
    '"user_id": "first", "user_id": "last"': ("last", None),
    '"user_id": "first", "user_id": null': (None, None),
    '"User_ID": "u", "extra": {"user_id": "u"}, "broken": 1, "_seal": []': (None, None),
    '"dwell_time_ms": -2147483648': (None, -(2**31)),
    '"dwell_time_ms": "x", "dwell_time_ms": 5': (None, 5),
    '"dwell_time_ms": 5, "dwell_time_ms": "x"': (None, None),
    '"dwell_time_ms": 2147483648, "user_id": "u"': ("u", None),
    '"dwell_time_ms": "12", "user_id": "u"': ("u", None),
    '"dwell_time_ms": 12.0, "user_id": "u"': ("u", None),
    '"dwell_time_ms": 1e2, "user_id": "u"': ("u", None),
    '"dwell_time_ms": [1], "user_id": "u"': ("u", None),
    f'"dwell_time_ms": {10**40}, "user_id": "u"': ("u", None),
    f'"dwell_time_ms": {10**1200}, "user_id": "u"': ("u", None),
    f'"dwell_time_ms": 7, "user_id": {10**1200}': (str(10**1200), 7),
    '"dwell_time_ms": {"a":1,"a":2}, "user_id": "u"': ("u", None),
    '"dwell_time_ms": "\\u00312"': (None, None),
    '"dwell_time_ms": 12, "user_id": "12"': ("12", 12),
    '"user_id": 1e999': ("1e999", None),
    '"user_id": 1e2': ("1e2", None),
    '"user_id": -0': ("-0", None),
    '"user_id": "100.0", "note": "\\" 1e2,"': ("100.0", None),
    '"user_id": 12345678901234567890.123456789': (
        "12345678901234567890.123456789",
        None,
    ),
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict[str | None, dict]:
    payloads = [
        *INVALID_JSON_OBJECTS,
        "{}",
        '{"user_id": "u", "timestamp": 1741600800}',
    ]
    payloads += [f"{{{fields}, {TIME}}}" for fields in FIELD_DECODING_CASES]
    messages = [
        (seq, 0, at("10:00"), "key", payload) for seq, payload in enumerate(payloads)
    ]
    rows = records(decode_events(frame(spark, "event_messages", messages)))
    return {row["payload"]: row for row in rows}


@pytest.mark.parametrize("payload", INVALID_JSON_OBJECTS)
def test_invalid_json_object_is_flagged_as_bad_payload(decoded, payload):
    row = decoded[payload]
    assert (row["status"], row["event_timestamp"], row["event_time"]) == (
        "bad_payload",
        None,
        None,
    )


@pytest.mark.parametrize("fields", FIELD_DECODING_CASES, ids=lambda fields: fields[:60])
def test_fields_are_decoded_independently(decoded, fields):
    row = decoded[f"{{{fields}, {TIME}}}"]
    assert (row["status"], row["event_time"]) == ("accepted", at("10:00"))
    assert (row["user_id"], row["dwell_time_ms"]) == FIELD_DECODING_CASES[fields]


def test_event_without_valid_timestamp_keeps_other_fields(decoded):
    row = decoded['{"user_id": "u", "timestamp": 1741600800}']
    assert (row["status"], row["user_id"], decoded["{}"]["status"]) == (
        "bad_time",
        "u",
        "bad_time",
    )


def test_feature_message_requires_non_empty_json_object(spark):
    payloads = [
        "{}",
        " {\n} ",
        "null",
        None,
        '{"other": null}',
        '{"feature_value": 0.25}',
    ]
    messages = [
        (offset, at("10:00"), None, payload) for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode_features(frame(spark, "feature_messages", messages))
    assert to_sorted_tuples(decoded_df.select("log_offset", "feature_value")) == [
        (4, None),
        (5, "0.25"),
    ]


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(to_sorted_tuples(df.select("text", column_fn("text").alias("result"))))


def test_parse_sender_time_accepts_only_valid_timestamps_in_sender_format(spark):
    invalid_values = [
        *INVALID_TIMESTAMPS,
        "2025-03-10 10:00:00",
        "0000-01-01T00:00:00",
        "٢025-03-10T10:00:00",
    ]
    invalid_values += [
        "2100-02-29T00:00:00",
        "2025-13-01T00:00:00",
        "2025-03-10T10:00:00ZZ",
    ]
    expected = {
        **dict.fromkeys(invalid_values),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert apply_to_texts(spark, parse_sender_time, expected) == expected


def test_store_timestamps_round_trip(spark):
    valid_values = ["0001-01-01 00:00:00", "1969-12-31 23:59:59", "2025-03-09 02:30:00"]
    invalid_values = [
        "2025-03-10T10:00:00",
        "2025-03-10 10:00:00Z",
        " 2025-03-10 10:00:00",
    ]
    expected = {
        **dict(zip(valid_values, valid_values)),
        **dict.fromkeys(invalid_values),
    }
    assert (
        apply_to_texts(
            spark, lambda col: format_store_time(parse_store_time(col)), expected
        )
        == expected
    )


def test_parse_number_accepts_only_finite_json_numbers(spark):
    invalid_values = [None, "", "NaN", "Infinity", "1e999"]
    invalid_values += ["+1", "01", ".5", "5.", " 1", "1\n", "1d", "0x1"]
    expected = {
        **dict.fromkeys(invalid_values),
        "0": 0.0,
        "-1.5": -1.5,
        "5.0E-4": 0.0005,
        "1e+2": 100.0,
    }
    assert apply_to_texts(spark, parse_number, expected) == expected
