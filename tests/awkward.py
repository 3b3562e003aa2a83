"""Small versions of every table, covering the edge cases that the logs may contain.

All IDs, payloads and corruptions are synthetic. One hot user, item and feature store key each
account for a third of their table. Receipt timestamps include fractional seconds and ties, and do
not follow log order. Positions range from negative to too large for a double to represent exactly.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from tests.rows import at, event, event_message

USERS = [
    "u1",
    "u2",
    "u3",
    "u10",
    "U1",
    " u1",
    "",
    "42",
    "üser",
    "a",
    "a:b",
    "😀",
    "ｕ",
    None,
]
ITEMS = [
    *[f"c{n}" for n in range(14)],
    "C1",
    "c1 ",
    "",
    "é",
    "x" * 1500,
    "orphan",
    None,
]
CATEGORIES = [
    "Music",
    "News",
    "music",
    " Music",
    "",
    "Unknown",
    "b:c",
    "c",
    "Küche",
    "😀",
    None,
]
EVENT_TYPES = ["view"] * 5 + [
    "click",
    "click",
    "like",
    "share",
    "View",
    "like ",
    "",
    "hover",
    None,
]
DWELL_TIMES = [*range(100, 9000, 777), 0, -5, -8, 2**31 - 1, -(2**31), None, None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "1741564800",
    "2025-03-10",
    "2025-02-30T10:00:00Z",
    "2025-03-10T24:00:00Z",
    "2025-03-10T23:59:60Z",
    "2025-03-10T10:00:00.5Z",
    "2025-03-10T10:00:00+02:00",
    "2025-03-10T10:00:00z",
    "2025-03-10T10:00:00Z\n",
    "2025-3-10 10:00:00",
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    " { } ",
    "7",
    "words",
    "{'a': 1}",
    '{"a": 1} {}',
]
FEATURE_VALUES = [
    "0",
    "1",
    "0.5",
    "2.5E-1",
    "3",
    "3.0",
    "1e2",
    "-1",
    "7.5",
    "-0",
    "1e999",
    "01",
    ".5",
]
FEATURE_VALUES += ["+1", " 1", "1d", "NaN", "Infinity", "", None]
LABELS = {
    "click_rate": "click_rate",
    "avg_dwell_time": "avg_dwell_time",
    "engagement_rate": "engagement_rate",
    "category_affinity_score": "category_affinity",
}

_rng = random.Random(11)


def _choose_skewed_key(hot_key: str, other_keys: Sequence) -> str | None:
    return hot_key if _rng.random() < 1 / 3 else _rng.choice(other_keys)


def _maybe_inject_edge_case(edge_cases: Sequence, default: object) -> object:
    return _rng.choice(edge_cases) if _rng.random() < 0.08 else default


def _generate_envelopes(
    start_times: Sequence[datetime], burst_size: int
) -> list[tuple[int, datetime]]:
    """Generate (position, receipt timestamp) pairs for a burst of rows at each start time."""
    timestamps = []
    for current_time in start_times:
        for _ in range(burst_size):
            current_time += timedelta(seconds=_rng.choice([0, 0, 0, 0.5, 1, 5, 10, 30]))
            timestamps.append(
                current_time
                + timedelta(seconds=_maybe_inject_edge_case([-400, -45, 20, 120], 0))
            )
    half = len(timestamps) // 2
    positions = [
        *range(-1000, -1000 + 7 * half, 7),
        *range(2**62, 2**62 + len(timestamps) - half),
    ]
    return list(zip(positions, timestamps))


def _events(start_times: Sequence[datetime], burst_size: int) -> list[tuple]:
    rows = []
    for seq, received_at in _generate_envelopes(start_times, burst_size):
        lateness = _rng.choice(
            [0] * 25 + [1, 29, 30, 31, 60, 89, 90, 91, 400, 1000, 5000, -45]
        )
        event_time = (
            (received_at - timedelta(seconds=lateness))
            .replace(microsecond=0)
            .isoformat()
        )
        fields = (
            _choose_skewed_key("robot", USERS),
            _choose_skewed_key("viral", ITEMS),
            _rng.choice(EVENT_TYPES),
            _rng.choice(DWELL_TIMES),
            _maybe_inject_edge_case(
                [*INVALID_TIMESTAMPS, "1969-12-31T23:59:30Z"],
                event_time + _maybe_inject_edge_case([""], "Z"),
            ),
        )
        duplicate_candidates = [row[3:] for row in rows[-20:]] or [fields]
        rows.append(
            (
                seq,
                _rng.choice([0, 0, 0, 1, 1, 7]),
                received_at,
                *_maybe_inject_edge_case(duplicate_candidates, fields),
            )
        )
    # The first event in a log is never late, even if it predates any Spark watermark.
    return [event(-(2**63), "1969-12-31T23:52:00Z"), *rows]


def _generate_metadata(start_times: Sequence[datetime], burst_size: int) -> list[tuple]:
    return [
        (
            offset,
            received_at,
            _choose_skewed_key("viral", [item for item in ITEMS if item != "orphan"]),
            _choose_skewed_key("Music", CATEGORIES),
            _rng.choice(["maker1", "maker2", "", "Unknown", None]),
            _choose_skewed_key("2025-03-01T08:00:00Z", INVALID_TIMESTAMPS),
        )
        for offset, received_at in _generate_envelopes(start_times, burst_size)
    ]


def _features(start_times: Sequence[datetime], burst_size: int) -> list[tuple]:
    rows = []
    for offset, received_at in _generate_envelopes(start_times, burst_size):
        name = _rng.choice(list(LABELS))
        entity = (
            _choose_skewed_key("viral", ITEMS)
            if name == "engagement_rate"
            else _rng.choice(USERS)
        )
        if name == "category_affinity_score":
            entity = f"{entity}:{_rng.choice(CATEGORIES)}"
        key = _maybe_inject_edge_case(
            [None, "", "u1", "u1:category_affinity"], f"{entity}:{LABELS[name]}"
        )
        if _rng.random() < 1 / 3:
            key, name = "robot:click_rate", "click_rate"
        computed_time = received_at - timedelta(
            seconds=_rng.choice([30, 30, 90, 600, -200])
        )
        computed_at = _maybe_inject_edge_case(
            INVALID_TIMESTAMPS, f"{computed_time:%Y-%m-%d %H:%M:%S}"
        )
        name = _maybe_inject_edge_case(
            [None, "retired", "CLICK_RATE", "engagement_rate"], name
        )
        rows.append(
            (offset, received_at, key, name, _rng.choice(FEATURE_VALUES), computed_at)
        )
    return rows


def _maybe_corrupt_message(message: tuple) -> tuple:
    *envelope, key, payload = message
    variants = [
        payload[:-9],
        f"\n {payload}\t",
        payload.replace("{", '{"extra": {"user_id": [1, "}"]}, ', 1),
        payload.replace('"42"', "42"),
        payload.replace('"category"', '"Category"').replace(
            '"dwell_time_ms"', '"dwell"'
        ),
    ]
    key = _maybe_inject_edge_case([None, "other"], key)
    return (
        *envelope,
        key,
        _maybe_inject_edge_case(
            INVALID_PAYLOADS, _maybe_inject_edge_case(variants, payload)
        ),
    )


def _to_metadata_message(row: tuple) -> tuple:
    field_names = ("content_id", "category", "creator_id", "publish_timestamp")
    return *row[:3], json.dumps(dict(zip(field_names, row[2:])))


def _to_feature_message(row: tuple) -> tuple:
    field_names = ("entity_id", "feature_name", "feature_value", "computed_at")
    return (
        *row[:2],
        json.dumps({"entity_id": row[2]}),
        json.dumps(dict(zip(field_names, row[2:]))),
    )


# The bursts span the day boundaries, cutoff and restart time used by the named queries.
_BURST_START_TIMES = [at("23:50", 9), at("23:45", 11), at("22:50", 12), at("23:45", 12)]
_METADATA_RECORDS = _generate_metadata(
    [at("23:28", 9), at("23:57", 9), at("23:58", 11), at("23:58", 12)], 30
)

EDGE_CASE_TABLES = {
    "user_events": _events(_BURST_START_TIMES, 250),
    "event_messages": [
        _maybe_corrupt_message(event_message(row))
        for row in _events([at("02:30", 13)], 600)
    ],
    "content_metadata": sorted(
        _METADATA_RECORDS + _METADATA_RECORDS[::9], key=lambda row: row[0]
    ),
    "metadata_messages": [
        _maybe_corrupt_message(_to_metadata_message(row)) for row in _METADATA_RECORDS
    ],
    "feature_log": _features(_BURST_START_TIMES, 200),
    "feature_messages": [
        _maybe_corrupt_message(_to_feature_message(row))
        for row in _features(_BURST_START_TIMES[-1:], 300)
    ],
    "user_labels": [
        ("robot", "skimmer"),
        ("u3", "lingerer"),
        ("u3", "lingerer"),
        ("u3", None),
        ("a", "promoter"),
        ("a", "drifter"),
        ("u1", "drifter"),
        ("", None),
        ("absent", "promoter"),
    ],
    "default_categories": [("c1", "Sports"), ("orphan", "Travel")],
    "search_terms": list(
        enumerate(
            [
                None,
                "",
                " \t",
                "U1",
                "\tu1 ",
                "ÜSER",
                "%",
                "_",
                ".*",
                "music:",
                "😀",
                "U1",
            ]
        )
    ),
}

# The same messages in three partitions with overlapping offsets; some are delivered twice.
_TOPIC_RECORDS = [
    (2**32 - 50 + n // 3, n % 3, *row[2:])
    for n, row in enumerate(EDGE_CASE_TABLES["event_messages"])
]
EDGE_CASE_TABLES["event_topic"] = _TOPIC_RECORDS + _TOPIC_RECORDS[::7]
