"""Tests for the four features and late-event handling, using manual and brute-force results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from featuretide import FeatureSettings, Windowing
from featuretide.operators.features import (
    compute_features,
    replay_features,
    with_value_text,
)
from featuretide.operators.watermarks import assign_watermarks
from featuretide.operators.windows import filter_timed_events
from featuretide.reports import lateness
from featuretide.sources.tables import Table
from tests.awkward import EDGE_CASE_TABLES
from tests.comparison import records, to_sorted_tuples
from tests.rows import at, categories, event, frame

pytestmark = pytest.mark.overlapping

EVENTS = [
    event(1, at("10:00:05"), "ann", "talk", "view", 3000),
    event(2, at("10:00:20"), "ann", "talk", "click", 4002),
    event(3, at("10:00:59"), "ann", "demo", "like", 5000),
    event(4, at("10:00:30"), "bob", "song", "share", 1000),
    event(5, at("10:01:00"), "ann", "talk", "share", 6000),
    event(6, at("10:01:10"), "bob", "gone", "click", None),
    # Behind the watermark, but its one-minute window is still open.
    event(7, at("10:00:25"), "bob", "talk", "view", 700),
    # Advances the watermark exactly to the end of the first one-minute window, closing it.
    event(8, at("10:01:30"), "ann", "talk", "view", 3500),
    # Too late for its one-minute window, but all its sliding windows are still open.
    event(9, at("10:00:50"), "ann", "talk", "like", 8000),
    event(10, at("10:05:40"), "bob", "song", "view", 900),
    # Too late for its one-minute window and for one of its sliding windows.
    event(11, at("10:04:50"), "bob", "song", "like", 1100),
]
EDGE_CASE_SETTINGS = [
    FeatureSettings(Windowing.tumbling(3600), Windowing(600, 240), delay=7),
    FeatureSettings(Windowing.tumbling(90), Windowing.tumbling(90), delay=0),
]


def get_values_by_window(features_df) -> dict[tuple[str, str], str | None]:
    rows = records(with_value_text(features_df))
    return {
        (r["entity_id"], f"{r['window_start']:%H:%M}"): r["feature_value"] for r in rows
    }


@pytest.fixture(scope="module")
def example(spark):
    events_df = filter_timed_events(frame(spark, "user_events", EVENTS))
    return events_df, categories(spark, talk="Tech", demo="Tech", song="Music")


def test_batch_counts_every_event(example):
    values = get_values_by_window(compute_features(*example))
    assert values["ann:click_rate", "10:00"] == "0.25"
    assert values["ann:avg_dwell_time", "10:00"] == "5000"
    assert values["bob:avg_dwell_time", "10:01"] is None
    assert values["ann:Tech:category_affinity", "10:00"] == "4"
    assert values["bob:Unknown:category_affinity", "10:01"] == "1"
    assert values["demo:engagement_rate", "09:50"] == "0.0"
    assert values["song:engagement_rate", "10:00"] == "2.0"
    assert len(values) == 32


def test_replay_drops_late_events_and_open_windows(example):
    assert get_values_by_window(replay_features(*example)) == {
        ("ann:click_rate", "10:00"): str(1 / 3),
        ("ann:click_rate", "10:01"): "0.0",
        ("bob:click_rate", "10:00"): "0.0",
        ("bob:click_rate", "10:01"): "1.0",
        ("ann:avg_dwell_time", "10:00"): "4000",
        ("ann:avg_dwell_time", "10:01"): "4750",
        ("bob:avg_dwell_time", "10:00"): "850",
        ("bob:avg_dwell_time", "10:01"): None,
        ("ann:Tech:category_affinity", "10:00"): "3",
        ("ann:Tech:category_affinity", "10:01"): "2",
        ("bob:Music:category_affinity", "10:00"): "1",
        ("bob:Tech:category_affinity", "10:00"): "1",
        ("bob:Unknown:category_affinity", "10:01"): "1",
        ("talk:engagement_rate", "09:50"): str(2 / 3),
        ("demo:engagement_rate", "09:50"): "0.0",
        ("song:engagement_rate", "09:50"): "0.0",
        ("gone:engagement_rate", "09:50"): "0.0",
    }


def test_event_behind_watermark_is_dropped_only_if_window_is_closed(spark):
    annotated_rows = records(
        lateness.annotate_lateness(frame(spark, "user_events", EVENTS))
    )
    assert {row["arrival_seq"] for row in annotated_rows if row["behind"]} == {7, 9, 11}
    assert {row["arrival_seq"] for row in annotated_rows if row["dropped"]} == {9, 11}


def stream_one_by_one(events: list[dict], settings: FeatureSettings) -> list[tuple]:
    """Simulate event-at-a-time streaming and return the emitted click and engagement rates."""
    epoch = datetime(1970, 1, 1)
    max_event_seconds = float("-inf")
    event_types_by_window = defaultdict(list)
    for row in sorted(events, key=lambda row: row["arrival_seq"]):
        event_seconds = int((row["event_time"] - epoch).total_seconds())
        for key_col, window in zip(("user_id", "content_id"), settings.windowings):
            for start in range(
                event_seconds - event_seconds % window.slide,
                event_seconds - window.size,
                -window.slide,
            ):
                if (
                    row[key_col] is not None
                    and start + window.size > max_event_seconds - settings.delay
                ):
                    event_types_by_window[
                        key_col, row[key_col], start + window.size
                    ].append(row["event_type"])
        max_event_seconds = max(max_event_seconds, event_seconds)

    emitted_rows = []
    for (key_col, key_value, window_end), event_types in event_types_by_window.items():
        views = event_types.count("view")
        reactions = event_types.count("like") + event_types.count("share")
        if key_col == "user_id":
            entity_id = f"{key_value}:click_rate"
            value = event_types.count("click") / len(event_types)
        else:
            entity_id = f"{key_value}:engagement_rate"
            value = reactions / views if views else 0.0
        if window_end <= max_event_seconds - settings.delay:
            emitted_rows.append(
                (entity_id, epoch + timedelta(seconds=window_end), value)
            )
    return sorted(emitted_rows)


def test_late_counts_use_per_event_watermark_for_custom_windows(spark):
    events_df = frame(spark, "user_events", EDGE_CASE_TABLES["user_events"])
    windowing = Windowing(600, 240)
    [counts] = to_sorted_tuples(
        lateness.late_counts(events_df, {"uneven": windowing}, delay=7)
    )
    epoch_exprs = [
        f"unix_seconds({name}) AS {name}" for name in ("event_time", "watermark")
    ]
    late_flags = [
        [
            watermark is not None and end <= watermark
            for end in range(ts - ts % 240 + 600, ts, -240)
        ]
        for ts, watermark in to_sorted_tuples(
            assign_watermarks(events_df, 7).selectExpr(*epoch_exprs)
        )
    ]
    totals = [sum(map(agg_fn, late_flags)) for agg_fn in (any, all, sum)]
    assert counts == ("uneven", len(late_flags), *totals, "orange")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Windowing(60, 0),
        lambda: Windowing(60, 61),
        lambda: FeatureSettings(delay=-1),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
