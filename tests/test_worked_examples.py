"""Check reports against hand-calculated results on small inputs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from featuretide.plans import features, lateness, metadata, offline, store
from tests.comparison import to_sorted_tuples
from tests.rows import at, event, write_tables

pytestmark = pytest.mark.overlapping


def arrival(
    seq: int, event_time: str, received_at: str = "", partition: int = 0, **fields
) -> tuple:
    return (
        seq,
        partition,
        at(received_at or event_time),
        *event(seq, at(event_time), **fields)[3:],
    )


def item(
    offset: int, received_at, content_id: str | None, category: str | None
) -> tuple:
    return offset, received_at, content_id, category, None, None


def run(spark, tmp_path, query, **tables) -> list[tuple]:
    return to_sorted_tuples(
        query(spark, write_tables(tmp_path, **{"content_metadata": [], **tables}))
    )


def test_min_partition_watermark_drops_fewer_events(spark, tmp_path):
    events = [
        arrival(1, "10:05:00"),
        # Late by partition 0's watermark, but partition 1's is first unset, then too low to drop them.
        arrival(2, "10:00:10", partition=1),
        arrival(3, "10:01:30", partition=1),
        # Partition 1's watermark is now 10:01:00, exactly the end of this event's window.
        arrival(4, "10:00:59"),
        arrival(5, "10:01:00"),
    ]
    assert run(
        spark, tmp_path, lateness.partition_watermark_drops, user_events=events
    ) == [
        (0, at("10:00"), 3, 2, 1),
        (1, at("10:00"), 2, 2, 0),
    ]


def test_watermark_jump_losses_count_only_on_time_events_behind_it(spark, tmp_path):
    events = [
        arrival(1, "10:00:30", "10:00:00"),
        arrival(2, "10:10:00", "10:00:00.5", user="fast"),
        arrival(3, "10:00:20"),
        arrival(4, "09:50:00", "10:00:21"),
        arrival(5, "10:10:00", "10:00:22"),
        arrival(6, "10:10:01"),
        arrival(7, "10:10:02"),
    ]
    assert run(spark, tmp_path, lateness.watermark_jumps, user_events=events) == [
        (2, "fast", at("10:10"), 599, 4, 1)
    ]


def test_window_closes_on_first_event_30_seconds_past_window_end(spark, tmp_path):
    events = [
        arrival(1, "10:00:10"),
        arrival(2, "10:01:29"),
        arrival(3, "10:00:20", "10:01:31"),
    ]
    events += [arrival(4, "10:01:30", "10:01:42.9"), arrival(5, "10:00:30", "10:01:50")]
    still_open = (None, None, None)
    assert run(spark, tmp_path, lateness.window_finalization, user_events=events) == [
        ("minute", at("10:00"), 4, at("10:01:42.9"), 42, 2, 1),
        ("minute", at("10:01"), *still_open, 2, 0),
        *[
            ("sliding", at(start), *still_open, 5, 0)
            for start in ("09:50", "09:55", "10:00")
        ],
    ]


def test_reverting_to_previous_category_starts_new_period(spark, tmp_path):
    changes = [("10:00", "A"), ("10:01", "A"), ("10:02", None), ("10:02", "Unknown")]
    changes += [("10:02", "A")]
    records = [
        item(n, at(time), "c1", category) for n, (time, category) in enumerate(changes)
    ]
    records += [records[0], item(9, at("10:00"), "", "A")]
    assert run(
        spark, tmp_path, metadata.category_history, content_metadata=records
    ) == [
        ("c1", 1, "A", at("10:00"), at("10:02"), 2),
        ("c1", 2, "Unknown", at("10:02"), at("10:02"), 2),
        ("c1", 3, "A", at("10:02"), None, 1),
    ]


def test_late_clicks_skew_served_click_rates(spark, tmp_path):
    events = [
        arrival(1, "10:00"),
        arrival(2, "10:00", user="u2"),
        arrival(3, "10:02", user=None),
    ]
    events += [
        arrival(4, "10:00", kind="click"),
        arrival(5, "10:00", user="u3", kind="click"),
    ]
    skew = run(spark, tmp_path, offline.training_serving_skew, user_events=events)
    # Batch click rates are 0, 1/2 and 1; the streaming rates are 0, 0 and missing.
    [metrics] = [row[1:] for row in skew if row[0] == "click_rate"]
    assert metrics == pytest.approx((3, 2, 0.5, 0.0, 2 / 3, 1.0))


def test_late_like_causes_ranking_divergence_in_closed_windows(spark, tmp_path):
    events = [
        arrival(n, "10:00", content=content_id) for n, content_id in enumerate("abc")
    ]
    events += [
        arrival(3, "10:05:30", content=None),
        arrival(4, "10:00", content="b", kind="like"),
    ]
    events += [arrival(5, "10:00", content="d"), arrival(6, "10:10:30", content=None)]
    assert run(spark, tmp_path, offline.ranking_divergence, user_events=events) == [
        (at("09:50"), 4, 3, 3, 1),
        (at("09:55"), 4, 4, 4, 4),
    ]


def test_update_intervals_are_measured_per_key(spark, tmp_path):
    seconds = {"a": [0, 0, 60.9, 180.9], "b": [0, 500], "lonely": [0]}
    updates = [
        (key, at("10:00") + timedelta(seconds=s))
        for key in seconds
        for s in seconds[key]
    ]
    log = [
        (-n, time, key, "click_rate", "0", None)
        for n, (key, time) in enumerate(updates)
    ]
    assert run(spark, tmp_path, store.feature_update_cadence, feature_log=log) == [
        ("click_rate", 4, 2, 60, 500, 500, 0.5)
    ]


def test_frozen_snapshot_misses_new_items_and_category_changes(spark, tmp_path):
    records = [item(1, at("00:00"), "moved", "A"), item(2, at("10:10"), "moved", "B")]
    records += [item(3, at("10:10"), "new", None), item(4, at("10:20"), "moved", "A")]
    interactions = [
        ("10:09", "moved"),
        ("10:09", "new"),
        ("10:10", "moved"),
        ("10:10", "new"),
    ]
    interactions += [("10:15", "new"), ("10:20", "moved")]
    events = [
        arrival(n, time, content=content_id)
        for n, (time, content_id) in enumerate(interactions)
    ]
    tables = {"user_events": events, "content_metadata": records}
    assert run(spark, tmp_path, metadata.frozen_snapshot_drift, **tables) == [
        (at("10:00"), 6, 2, 1, 2, 0.5)
    ]


def test_job_health_reports_record_count_drops_and_lag(spark, tmp_path):
    events = [
        arrival(1, "10:00"),
        arrival(2, "10:02", "10:02:05"),
        arrival(3, "10:00", "10:03"),
    ]
    data_dir = write_tables(
        tmp_path, user_events=[*events, arrival(4, "11:00")], content_metadata=[]
    )
    assert to_sorted_tuples(
        lateness.feature_job_health(spark, data_dir, at("10:03"))
    ) == [(3, at("10:02:05"), 1, at("10:01:30"), 90, "orange")]


def test_feature_latency_is_measured_until_window_closing_event_arrives(
    spark, tmp_path
):
    events = [arrival(1, "10:00:00"), arrival(2, "10:00:40")]
    events += [arrival(n, f"10:0{n}:00", user=None, content=None) for n in (3, 6)]
    minute_stats = (at("10:00"), 2, 160.0, 180, 0.0)
    assert run(spark, tmp_path, lateness.feature_latency, user_events=events) == [
        *[
            (name, *minute_stats)
            for name in ("avg_dwell_time", "category_affinity_score", "click_rate")
        ],
        ("engagement_rate", at("10:00"), 2, 340.0, 360, 0.0),
    ]


def test_user_type_profiles_weight_users_equally(spark, tmp_path):
    events = [arrival(n, "10:00", user="busy", dwell=100) for n in range(9)]
    events += [
        arrival(9, "10:00", user="calm", kind="click", dwell=10_000),
        arrival(10, "10:00"),
    ]
    labels = [
        ("busy", "skimmer"),
        ("calm", "skimmer"),
        ("u1", "skimmer"),
        ("u1", "drifter"),
    ]
    tables = {"user_events": events, "user_labels": labels}
    [row] = run(spark, tmp_path, features.user_type_profiles, **tables)
    assert row == pytest.approx(("skimmer", 2, 10, 0.5, 0.5, 0, 0, 1000))
