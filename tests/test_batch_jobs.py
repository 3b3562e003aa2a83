"""Tests for batch job outputs and rerun behaviour."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from featuretide.jobs import merge
from featuretide.jobs.backfill import backfill, training_replay
from featuretide.jobs.compaction import compact_log
from featuretide.jobs.correction import correct_features, load_history
from featuretide.jobs.reach import update_reach
from featuretide.jobs.study import export_snapshot
from featuretide.jobs.validation import validate_records
from featuretide.operators.days import DateRange
from featuretide.operators.features import replay_latest
from featuretide.plans import inputs_sql, offline_sql
from featuretide.plans.inputs import Inputs
from featuretide.sources.tables import Table
from tests.awkward import EDGE_CASE_TABLES
from tests.comparison import assert_same, records, run_sql, to_sorted_tuples
from tests.rows import at, categories, event, frame

pytestmark = pytest.mark.overlapping

MARCH_10 = date(2025, 3, 10)
MARCH_11 = date(2025, 3, 11)


@pytest.fixture(scope="module")
def inputs(spark, awkward_data) -> Inputs:
    return Inputs(spark, awkward_data)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def run_backfill(event_type: str, date_range: DateRange) -> list[tuple]:
        rows = [
            event(1, at("23:59:30", 10), kind=event_type),
            event(2, at("00:04", 11), kind="like"),
            event(3, at("12:00", 11), content=None, kind=event_type),
            event(4, "soon"),
        ]
        events_df = frame(spark, "user_events", rows)
        features_df = backfill(
            events_df, categories(spark), str(tmp_path), days=date_range
        )
        return to_sorted_tuples(
            features_df.select("entity_id", "window_start", "value")
        )

    first_run = run_backfill("click", DateRange())
    assert run_backfill("click", DateRange()) == first_run
    second_run = run_backfill("view", DateRange(MARCH_10, MARCH_10))
    assert len(second_run) == len(first_run)
    # Sliding windows that start on March 10 still include the like event from March 11.
    assert set(second_run) - set(first_run) == {
        ("u1:click_rate", at("23:59"), 0.0),
        ("c1:engagement_rate", at("23:50"), 1.0),
        ("c1:engagement_rate", at("23:55"), 1.0),
    }
    assert len(list(tmp_path.glob("features/window_date=*"))) == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/untimed").select("arrival_seq")
    ) == [(4,)]


@pytest.mark.parametrize("job", ["backfill", "training", "reach"])
def test_rerun_clears_stale_partitions_in_date_range(spark, tmp_path, job):
    def run_job(event_days: list[int], date_range: DateRange) -> set[int]:
        rows = [event(day, at("11:00", day)) for day in [*event_days, 20]]
        events_df = frame(spark, "user_events", rows)
        categories_df = categories(spark)
        output_dir = str(tmp_path)
        if job == "backfill":
            backfill(events_df, categories_df, output_dir, days=date_range)
        elif job == "training":
            training_replay(
                events_df, categories_df, f"{output_dir}/features", days=date_range
            )
        else:
            update_reach(events_df, f"{output_dir}/features", date_range)
        return {
            row[-1].day
            for row in to_sorted_tuples(spark.read.parquet(f"{output_dir}/features"))
        } - {20}

    assert run_job([10, 11, 12, 13], DateRange()) == {10, 11, 12, 13}
    assert run_job([11], DateRange(MARCH_11, date(2025, 3, 12))) == {10, 11, 13}


def test_future_timestamp_outside_date_range_closes_training_period(spark, tmp_path):
    rows = [
        event(1, at("10:00")),
        event(2, at("10:00", 15)),
        event(3, at("10:00"), kind="click"),
    ]
    events_df = frame(spark, "user_events", rows)
    date_range = DateRange(MARCH_10, MARCH_10)
    features_df = training_replay(
        events_df, categories(spark), str(tmp_path), days=date_range
    )
    assert to_sorted_tuples(
        features_df.filter("entity_id = 'u1:click_rate'").select("value")
    ) == [(0.0,)]


def test_history_can_be_loaded_out_of_order(spark, tmp_path):
    for day in (12, 10, 10):
        events_df = frame(
            spark, "user_events", [event(n, at(f"1{n}:00", day)) for n in range(2)]
        )
        store, _ = load_history(
            events_df, frame(spark, "content_metadata", []), str(tmp_path)
        )
    click_rate_windows = [
        to_sorted_tuples(
            df.filter("feature_name = 'click_rate'").select("window_start")
        )
        for df in (store.history(), store.latest())
    ]
    assert click_rate_windows == [
        [(at("10:00", 10),), (at("10:00", 12),)],
        [(at("10:00", 12),)],
    ]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        DateRange(MARCH_11, MARCH_10)


def test_multi_day_training_periods_have_no_duplicates_after_reruns(inputs, tmp_path):
    events_df = inputs.read("user_events")
    for date_range in (
        DateRange(last=MARCH_10),
        DateRange(first=MARCH_11),
        DateRange(MARCH_11, MARCH_11),
    ):
        features_df = training_replay(
            events_df, inputs.categories, str(tmp_path), 2, date_range
        )
    period_expr = "time_bucket(INTERVAL 2 DAY, window_start, TIMESTAMP '1970-01-01')"
    sql = f"""SELECT *, {period_expr}::DATE AS period_date FROM ({offline_sql.FEATURE_REPLAY})
        WHERE window_end < period_date + INTERVAL 2 DAY"""
    assert_same(features_df, run_sql(inputs.data_dir, sql))


def test_incremental_corrections_match_backfill_and_are_idempotent(inputs, tmp_path):
    events_df = inputs.read("user_events")
    store, tables = load_history(
        events_df, inputs.read("content_metadata"), str(tmp_path)
    )
    corrected_df = correct_features(
        store, tables, events_df, DateRange(MARCH_11, MARCH_11)
    )
    assert {row["window_start"].date() for row in records(corrected_df)} == {MARCH_11}
    for date_range in (
        DateRange(last=MARCH_10),
        DateRange(first=MARCH_11 + timedelta(days=1)),
    ):
        correct_features(store, tables, events_df, date_range)

    closed_windows_sql = f"""{inputs_sql.with_features()} SELECT {inputs_sql.FEATURE_COLUMNS} FROM batch
        WHERE window_end <= (FROM closed_up_to)"""
    latest_sql = f"{closed_windows_sql} QUALIFY window_end = max(window_end) OVER (PARTITION BY entity_id)"
    assert_same(
        store.history().drop("feature_value"),
        run_sql(inputs.data_dir, closed_windows_sql),
    )
    assert_same(
        store.latest().drop("feature_value"), run_sql(inputs.data_dir, latest_sql)
    )

    paths_before = set(tmp_path.rglob("*"))
    correct_features(store, tables, events_df)
    assert set(tmp_path.rglob("*")) == paths_before


def test_merge_features_is_idempotent(inputs, tmp_path):
    table = merge.get_serving_table(inputs.spark, str(tmp_path))
    merge.import_changelog(table, inputs.read("feature_log"))
    features_df = replay_latest(inputs.timed_events(), inputs.categories)
    first_df, second_df = (merge.merge_features(table, features_df) for _ in range(2))
    assert_same(second_df.select(*table.columns), first_df.select(*table.columns))
    assert {row["action"] for row in records(first_df)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert all(row["previous_value"] == row["value"] for row in records(second_df))


def test_compaction_applies_tombstones_and_can_be_rerun(spark, tmp_path):
    messages = [
        ("a", "1"),
        ("b", "1"),
        ("a", None),
        (None, "lost"),
        ("b", None),
        ("b", ""),
    ]
    rows = [(offset, at("10:00"), *message) for offset, message in enumerate(messages)]
    compacted_df = compact_log(frame(spark, "feature_messages", rows), str(tmp_path))
    assert to_sorted_tuples(compacted_df) == [("b", 5, at("10:00"), "", 2)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/keyless").select("payload")
    ) == [("lost",)]
    assert to_sorted_tuples(compact_log(compacted_df, str(tmp_path))) == [
        ("b", 5, at("10:00"), "", 0)
    ]


def test_validation_routes_each_record_to_exactly_one_table(spark, tmp_path):
    timestamp = "2025-03-10 10:00:00"
    log_records = [
        ("u:click_rate", "click_rate", "1e0", timestamp),
        ("u:avg_dwell_time", "avg_dwell_time", None, timestamp),
        (":click_rate", "click_rate", "1.01", timestamp),
        ("u:a:category_affinity", "category_affinity_score", "2.5", "never"),
        (None, "retired", "NaN", timestamp),
    ]
    rows = [(offset, at("10:00"), *record) for offset, record in enumerate(log_records)]
    quarantined_df = validate_records(frame(spark, "feature_log", rows), str(tmp_path))
    assert to_sorted_tuples(quarantined_df.select("log_offset", "faults")) == [
        (2, ["bad_key", "bad_value"]),
        (3, ["bad_time", "bad_value"]),
        (4, ["bad_name"]),
    ]
    valid_df = spark.read.parquet(f"{tmp_path}/clean").select(
        "log_offset", "value", "computed_time"
    )
    assert to_sorted_tuples(valid_df) == [(0, 1.0, at("10:00")), (1, None, at("10:00"))]


def test_export_snapshot_writes_first_messages_in_order(inputs, tmp_path):
    exported_df = export_snapshot(
        inputs.read("event_messages"), f"{tmp_path}/export", size=400
    )
    expected_rows = EDGE_CASE_TABLES["event_messages"][:400]
    assert to_sorted_tuples(exported_df) == expected_rows
    text = "".join(
        file.read_text("utf-8") for file in sorted(tmp_path.glob("export/*.json"))
    )
    written_seqs = [json.loads(line)["arrival_seq"] for line in text.splitlines()]
    assert written_seqs == [row[0] for row in expected_rows]
