"""Check physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

import pytest

from featuretide.jobs.correction import find_affected_windows, load_history
from featuretide.operators.days import DateRange
from featuretide.plans import features, lateness, metadata, offline, store
from featuretide.plans.inputs import Inputs
from featuretide.settings import DEFAULTS
from tests.comparison import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        offline.feature_replay,
        offline.batch_stream_divergence,
        metadata.enrich_as_of,
        lateness.message_quality_report,
        lateness.watermark_delay_tradeoff,
        store.served_features_at_event,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(query(spark, small_data)),
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            features.click_rate,
            "user_id:string,event_type:string,event_timestamp:string",
        ),
        (
            features.avg_dwell_time,
            "user_id:string,dwell_time_ms:int,event_timestamp:string",
        ),
        (
            features.engagement_rate,
            "content_id:string,event_type:string,event_timestamp:string",
        ),
    ],
)
def test_feature_query_reads_three_columns_and_shuffles_once(
    spark, small_data, query, columns
):
    plan = get_physical_plan(query(spark, small_data))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert f"PushedFilters: [IsNotNull({columns.split(':')[0]})]" in plan
    assert "partial_count" in plan
    assert count_shuffles(plan) == 1


def test_replay_shuffles_only_metadata_and_partial_counts(spark, small_data):
    plan = get_physical_plan(offline.feature_replay(spark, small_data))
    assert count_shuffles(plan) == 2
    assert ") Window" not in plan


@pytest.mark.parametrize(
    "query", [lateness.late_event_count, lateness.watermark_delay_tradeoff]
)
def test_late_events_are_counted_without_window_functions(spark, small_data, query):
    assert ") Window" not in get_physical_plan(query(spark, small_data))


def test_date_range_filter_is_pushed_down_to_scan(spark, small_data):
    day = date(2025, 3, 11)
    events = (
        Inputs(spark, small_data)
        .read("user_events")
        .where(DateRange(day, day).may_hold_raw(900))
    )
    assert (
        "GreaterThanOrEqual(event_timestamp,2025-03-11T00:00:00)"
        in get_physical_plan(events)
    )
    assert "LessThan(event_timestamp,2025-03-12T00:15:00)" in get_physical_plan(events)


@pytest.mark.parametrize("query", [offline.feature_replay, lateness.event_watermarks])
def test_events_are_scanned_once_after_preprocessing_pass(spark, small_data, query):
    assert (
        len(
            re.findall(
                "ReadSchema: .*event_timestamp",
                get_physical_plan(query(spark, small_data)),
            )
        )
        == 1
    )


def test_correction_prunes_history_and_late_event_partitions(
    spark, small_data, tmp_path
):
    inputs = Inputs(spark, small_data)
    date_range = DateRange(date(2025, 3, 11), date(2025, 3, 11))
    tables = [inputs.read(name) for name in ("user_events", "content_metadata")]
    feature_store, job_tables = load_history(*tables, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*date#\d+ >= 2025-03-11",
        get_physical_plan(feature_store.history(date_range)),
    )
    affected_windows_plan = get_physical_plan(
        find_affected_windows(job_tables, None, date_range, DEFAULTS)
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ < 2025-03-13", affected_windows_plan
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, small_data):
    plan = get_physical_plan(features.top_content_by_engagement(spark, small_data))
    assert "row_number(), 10, Partial" in plan
