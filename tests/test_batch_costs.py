"""Test that micro-batch cost scales with batch input and that input size does not affect results."""

from __future__ import annotations

import pytest

from featuretide.plans import streams
from featuretide.plans.inputs import Inputs
from featuretide.sources.outputs import KeyedTable
from featuretide.streaming import replay
from featuretide.streaming.alerts import StalenessJob
from featuretide.streaming.live_features import LiveAffinityJob
from tests.comparison import assert_same, get_physical_plan
from tests.rows import at, event, write_tables


def test_table_size_does_not_affect_engagement_watermark(
    spark, awkward_data, monkeypatch
):
    baseline_df = streams.stream_engagement_rate(spark, awkward_data)
    monkeypatch.setattr(replay, "BYTES_PER_PARTITION", 500)
    assert_same(streams.stream_engagement_rate(spark, awkward_data), baseline_df)


@pytest.fixture
def bucket_reads(monkeypatch) -> list:
    """Capture the DataFrames read from bucketed tables, before any join filters them."""
    original_merged, reads = KeyedTable._merged, []

    def capture_read(table, *args):
        df = original_merged(table, *args)
        reads.extend([df] if table.buckets else [])
        return df

    monkeypatch.setattr(KeyedTable, "_merged", capture_read)
    return reads


def test_update_reads_only_the_matching_alert_bucket(spark, tmp_path, bucket_reads):
    def make_record(offset: int, key: int, time_of_day: str) -> tuple:
        return offset, at(time_of_day), f"u{key}", "click_rate", "1", None

    history = [
        *(make_record(n, n, "10:00") for n in range(5000)),
        make_record(5000, 5000, "11:00"),
    ]
    feature_log = Inputs(spark, write_tables(tmp_path, feature_log=history)).table(
        "feature_log"
    )
    job = StalenessJob(feature_log.stream(), f"{tmp_path}/alerts", f"{tmp_path}/state")
    job.run_available()

    write_tables(tmp_path, feature_log=[make_record(5001, 7, "11:01")])
    job.run_available()
    assert 0 < bucket_reads[-1].count() < 10 and "EqualTo(bucket," in get_physical_plan(
        bucket_reads[-1]
    )
    cleared_alerts = job.alerts.read().filter("cleared_at IS NOT NULL").collect()
    assert [row.entity_id for row in cleared_alerts] == [
        "u7"
    ] and job.alerts.read().count() == 5000


def test_event_reads_only_the_matching_metadata_bucket(spark, tmp_path, bucket_reads):
    catalog = [(n, at("09:00"), f"c{n}", f"kind {n}", None, None) for n in range(5000)]
    events = [event(1, at("10:00"), "u1", "c7")]
    inputs = Inputs(
        spark, write_tables(tmp_path, content_metadata=catalog, user_events=events)
    )
    sources = [
        inputs.table(name).stream() for name in ("user_events", "content_metadata")
    ]
    job = LiveAffinityJob(*sources, f"{tmp_path}/scores", f"{tmp_path}/state")
    job.run_available()
    assert 0 < bucket_reads[-1].count() < 10 and "EqualTo(bucket," in get_physical_plan(
        bucket_reads[-1]
    )
    assert [(row.category, row.score) for row in job.scores.read().collect()] == [
        ("kind 7", 1)
    ]
