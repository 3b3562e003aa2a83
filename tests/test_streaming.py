"""Streaming results must not depend on batch boundaries, restarts, or crashes after a write."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from featuretide.plans import inputs_sql, streams, streams_sql
from featuretide.plans.inputs import AS_OF
from featuretide.sources.logs import ARRIVAL_SEQ
from featuretide.streaming.job import StreamJob
from tests.awkward import EDGE_CASE_TABLES
from tests.comparison import assert_same, records, run_sql, to_sorted_tuples
from tests.rows import at, frame

pytestmark = pytest.mark.overlapping

ENGAGEMENT_OUT_OF_BOUNDS_SQL = f"""{inputs_sql.with_features()},
bounds AS (
    SELECT content_id, window_start, count(*) FILTER (on_time) AS must_count,
        count(*) FILTER (is_view AND on_time) AS least_views,
        count(*) FILTER (is_view) AS all_views,
        count(*) FILTER (is_reaction AND on_time) AS least_reactions,
        count(*) FILTER (is_reaction) AS all_reactions
    FROM (
        SELECT *, watermark IS NULL OR watermark < window_end AS on_time,
            event_type = 'view' AS is_view, event_type IN ('like', 'share') AS is_reaction
        FROM quarters WHERE content_id IS NOT NULL AND window_end <= (FROM closed_up_to))
    GROUP BY ALL)
SELECT content_id, window_start FROM bounds FULL JOIN rates USING (content_id, window_start)
WHERE if(views IS NULL, must_count = 0,
    views BETWEEN least_views AND all_views AND reactions BETWEEN least_reactions AND all_reactions
    AND engagement_rate = coalesce(reactions / nullif(views, 0), 0)) IS NOT TRUE
UNION ALL SELECT content_id, window_start FROM rates GROUP BY ALL HAVING count(*) > 1"""


def crash_after_writing(job: StreamJob, stage_index: int) -> None:
    """Fail one stage between its write and its commit, so that its batch is redelivered."""
    stage = job.stages[stage_index]

    def write_then_fail(batch_df, batch_id):
        stage.write(batch_df, batch_id)
        raise RuntimeError("crash before the commit")

    job.stages = [
        replace(other, write=write_then_fail) if other is stage else other
        for other in job.stages
    ]
    with pytest.raises(StreamingQueryException, match="crash before the commit"):
        job.run_available()


def split_into_batches(table_name: str) -> list[list[tuple]]:
    rows = EDGE_CASE_TABLES[table_name]
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def split_into_out_of_order_batches(table_name: str) -> list[list[tuple]]:
    return [EDGE_CASE_TABLES[table_name][i::3] for i in (2, 0, 1)]


def split_by_receipt_time(table_name: str) -> list[list[tuple]]:
    time_index = 2 if table_name == "user_events" else 1
    batches = [[], [], []]
    for row in EDGE_CASE_TABLES[table_name]:
        batches[
            (row[time_index] >= at("00:00", 10)) + (row[time_index] >= at("00:00", 12))
        ].append(row)
    return batches


@pytest.mark.parametrize(
    "query",
    [
        streams.feature_job_stream,
        streams.late_event_side_output,
        streams.stream_staleness_alerts,
    ],
)
def test_batched_replay_of_unordered_files_matches_reference_sql(
    spark, awkward_data, query
):
    expected = run_sql(awkward_data, getattr(streams_sql, query.__name__.upper()))
    assert_same(query(spark, awkward_data, slices=3), expected)


def test_replayed_engagement_stays_within_bounds(spark, small_data):
    rates = streams.stream_engagement_rate(spark, small_data, step=18 * 3600)
    assert (
        to_sorted_tuples(run_sql(small_data, ENGAGEMENT_OUT_OF_BOUNDS_SQL, rates=rates))
        == []
    )


def test_compacted_topic_retains_latest_window_per_key(spark, awkward_data):
    topic_rows = records(streams.feature_job_on_broker(spark, awkward_data))
    expected_rows = records(run_sql(awkward_data, streams_sql.FEATURE_JOB_RESUME))
    assert all(
        json.loads(row["message_key"]) == {"entity_id": row["entity_id"]}
        for row in topic_rows
    )
    assert sorted(
        (row["entity_id"], row["feature_value"] and float(row["feature_value"]))
        for row in topic_rows
    ) == sorted((row["entity_id"], row["value"]) for row in expected_rows)


def test_progress_metrics_account_for_every_message(spark, awkward_data):
    metrics = records(
        streams.stream_progress_metrics(spark, awkward_data).orderBy("batch_id")
    )
    intake_metrics = [row for row in metrics if row["stage"] == "intake"]
    backlog = len(EDGE_CASE_TABLES["event_messages"])
    for row in intake_metrics:
        backlog -= row["input_rows"]
        assert row["backlog"] == backlog
        assert row["rows_per_second"] > 0
        lag = row["finished_at"] - row["watermark"]
        assert row["watermark_lag_seconds"] == int(lag.total_seconds())
    assert (len(intake_metrics), backlog) == (2, 0)

    watermark_sql = f"{inputs_sql.INPUT_CTES} SELECT max(event_time) - INTERVAL 30 SECOND FROM decoded"
    final_watermarks = {row["stage"]: (row["watermark"],) for row in metrics}
    assert list(set(final_watermarks.values())) == to_sorted_tuples(
        run_sql(awkward_data, watermark_sql)
    )
