"""Feature aggregations scale their task count with input size without affecting results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from featuretide.plans.directory import named_queries
from featuretide.plans.offline import feature_replay
from tests.comparison import assert_same, get_physical_plan, collect_stage_metrics
from tests.rows import at, event, write_tables

QUERIES = [
    "batch_speed_serving_view",
    "feature_replay",
    "feature_backfill",
    "training_replay",
    "ranking_divergence",
    "feature_job_health",
    "training_serving_skew",
    "batch_stream_divergence",
]


def create_small_task_session(spark, rows_per_task: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.featuretide.rowsPerTask", str(rows_per_task))
    return session


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.overlapping
def test_single_input_file_is_aggregated_in_multiple_tasks(spark, small_data, name):
    query = named_queries()[name]
    session = create_small_task_session(spark, 1700)
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(query(session, small_data).toArrow())
    )
    assert max(stage.numTasks() for stage in stages) >= 5
    assert_same(*results, query(spark, small_data))


def test_skewed_window_and_ids_with_colons_are_counted_once(spark, tmp_path):
    rows = [event(n, at("10:00"), f"u{n % 40}", "viral") for n in range(120)]
    rows += [event(200, at("10:01"), "a:b", "c1"), event(201, at("10:01"), "a", "c2")]
    rows += [
        event(202, at("11:00"), None, None),
        event(203, at("10:00"), "u1", "viral"),
    ]
    metadata_rows = [
        (n, at("09:00"), f"c{n}", name, None, None)
        for n, name in [(1, "c"), (2, "b:c")]
    ]
    data_dir = write_tables(tmp_path, user_events=rows, content_metadata=metadata_rows)
    sharded = feature_replay(create_small_task_session(spark, 100), data_dir)
    assert "hashpartitioning(_shard" in get_physical_plan(
        sharded
    ) and "Union" in get_physical_plan(sharded)
    assert_same(sharded, feature_replay(spark, data_dir))


NUM_EVENTS = 600
REPARTITIONING_QUERIES = [
    "feature_replay",
    "feature_backfill",
    "training_replay",
    "training_serving_skew",
    "batch_stream_divergence",
]


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory) -> str:
    """Write three events per minute spanning midnight, half on one hot item and some late."""
    rows = [
        event(
            n,
            at("22:00") + timedelta(minutes=n // 3 - (0 if n % 7 else 9)),
            f"u{n // 12}",
            "viral" if n % 2 else f"c{n // 15}",
            ("view", "like", "click")[n % 3],
        )
        for n in range(NUM_EVENTS)
    ]
    metadata_rows = [
        (n, at("09:00"), f"c{n}", f"topic {n % 3}", None, None) for n in range(30)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        user_events=rows,
        content_metadata=metadata_rows,
    )


@pytest.mark.parametrize("name", REPARTITIONING_QUERIES)
@pytest.mark.overlapping
def test_largest_shuffle_writes_about_one_row_per_event(spark, busy_data, name):
    query = named_queries()[name]
    session = create_small_task_session(spark, 1000)
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(query(session, busy_data).toArrow())
    )
    assert (
        NUM_EVENTS
        <= max(stage.shuffleWriteRecords() for stage in stages)
        < 1.25 * NUM_EVENTS
    )
    assert_same(*results, query(spark, busy_data))


@pytest.mark.overlapping
def test_categories_too_large_to_broadcast_are_joined_in_multiple_tasks(
    spark, busy_data
):
    query = named_queries()["feature_backfill"]
    session = create_small_task_session(spark, 200)
    results = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.featuretide.broadcastLimitBytes", "200")
    stages = collect_stage_metrics(
        spark, lambda: results.append(query(session, busy_data).toArrow())
    )
    [join_stage] = [
        s
        for s in stages
        if min(s.shuffleReadRecords(), s.shuffleWriteRecords()) >= NUM_EVENTS
    ]
    assert join_stage.numTasks() >= NUM_EVENTS / 200
    assert_same(*results, query(spark, busy_data))


@pytest.fixture(scope="module")
def varied_data(tmp_path_factory) -> str:
    """Write events with unique dwell times; IDs share a prefix and recur in four consecutive minutes."""
    rows = [
        event(
            n, at(f"10:0{3 + n // 150}"), f"user:{n % 150}", f"item:{n % 50}", dwell=n
        )
        for n in range(NUM_EVENTS)
    ]
    rows.append(event(NUM_EVENTS, at("11:00"), "user:0", "item:0", dwell=NUM_EVENTS))
    return write_tables(
        tmp_path_factory.mktemp("varied"), user_events=rows, content_metadata=[]
    )


@pytest.mark.overlapping
def test_ids_with_shared_prefix_are_not_treated_as_one_hot_key(spark, varied_data):
    query = named_queries()["training_replay"]
    session = create_small_task_session(spark, 1000)
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(query(session, varied_data).toArrow())
    )
    assert (
        NUM_EVENTS
        <= max(stage.shuffleWriteRecords() for stage in stages)
        < 1.25 * NUM_EVENTS
    )
    assert_same(*results, query(spark, varied_data))


@pytest.mark.parametrize("crowd", [("a:b", "c1"), ("a", "c2")])
@pytest.mark.overlapping
def test_entity_key_collision_with_hot_user_is_counted_once(spark, tmp_path, crowd):
    rows = [event(n, at("10:00"), *crowd) for n in range(120)]
    rows += [event(200, at("10:00"), "a:b", "c1"), event(201, at("10:00"), "a", "c2")]
    rows += [event(202, at("10:00"), "", "c1"), event(203, at("11:00"), None, None)]
    metadata_rows = [
        (n, at("09:00"), f"c{n}", name, None, None)
        for n, name in [(1, "c"), (2, "b:c")]
    ]
    data_dir = write_tables(tmp_path, user_events=rows, content_metadata=metadata_rows)
    sharded = feature_replay(create_small_task_session(spark, 100), data_dir).toArrow()
    shared_key_rows = [
        row
        for row in sharded.to_pylist()
        if row["entity_id"] == "a:b:c:category_affinity"
    ]
    assert [row["value"] for row in shared_key_rows] == [122]
    assert_same(sharded, feature_replay(spark, data_dir))


@pytest.mark.overlapping
def test_high_cardinality_values_are_compared_in_multiple_tasks(spark, varied_data):
    query = named_queries()["training_serving_skew"]
    results = []
    session = create_small_task_session(spark, 400)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stages = collect_stage_metrics(
        spark, lambda: results.append(query(session, varied_data).toArrow())
    )
    assert all(stage.shuffleReadRecords() <= 400 * stage.numTasks() for stage in stages)
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
    assert_same(*results, query(spark, varied_data))


def test_divergence_computes_only_required_aggregates_per_entity_type(spark, busy_data):
    query = named_queries()["batch_stream_divergence"]
    plan = get_physical_plan(query(create_small_task_session(spark, 1000), busy_data))
    aggregate_lines = [
        line for line in plan.splitlines() if line.startswith("Functions")
    ]
    uses_dwell_time = [
        "dwell_time_ms" in line for line in aggregate_lines if "count" in line
    ]
    assert sorted(uses_dwell_time) == [False, False, True, True]
