"""Check the shuffle volume of jobs whose tables are too large to broadcast."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, struct

from featuretide.jobs.correction import correct_features, load_history
from featuretide.operators.serving import features_as_of
from featuretide.sources.logs import FolderLog
from tests.comparison import count_shuffled_rows, to_sorted_tuples
from tests.rows import at, categories, event, frame


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.featuretide.broadcastLimitBytes", "200")
    session.conf.set("spark.featuretide.rowsPerTask", "1500")
    return session


def make_click_rates(spark, num_users: int, num_minutes: int):
    """Build feature rows with the minute index as the value and one partition per minute."""
    return spark.range(num_users * num_minutes, numPartitions=num_minutes).selectExpr(
        f"concat('u', id % {num_users}, ':click_rate') AS entity_id",
        f"double(id div {num_users}) AS value",
        "timestamp_seconds(60 * value) AS window_start",
        "timestamp_seconds(60 * value + 60) AS window_end",
        "'click_rate' AS feature_name",
        "'1970-01-01 00:00:00' AS computed_at",
    )


@pytest.mark.overlapping
def test_correction_shuffles_only_rows_near_late_events(large, tmp_path):
    rows = [
        event(n, at("10:00") + timedelta(seconds=n), f"u{n}", f"c{n}")
        for n in range(2000)
    ]
    events = frame(
        large, "user_events", [*rows, event(2000, at("10:00"), "u0", "c0", "click")]
    )
    store, tables = load_history(
        events, frame(large, "content_metadata", []), str(tmp_path)
    )
    assert (
        0
        < count_shuffled_rows(large, lambda: correct_features(store, tables, events))
        < len(rows)
    )
    assert to_sorted_tuples(
        store.history().filter("entity_id = 'u0:click_rate'").select("value")
    ) == [(0.5,)]


@pytest.mark.overlapping
def test_joining_four_features_shuffles_each_event_twice(large):
    events = frame(
        large, "user_events", [event(n, at("10:00"), f"u{n}") for n in range(2000)]
    )
    keys = ["u7:click_rate", "u7:Art:category_affinity", "c1:engagement_rate"]
    log = frame(
        large, "feature_log", [(1, at("09:00"), key, None, key, None) for key in keys]
    )
    feature_struct = struct("log_offset", "feature_value")
    time_col = "received_at"
    joined = features_as_of(
        events,
        categories(large, c1="Art"),
        log,
        time_col,
        time_col,
        held=feature_struct,
    )
    assert 0 < count_shuffled_rows(large, joined.toArrow) < 2.5 * 2000
    value_cols = [
        col(f"held_{key.split(':')[-1]}.feature_value").alias(key) for key in keys
    ]
    assert to_sorted_tuples(joined.filter("user_id = 'u7'").select(*value_cols)) == [
        tuple(keys)
    ]


@pytest.mark.overlapping
def test_messages_appended_to_log_are_shuffled_once(large, tmp_path):
    messages = large.range(4000).selectExpr(
        "id AS log_offset",
        "now() AS received_at",
        "string(id) AS message_key",
        "'{}' AS payload",
    )
    log = FolderLog(large, f"{tmp_path}/log")
    log.publish(messages.filter("log_offset < 2000"))
    new_messages = messages.filter("log_offset >= 2000")
    assert (
        0 < count_shuffled_rows(large, lambda: log.publish(new_messages)) < 1.5 * 2000
    )
    log.publish(messages)
    assert log.read().count() == 4000
