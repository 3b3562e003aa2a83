"""Every named query with reference SQL must match the DuckDB result exactly."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from featuretide.operators.lookup import BROADCAST_LIMIT_KEY
from featuretide.plans.directory import named_queries
from featuretide.session import overridden
from tests.comparison import assert_same, run_sql

QUERIES = named_queries()
SQL = {
    name: getattr(statements, name.upper())
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and hasattr(statements := import_module(f"{query.__module__}_sql"), name.upper())
}


@pytest.mark.overlapping
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, folders, name, data):
    expected = run_sql(folders[data], SQL[name])
    assert_same(QUERIES[name](spark, folders[data]), expected)
    if data == "awkward":
        assert expected.num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "enrich_category",
        "feature_replay",
        "served_features_at_event",
        "latest_feature_listing",
        "stream_feature_lookup",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_data, name):
    with overridden(
        spark, {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_same(
            QUERIES[name](spark, awkward_data), run_sql(awkward_data, SQL[name])
        )
