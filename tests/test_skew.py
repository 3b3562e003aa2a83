"""Operators that split hot keys must match naive implementations without overloading any task."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from featuretide.operators import ordered
from featuretide.operators.as_of import as_of_join
from featuretide.operators.lookup import BROADCAST_LIMIT_KEY, Lookup
from featuretide.operators.substrings import substring_join
from featuretide.session import overridden
from tests.comparison import (
    assert_same,
    largest_task_share,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.rows import at, frame

NUM_ROWS = 30_000

# Without splitting, the task handling the hot key would process more than half of the rows.
MAX_TASK_SHARE = 0.3


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast so small test data is planned as at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    seq = col("id")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        seq.alias("arrival_seq"),
        when(seq % 2 == 0, "hot").otherwise((seq % 997).cast("string")).alias("key"),
        when(seq % 5 > 0, F.hash(seq) % 1000 + seq).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "whole_table"])
def test_running_aggregates_match_window_functions(skewed, keys):
    actual = ordered.running(
        skewed,
        "arrival_seq",
        keys,
        greatest=ordered.max_before("value"),
        total=ordered.sum_before("value"),
        before=ordered.previous("arrival_seq"),
        after=ordered.next_value("arrival_seq"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("arrival_seq")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "greatest": F.max("value").over(preceding_window),
            "total": coalesce(F.sum("value").over(preceding_window), lit(0)),
            "before": lag("arrival_seq").over(ordered_window),
            "after": lead("arrival_seq").over(ordered_window),
        }
    )
    assert_same(actual.select(*expected.columns), expected)
    assert largest_task_share(actual) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    "origin", [0, 2**62], ids=["small_positions", "merged_as_doubles"]
)
def test_rows_with_tied_sort_keys_are_distributed_across_tasks(skewed, origin):
    offset = when(col("key") == "hot", NUM_ROWS // 2).otherwise(col("arrival_seq"))
    input_df = skewed.withColumn("position", offset + origin)
    actual = ordered.running(
        input_df, "position", [], ["arrival_seq"], n=ordered.count_before()
    )
    assert [n for _, n in to_sorted_tuples(actual.select("position", "n"))] == list(
        range(NUM_ROWS)
    )
    assert largest_task_share(actual) < MAX_TASK_SHARE


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        keys = ["hot"] * 6 + ["a", "b", "", None]
        seconds = [50] * 60 + list(range(100))
        return [
            (n, rng.choice(keys), at("10:00") + timedelta(seconds=rng.choice(seconds)))
            for n in range(count)
        ]

    events = generate_rows(2000)
    versions = generate_rows(120)
    joined = as_of_join(
        frame(spark, "arrival_seq bigint, key string, asked timestamp", events),
        frame(spark, "version bigint, key string, known timestamp", versions),
        "key",
        "asked",
        "known",
        found=struct("version"),
    )

    def get_versions_as_of(key, as_of) -> list[int]:
        return [
            n
            for n, k, valid_from in versions
            if key is not None and k == key and valid_from <= as_of
        ]

    expected = [
        (seq, max(get_versions_as_of(key, as_of), default=None))
        for seq, key, as_of in events
    ]
    assert to_sorted_tuples(joined.select("arrival_seq", "found.version")) == expected
    assert largest_task_share(joined) < MAX_TASK_SHARE


def test_number_rows_matches_row_number(skewed):
    sort_cols = [desc("value"), "arrival_seq"]
    numbered = ordered.number_rows(skewed, sort_cols, ["key"])
    key_window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "row_number": row_number()
            .over(key_window.orderBy(*sort_cols))
            .cast("long"),
            "row_count": F.count("*").over(key_window),
        }
    )
    assert_same(numbered, expected)
    assert largest_task_share(numbered) < MAX_TASK_SHARE


@pytest.mark.parametrize("size", [0, 7, 5_000, NUM_ROWS - 1, 2 * NUM_ROWS])
def test_first_rows_returns_rows_with_lowest_sort_keys(skewed, size):
    head = ordered.first_rows(skewed.repartition(5), "arrival_seq", size)
    assert head.toArrow()["arrival_seq"].to_pylist() == list(range(min(size, NUM_ROWS)))


@pytest.mark.parametrize(
    ("limit", "shuffled_join"),
    [(1000, None), (500, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_selects_join_strategy_by_broadcast_limit(
    spark, skewed, limit, shuffled_join
):
    lookup_df = frame(
        spark, "key string, name string", [("hot", "x" * 500), ("7", None), ("-", "y")]
    )
    facts = skewed.withColumn("key", nullif("key", lit("8")))
    with overridden(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
        joined = Lookup(lookup_df, ["key"]).attach(facts)
    for strategy in ("ShuffledHashJoin", "SortMergeJoin"):
        assert (strategy in get_physical_plan(joined)) == (strategy == shuffled_join)
    assert_same(joined, facts.join(lookup_df, "key", "left"))
    assert largest_task_share(joined) < MAX_TASK_SHARE


@pytest.mark.parametrize("max_inlined", [100, 2], ids=["few_needles", "many_needles"])
def test_substring_join_matches_brute_force(spark, max_inlined):
    texts = ["", "a", "banana", "bandana:click_rate", "ünï😀code", "x" * 30]
    substrings = [
        "",
        "a",
        "ana",
        "😀",
        "%",
        "dana:click_r",
        "dana:click_x",
        "x" * 20,
        "x" * 31,
        "a",
    ]
    joined = substring_join(
        frame(spark, "text string", [(text,) for text in texts]),
        col("text"),
        frame(spark, "needle string", [(substring,) for substring in substrings]),
        max_inlined,
    )
    expected = sorted(
        (text, substring)
        for text in texts
        for substring in substrings
        if substring in text
    )
    assert to_sorted_tuples(joined.select("text", "needle")) == expected
