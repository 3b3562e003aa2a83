"""Tests that a running min/max does not depend on the time bucket size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from featuretide.operators.ordered import TIME_BUCKET_SECONDS, with_running_extreme
from tests.comparison import assert_same
from tests.rows import frame


@pytest.mark.overlapping
@pytest.mark.parametrize("greatest", [False, True])
def test_running_extreme_propagates_across_time_buckets(spark, greatest):
    rng = random.Random(0)
    seconds = [None, -(10**11), 10**11, *range(-200, 200)] * 2
    rows = [(second, rng.choice([None, rng.randrange(10**6)])) for second in seconds]
    df = frame(spark, "second bigint, value int", rows)
    assert_same(
        *[
            with_running_extreme(
                df, col("second"), "value", "so_far", greatest, bucket_seconds
            )
            for bucket_seconds in (16, TIME_BUCKET_SECONDS)
        ]
    )
