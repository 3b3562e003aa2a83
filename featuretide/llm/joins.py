"""Skew-aware joins for when one key, such as a duplicate cluster, covers much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featuretide.operators.lookup import salted_join
from featuretide.operators.skew import find_skewed_keys


def skew_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to one with few rows per key, salting skewed keys across tasks.

    Unlike ``Lookup``, this adds no broadcast hint, since ``right`` may have a row per document.
    """
    return salted_join(left, right, [join_key], find_skewed_keys(left, [join_key]), how)
