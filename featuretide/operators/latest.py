"""Deduplicate a changelog to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct

from featuretide.operators.lookup import apply_bloom_filter
from featuretide.session import max_rows_per_task


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest ``order``, plus aggregates over all its rows.

    Unlike a ranking window, this pre-aggregates before the shuffle, so a key with a long history
    is never collected in one task. It also supports streaming in update mode.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = max_by(struct(*value_cols), order).alias("_last")
    # Lead with a hash: Spark's sort is only fast if key prefixes differ, and JSON keys share theirs.
    sort_prefix = [] if rows.isStreaming else [F.hash(*keys).alias("_lead")]
    aggregated = rows.groupBy(*sort_prefix, *keys).agg(latest, *agg_exprs)
    return aggregated.select(*keys, "_last.*", *aggregates)


def latest_per_key_two_pass(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Like ``latest_per_key``, but for input that is cheap to scan twice.

    A hash aggregation finds each key's highest ``order``, so most older rows are filtered out
    before the sort.
    """
    if rows.count() > max_rows_per_task(rows.sparkSession):
        rows = apply_bloom_filter(
            rows, rows.groupBy(*keys).agg(F.max(order).alias(order)), [*keys, order]
        )
    return latest_per_key(rows, keys, order)


def with_store_key(feature_log: DataFrame) -> DataFrame:
    """Replace a null ``entity_id`` with the empty string, as the feature store does."""
    return feature_log.withColumn("entity_id", coalesce("entity_id", lit("")))


def latest_features(feature_log: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the record served for each key: the last by log offset, even if its value is older."""
    return latest_per_key(
        with_store_key(feature_log), ["entity_id"], "log_offset", **aggregates
    )
