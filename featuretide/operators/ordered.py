"""Skew-resistant running aggregates and row numbers.

A window function sorts each key (or the whole table, if there are no keys) in a single task. This
module splits such a sequence into blocks and scans them in parallel. A second scan over one summary
row per block then computes the value that each block carries over from the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from featuretide.functions.columns import ColumnOrName, to_column
from featuretide.functions.numbers import or_zero
from featuretide.operators.lookup import Lookup
from featuretide.operators.skew import BLOCK, RangeBlocks
from featuretide.session import materialize

POSITION = "_position"

# Expected number of sampled rows among those that ``first_rows`` returns.
PROBES = 32

# Sized so that 10,000 years contain about as many buckets as each bucket contains seconds.
TIME_BUCKET_SECONDS = 2**19


@dataclass(frozen=True)
class Scan:
    """A running computation that can be continued across blocks.

    ``over`` evaluates it over a window, ``summary`` aggregates a block to a single carry value,
    and ``merge`` combines a block's local result with the value carried over from other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ScanSummary:
    """Small DataFrames that summarize an input that is expensive to read and share its schema.

    For any range of positions, ``extremes`` must produce the same summary as the full input.
    ``sample`` must be a uniform sample of the input.
    """

    extremes: DataFrame
    sample: DataFrame


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum non-null value in the preceding rows."""
    return Scan(
        to_column(value),
        lambda v, w: F.max(v).over(_preceding_rows(w)),
        F.max,
        F.greatest,
    )


def min_before(value: ColumnOrName) -> Scan:
    """Build a scan for the minimum non-null value in the preceding rows."""
    return Scan(
        to_column(value), lambda v, w: F.min(v).over(_preceding_rows(w)), F.min, least
    )


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the sum of the preceding rows, which is 0 for the first row."""
    return Scan(
        to_column(value),
        lambda v, w: or_zero(F.sum(v).over(_preceding_rows(w))),
        F.sum,
        lambda local_sum, carry: local_sum + or_zero(carry),
    )


def count_before() -> Scan:
    return sum_before(lit(1))


def previous(value: ColumnOrName) -> Scan:
    """Build a scan for the previous row's value (lag). The column must not contain nulls."""
    return Scan(
        to_column(value),
        lambda v, w: lag(v).over(w),
        lambda v: max_by(v, POSITION),
        coalesce,
    )


def next_value(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's value (lead). The column must not contain nulls."""
    return Scan(
        to_column(value),
        lambda v, w: lead(v).over(w),
        lambda v: min_by(v, POSITION),
        coalesce,
    )


def running(
    rows: DataFrame,
    position: ColumnOrName,
    keys: Sequence[str] = (),
    spread_ties_by: Sequence[str] = (),
    outline: ScanSummary | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by a numeric ``position``.

    Only skewed keys are split into blocks; the rest use a regular window. Keys and positions must
    not be null. Ties in position are ordered arbitrarily. If there can be many, ``spread_ties_by``
    names the columns used to distribute them across tasks. If ``outline`` is given, the input is
    read only once.
    """
    outline = outline or ScanSummary(rows, rows)
    rows, extremes, sample = (
        df.withColumn(POSITION, to_column(position))
        for df in (rows, outline.extremes, outline.sample)
    )
    blocks = RangeBlocks.of(sample, POSITION, keys)
    if not blocks.cuts:
        return _apply_window_scans(rows, keys, scans).drop(POSITION)

    with_blocks = blocks.assign(rows, spread_ties_by)
    summaries = (
        blocks.assign(extremes, spread_ties_by)
        .filter(blocks.is_heavy)
        .groupBy(*keys, BLOCK)
        .agg(*[scan.summary(scan.value).alias(name) for name, scan in scans.items()])
    )
    summary_window = Window.partitionBy(*keys).orderBy(BLOCK)
    carry_cols = {
        f"_into_{name}": scan.over(col(name), summary_window)
        for name, scan in scans.items()
    }
    carries = summaries.withColumns(carry_cols).drop(*scans)
    # The join keys match the window's partition keys, so the rows are shuffled only once.
    joined = _apply_window_scans(with_blocks, [*keys, BLOCK], scans).join(
        carries, [*keys, BLOCK], "left"
    )
    merged_cols = {
        name: scan.merge(col(name), col(f"_into_{name}"))
        for name, scan in scans.items()
    }
    return joined.withColumns(merged_cols).drop(POSITION, BLOCK, *carry_cols)


def _apply_window_scans(
    rows: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(POSITION)
    return rows.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


def with_running_extreme(
    rows: DataFrame,
    seconds: Column,
    value_col: str,
    output_col: str,
    greatest: bool,
    bucket_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Add the running minimum, or maximum if ``greatest``, up to and including each row's second.

    Expects only a few rows per second. Time is scanned in fixed-size buckets, so no task handles
    more than about half a million seconds or buckets, whatever timestamps producers send. The
    input should be materialized because it is read more than once. Nulls sort first.
    """
    agg_fn, merge_fn = (F.max, F.greatest) if greatest else (F.min, least)
    if rows.count() <= bucket_seconds:
        return rows.withColumn(
            output_col, agg_fn(value_col).over(Window.orderBy(seconds))
        )
    with_blocks = rows.withColumn(
        BLOCK, coalesce(floor(seconds / bucket_seconds), lit(-(2**62)))
    )
    summaries = with_blocks.groupBy(BLOCK).agg(agg_fn(value_col).alias(output_col))
    carries = summaries.withColumn(
        output_col, agg_fn(output_col).over(_preceding_rows(Window.orderBy(BLOCK)))
    )
    local_extreme = agg_fn(value_col).over(Window.partitionBy(BLOCK).orderBy(seconds))
    joined = with_blocks.join(broadcast(carries), BLOCK)
    return joined.withColumn(output_col, merge_fn(local_extreme, col(output_col))).drop(
        BLOCK
    )


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_number`` and the total ``row_count`` for each key.

    The ordering must have no ties and keys must not be null. Rows are sorted globally, numbered
    within each partition, then offset by the sizes of the preceding partitions.
    """
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = materialize(rows.orderBy(*keys, *order).withColumns(id_cols))
    partition_stats = indexed.groupBy(*keys, "_part").agg(
        count("*").alias("size"), F.min("_id").alias("first_id")
    )
    key_window = Window.partitionBy(*keys)
    rows_before = or_zero(
        F.sum("size").over(_preceding_rows(key_window.orderBy("_part")))
    )
    offsets = partition_stats.select(
        *keys,
        "_part",
        (rows_before + 1 - col("first_id")).alias("_offset"),
        F.sum("size").over(key_window).alias("row_count"),
    )
    with_offsets = Lookup(offsets, [*keys, "_part"]).attach(indexed)
    row_number = (col("_id") + col("_offset")).alias("row_number")
    return with_offsets.select(*rows.columns, row_number, "row_count")


def first_rows(rows: DataFrame, position: str, n: int) -> DataFrame:
    """Return exactly the ``n`` rows with the lowest position, in order.

    A plain limit sends ``n`` rows from every task to a single task. Sampling first finds an upper
    bound covering about ``2 * n`` rows, so the scan can skip everything above it.
    """
    sample = rows.select(position).sample(PROBES / max(n, PROBES), seed=0)
    upper_bound = (
        sample.orderBy(position).limit(2 * PROBES).agg(F.max(position)).first()[0]
    )
    candidates = rows.filter(col(position) <= upper_bound)
    return (candidates if candidates.count() >= n else rows).orderBy(position).limit(n)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their rank in ``place``.

    Spark applies the limit to each group before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= n)
