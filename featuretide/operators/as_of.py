"""As-of join: match each event to the highest-ranked version of its key available at that time.

Events and versions are unioned into one timeline per key and scanned once, so the cost is that of
a sort, regardless of how many of each a key has. A skewed key's timeline is split into range blocks,
each seeded with a copy of the highest-ranked version from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lead,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from featuretide.functions.columns import ColumnOrName, all_not_null
from featuretide.operators.skew import BLOCK, UNSPLIT, RangeBlocks
from featuretide.session import max_rows_per_task, required_task_count

MOMENT, OWNER = "_moment", "_owner"


def _with_timeline_position(df: DataFrame, time_col: str, is_event: bool) -> DataFrame:
    """Add the ``MOMENT`` sort key. Events get odd values, so they sort after versions on ties."""
    return df.withColumn(MOMENT, unix_micros(time_col) * 2 + int(is_event))


def plan_timeline_blocks(
    events: DataFrame,
    versions: DataFrame,
    key: ColumnOrName,
    as_of_col: str,
    valid_from_col: str,
) -> RangeBlocks:
    """Compute the timelines' block boundaries. ``key`` may be any expression over the join key."""
    event_rows = _with_timeline_position(events, as_of_col, True)
    version_rows = _with_timeline_position(versions, valid_from_col, False)
    return RangeBlocks.of(
        event_rows.unionByName(version_rows, allowMissingColumns=True), MOMENT, [key]
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_col: str,
    valid_from_col: str,
    blocks: RangeBlocks | None = None,
    **version_structs: Column,
) -> DataFrame:
    """Add to each event the maximum of each of ``version_structs`` over its matching versions.

    A version matches if it has the event's key and its ``valid_from_col`` is at or before the
    event's ``as_of_col``. Timestamps must not be null, events need an ``arrival_seq``, and structs
    are ranked by their first field. If ``blocks`` is provided, the events are read only once.
    """
    version_times = versions.filter(all_not_null(key)).select(key, valid_from_col)
    blocks = blocks or plan_timeline_blocks(
        events, version_times, key, as_of_col, valid_from_col
    )
    return multi_key_as_of_join(
        events, versions, {key: version_structs}, as_of_col, valid_from_col, blocks
    )


def multi_key_as_of_join(
    events: DataFrame,
    versions: DataFrame,
    structs_by_key: Mapping[str, Mapping[str, Column]],
    as_of_col: str,
    valid_from_col: str,
    blocks: RangeBlocks,
    get_partition_key: Callable[[Column], Column] = lambda key: key,
) -> DataFrame:
    """Run an ``as_of_join`` on each of several keys, shuffling the events only once.

    All join keys of an event must map to the same partition key (``OWNER``), which ``blocks`` may
    reference.
    """
    partition_key = get_partition_key(coalesce(*structs_by_key))
    event_rows = _with_timeline_position(
        events.withColumn(OWNER, partition_key), as_of_col, True
    )
    timeline = blocks.assign(event_rows, ["arrival_seq"]).drop(as_of_col)
    for key, version_structs in structs_by_key.items():
        struct_cols = [value.alias(name) for name, value in version_structs.items()]
        version_rows = versions.filter(all_not_null(key)).select(
            key, valid_from_col, *struct_cols
        )
        version_rows = version_rows.withColumn(OWNER, get_partition_key(col(key)))
        version_rows = blocks.assign(
            _with_timeline_position(version_rows, valid_from_col, False),
            list(version_structs),
        ).drop(valid_from_col)
        timeline = timeline.unionByName(version_rows, allowMissingColumns=True)
        if blocks.cuts:
            carried_versions = _carry_forward_versions(
                version_rows, key, version_structs, blocks
            )
            timeline = timeline.unionByName(carried_versions, allowMissingColumns=True)

    spark = events.sparkSession
    num_partitions_arg = (
        [required_task_count(spark, blocks.size)]
        if blocks.size > max_rows_per_task(spark)
        else []
    )
    shared_keys = [OWNER] if len(structs_by_key) > 1 else []
    timeline = timeline.withColumn(OWNER, partition_key).repartition(
        *num_partitions_arg, *(shared_keys or structs_by_key), BLOCK
    )
    for key, version_structs in structs_by_key.items():
        window = Window.partitionBy(*shared_keys, key, BLOCK).orderBy(
            asc_nulls_first(MOMENT)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        timeline = timeline.withColumns(
            {name: F.max(name).over(running_window) for name in version_structs}
        )
    joined = timeline.filter(col(MOMENT).bitwiseAND(1) == 1)
    joined = joined.withColumn(as_of_col, timestamp_micros(shiftright(MOMENT, 1)))
    return joined.select(*events.columns, *chain(*structs_by_key.values()))


def _carry_forward_versions(
    version_rows: DataFrame, key: str, struct_names: Iterable[str], blocks: RangeBlocks
) -> DataFrame:
    """Return the top version from earlier blocks for each block of a skewed key, without ``MOMENT``."""
    max_per_block = (
        version_rows.filter(col(BLOCK) != UNSPLIT)
        .groupBy(key, BLOCK)
        .agg(*[F.max(name).alias(name) for name in struct_names])
    )
    block_window = Window.partitionBy(key).orderBy(BLOCK)
    next_block_with_versions = lead(BLOCK, default=blocks.count).over(block_window)
    carried_versions = max_per_block.withColumns(
        {
            "_receivers": sequence(col(BLOCK) + 1, next_block_with_versions),
            **{name: F.max(name).over(block_window) for name in struct_names},
        }
    )
    return carried_versions.select(
        key, explode("_receivers").alias(BLOCK), *struct_names
    )
