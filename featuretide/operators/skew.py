"""Skewed key detection and range partitioning of ordered data into evenly sized blocks.

These helpers affect only how rows are partitioned, never the query result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from statistics import mode

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, get, lit, pmod, when, xxhash64

from featuretide.functions.columns import ColumnOrName, to_column
from featuretide.session import core_capped_partitions

# Use several splits per shuffle partition to smooth out uneven hash distribution.
SPLITS_PER_PARTITION = 8
MAX_SPLITS = 2**16

# As in Spark's range partitioning, boundaries come from a sample of at most about a million rows.
SAMPLES_PER_SPLIT = 16
MIN_SAMPLE_SIZE = 1_000

BLOCK = "_block"
UNSPLIT = -1


def split_count(df: DataFrame, num_tasks: int | None = None) -> int:
    """Return the number of equal-sized splits needed to balance the load across tasks."""
    return min(
        SPLITS_PER_PARTITION * (num_tasks or core_capped_partitions(df.sparkSession)),
        MAX_SPLITS,
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Return the ``key_hash`` and split count (``pieces``) of each key larger than one split.

    There are fewer skewed keys than splits, so the result is safe to broadcast.
    """
    counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    total = counts.agg(F.sum("count")).scalar()
    num_splits = ceil(col("count") / total * split_count(df, num_tasks)).cast("int")
    return counts.select("key_hash", num_splits.alias("pieces")).filter(
        col("pieces") > 1
    )


def with_split_counts(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``pieces``, the number of splits for each row's key (1 unless the key is skewed).

    ``skewed_keys`` is the output of ``find_skewed_keys`` and is computed from ``df`` by default.
    """
    skewed_keys = broadcast(
        find_skewed_keys(df, keys) if skewed_keys is None else skewed_keys
    )
    joined = df.withColumn("key_hash", xxhash64(*keys)).join(
        skewed_keys, "key_hash", "left"
    )
    return joined.fillna(1, "pieces").drop("key_hash")


@dataclass(frozen=True)
class RangeBlocks:
    """Contiguous ranges of a numeric ``position``, each holding about one split's worth of rows.

    Only rows matching ``is_heavy`` are split. ``cuts`` holds the range boundaries; a position
    frequent enough to fill several splits appears once per split. ``size`` is the total row count.
    """

    position: Column
    is_heavy: Column
    cuts: Sequence[float]
    size: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        position: ColumnOrName,
        keys: Sequence[ColumnOrName] = (),
        pieces: int | None = None,
    ) -> RangeBlocks:
        """Sample block boundaries for the skewed keys, or for all rows if no keys are given."""
        pieces = pieces or split_count(df)
        key_hash = xxhash64(*keys) if keys else lit(0)
        target_sample_size = max(pieces * SAMPLES_PER_SPLIT, MIN_SAMPLE_SIZE)
        total = df.count()
        fraction = target_sample_size / max(total, target_sample_size)
        sample = df.select(key_hash, position).sample(fraction, seed=0).collect()

        key_counts = Counter(key for key, _ in sample)
        skewed_keys = {
            key for key, count in key_counts.items() if count * pieces > len(sample)
        }
        positions = sorted(pos for key, pos in sample if key in skewed_keys)
        num_blocks = math.ceil(pieces * len(positions) / len(sample)) if sample else 0
        boundaries = [
            positions[len(positions) * n // num_blocks] for n in range(1, num_blocks)
        ]
        is_skewed = key_hash.isin(sorted(skewed_keys)) if keys else lit(True)
        return cls(to_column(position), is_skewed, boundaries, total)

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def assign(self, df: DataFrame, salt_columns: Sequence[str] = ()) -> DataFrame:
        """Add ``BLOCK``: the number of boundaries at or below the row's position, or ``UNSPLIT``.

        A repeated boundary leaves the block numbers just below its own unused. If ``salt_columns``
        is given, rows tied at that boundary are spread over those blocks by hashing these columns.
        """
        if not self.cuts:
            return df.withColumn(BLOCK, when(self.is_heavy, 0).otherwise(UNSPLIT))
        bucketed = self._bucketizer.transform(
            df.withColumn("_place", self.position.cast("double"))
        )
        block = bucket = col("_bucket").cast("int")
        if len(self._equal_cuts) < len(self.cuts):
            block = get(self._cuts_up_to, bucket)
            if salt_columns:
                min_block = get(self._cuts_up_to, bucket - 1) + 1
                salted_block = min_block + pmod(
                    F.hash(*salt_columns), block - min_block + 1
                )
                bound = get(self._exact_cuts, bucket - 1)
                adjusted = when(self.position < bound, min_block).when(
                    self.position == bound, salted_block
                )
                block = adjusted.otherwise(block)
        block = when(self.is_heavy, block).otherwise(UNSPLIT)
        return bucketed.withColumn(BLOCK, block).drop("_place", "_bucket")

    @cached_property
    def _equal_cuts(self) -> dict[float, list[float]]:
        """Boundaries grouped by bucket start. Buckets use doubles, which can merge large integers."""
        return {
            split: list(boundaries) for split, boundaries in groupby(self.cuts, float)
        }

    @cached_property
    def _bucketizer(self) -> Bucketizer:
        splits = [-math.inf, *self._equal_cuts, math.inf]
        return Bucketizer(splits=splits, inputCol="_place", outputCol="_bucket")

    @cached_property
    def _cuts_up_to(self) -> Column:
        return lit([0, *accumulate(map(len, self._equal_cuts.values()))])

    @cached_property
    def _exact_cuts(self) -> Column:
        return lit([mode(boundaries) for boundaries in self._equal_cuts.values()])
