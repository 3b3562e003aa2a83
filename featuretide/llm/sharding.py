"""Two-pass external shuffle for sharding a corpus too large for a single machine.

The first pass partitions the records by a seeded hash into buckets that each fit in memory. The
second applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform
permutation of the corpus, which is split into contiguous shards of equal size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from featuretide.operators.lookup import Lookup, estimate_row_bytes
from featuretide.operators.ordered import running, sum_before
from featuretide.session import materialize

BUCKET_BYTES = 16 * 2**20

# Duplicates of a record are numbered in runs of this length, which can be spread across tasks.
COPIES_PER_RUN = 4096


def shuffle_into_shards(
    records: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each record a ``shard`` and a ``slot`` within that shard, both zero-based.

    Shard sizes differ by at most one row. The order depends on the records, the seed and the
    bucket size, but not on the cluster or the input partitioning.

    Records may have any schema, and nulls and empty or very long texts pass through unchanged.
    Duplicate rows are all kept and shuffled independently. Existing ``shard`` or ``slot`` columns
    are replaced. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = records.drop("shard", "slot")
    fields = [f"field_{index}" for index in range(len(records.columns))]
    rows = records.toDF(*fields)
    digest = _hash_record(fields, seed)

    row_sizes = rows.select(
        digest.alias("digest"), estimate_row_bytes(rows).alias("bytes")
    )
    digest_stats = materialize(
        row_sizes.groupBy("digest").agg(
            count("*").alias("count"), F.sum("bytes").alias("bytes")
        )
    )
    total_rows, total_bytes, max_copies = digest_stats.agg(
        F.sum("count"), F.sum("bytes"), F.max("count")
    ).first()
    if not total_rows:
        return records.withColumns({"shard": lit(0), "slot": lit(0).cast("long")})

    rows = rows.withColumn("digest", digest)
    if max_copies > 1:
        unique_digests = digest_stats.filter("count = 1")
        duplicate_digests = digest_stats.filter("count > 1")
        rows = _number_duplicates(rows, duplicate_digests.select("digest"))
        digest_stats = _with_zero_copy_index(unique_digests).unionByName(
            _numbered_copies(duplicate_digests)
        )
    else:
        rows = _with_zero_copy_index(rows)
        digest_stats = _with_zero_copy_index(digest_stats)

    shuffle_key = xxhash64("digest", "copy")
    bucket = pmod(shuffle_key, lit(math.ceil(total_bytes / bucket_bytes))).alias(
        "bucket"
    )
    bucket_counts = materialize(digest_stats.groupBy(bucket).count())
    bucket_offsets = running(bucket_counts, "bucket", start=sum_before("count"))
    bucketed = rows.select(*fields, shuffle_key.alias("draw"), bucket)
    shuffled = _shuffle_buckets(bucketed, bucket_offsets, seed)

    shard_sql = f"position * {num_shards} div {total_rows}"
    slot_sql = (
        f"position - (({shard_sql}) * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    sharded = shuffled.select(*fields, expr(shard_sql).cast("int"), expr(slot_sql))
    return sharded.toDF(*records.columns, "shard", "slot")


def write_shards(
    records: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shard the records and write them to a new path, partitioned by shard and sorted by slot.

    Returns the written table.
    """
    sharded = shuffle_into_shards(records, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return records.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    permutation = list(range(size))
    swap_indices = rng.integers(np.arange(size) + 1).tolist()
    for i in reversed(range(size)):
        j = swap_indices[i]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _hash_record(fields: list[str], seed: int) -> Column:
    """Return a seeded 128-bit hash of the whole record, wide enough to make collisions negligible."""
    values = [array(col(name).cast("string")) for name in fields]
    null_flags = [isnull(name) for name in fields]
    halves = [
        xxhash64(lit(f"{seed}:{half}"), *values, *null_flags) for half in range(2)
    ]
    return struct(halves[0].alias("high"), halves[1].alias("low"))


def _number_duplicates(rows: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Add a ``copy`` index to each row, given every ``digest`` that occurs more than once.

    Numbering requires a shuffle. If the duplicate digests are small enough to broadcast, unique
    rows skip it.
    """
    first_values = [
        first(name).alias(name) for name in rows.columns if name != "digest"
    ]

    def add_copy_index(df: DataFrame) -> DataFrame:
        counted = df.groupBy("digest").agg(count("*").alias("count"), *first_values)
        return _numbered_copies(counted).drop("count")

    if not Lookup(duplicate_digests, ["digest"]).is_small:
        return add_copy_index(rows)
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_digests), "digest", how)
        for how in ("anti", "semi")
    )
    return _with_zero_copy_index(unique_rows).unionByName(
        add_copy_index(duplicate_rows)
    )


def _with_zero_copy_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy", lit(0).cast("long"))


def _numbered_copies(counted: DataFrame) -> DataFrame:
    """Explode each row into ``count`` rows indexed by ``copy``, repartitioning to avoid skew."""
    last_index = col("count") - 1
    runs = counted.withColumn(
        "run", explode(sequence(lit(0), last_index, lit(COPIES_PER_RUN)))
    )
    copy_indices = sequence("run", least(col("run") + COPIES_PER_RUN - 1, last_index))
    return (
        runs.repartition("digest", "run")
        .withColumn("copy", explode(copy_indices))
        .drop("run")
    )


def _shuffle_buckets(
    bucketed: DataFrame, bucket_offsets: DataFrame, seed: int
) -> DataFrame:
    """Replace each record's ``draw`` and ``bucket`` with its ``position`` in the permutation."""

    def shuffle_bucket(key: tuple, bucket: pa.Table, offset: pa.Table) -> pa.Table:
        # Input order is arbitrary, so sort by ``draw`` first to make task retries deterministic.
        sorted_indices = np.argsort(bucket["draw"].to_numpy())
        permutation = fisher_yates(
            len(bucket), np.random.default_rng([seed % 2**64, key[0].as_py()])
        )
        positions = pa.array(offset["start"][0].as_py() + np.arange(len(bucket)))
        shuffled = bucket.drop_columns(["draw", "bucket"]).take(
            sorted_indices[permutation]
        )
        return shuffled.append_column("position", positions)

    fields = bucketed.drop("draw", "bucket").schema.fields
    schema = StructType([*fields, StructField("position", LongType())])
    cogrouped = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("bucket"))
    return cogrouped.applyInArrow(shuffle_bucket, schema)
