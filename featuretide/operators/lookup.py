"""Left joins from a large, skewed fact table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from featuretide.functions.numbers import or_zero
from featuretide.operators.skew import find_skewed_keys, with_split_counts
from featuretide.session import (
    core_capped_partitions,
    materialize,
    shuffle_partitions,
    max_rows_per_task,
    required_task_count,
)

BROADCAST_LIMIT_KEY = "spark.featuretide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Bytes per row, field and array element in a broadcast table, excluding string contents.
ROW_BYTES, FIELD_BYTES, ELEMENT_BYTES = 32, 16, 8

# Sampling this fraction of the fact table is enough to detect keys that could overload a task.
PROBE_FRACTION = 0.01

# Maximum number of 64-bit words in a Bloom filter, keeping it within the default broadcast limit.
BLOOM_FILTER_WORDS = 2**21


class Lookup:
    """A reusable lookup table with one or a few rows per join key.

    Its size is estimated once. If it fits within ``spark.featuretide.broadcastLimitBytes``, it is
    broadcast and the fact table is not shuffled. Otherwise the join is salted, and the fact table
    is sorted only if a single task's share of the lookup table also exceeds the limit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = rows
        self.keys = list(keys)
        spark = rows.sparkSession
        size_bytes = size_in_bytes(rows)
        limit = int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))
        self.is_small = size_bytes <= limit
        self._strategy = (
            "shuffle_hash"
            if size_bytes <= limit * core_capped_partitions(spark)
            else "merge"
        )

    def attach(self, facts: DataFrame, estimated_rows: float = 0) -> DataFrame:
        """Left join ``facts`` to the lookup table.

        ``estimated_rows`` is the approximate row count of ``facts``, if known. A salted join uses
        more tasks than the session's shuffle partitions if each would exceed ``max_rows_per_task``.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, "left")
        spark = facts.sparkSession
        needs_more_tasks = estimated_rows > max_rows_per_task(
            spark
        ) * shuffle_partitions(spark)
        num_tasks = (
            required_task_count(spark, estimated_rows) if needs_more_tasks else None
        )
        # Materialize so that both sides of the join are salted with identical split counts.
        skewed_keys = materialize(
            find_skewed_keys(facts.sample(PROBE_FRACTION, seed=0), self.keys, num_tasks)
        )
        return salted_join(
            facts,
            self.rows,
            self.keys,
            skewed_keys,
            strategy=self._strategy,
            tasks=num_tasks,
        )


def apply_bloom_filter(
    facts: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter ``facts`` with a Bloom filter built from ``target_keys``, without shuffling them.

    False positives are possible, so follow this with an exact join. The filter is always safe to
    broadcast: more target keys only raise the false positive rate. Key types must match.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, shiftright(key_hash, n)) for n in (32, 40)
    )
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(broadcast(bloom_filter), might_contain, "left_semi")


def size_in_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including nested values."""
    fixed_bytes = lit(ROW_BYTES + FIELD_BYTES * len(rows.columns)).cast("long")
    return sum(
        (
            _estimate_content_bytes(col(field.name), field.dataType)
            for field in rows.schema
        ),
        fixed_bytes,
    )


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, excluding the fixed per-field overhead."""
    if isinstance(data_type, (StringType, BinaryType)):
        return or_zero(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            FIELD_BYTES + _estimate_content_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_content_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_content_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        return 0
    size_bytes = array_size(value).cast("long") * ELEMENT_BYTES
    element_type = data_type.elementType
    if not isinstance(element_type, NumericType):
        size_bytes = aggregate(
            value,
            size_bytes,
            lambda acc, x: acc + _estimate_content_bytes(x, element_type),
        )
    return or_zero(size_bytes)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    how: str = "left",
    strategy: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a left or inner join, salting the ``skewed_keys`` of ``facts`` across several tasks.

    Only the rows of ``other`` with those keys are replicated, once per salt value. ``strategy`` is
    a join hint, and ``tasks`` overrides the session's number of shuffle partitions.
    """
    num_splits = col("pieces")
    salted = with_split_counts(facts, keys, skewed_keys).withColumn(
        "_salt", spark_partition_id() % num_splits
    )
    all_salts = explode(sequence(lit(0), num_splits - 1))
    replicated = with_split_counts(other, keys, skewed_keys).withColumn(
        "_salt", all_salts
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *keys, "_salt") for side in (salted, replicated)
        )
    replicated = replicated.hint(strategy) if strategy else replicated
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "pieces")
