"""Shuffle many small rows between Arrow processing blocks as a few large payloads.

Spark's per-row overhead far exceeds the cost of processing an edge or a vector in NumPy. Rows for
the same block are therefore serialized together as an Arrow IPC stream in a binary column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from featuretide.llm.batches import limit_arrow_batch_size, iter_rows

PAYLOAD_SCHEMA = "block int, parcel binary"
PAYLOAD_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]
Payloads = Iterator[pa.Table]


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions ids into ``count`` blocks, with one task per block."""

    count: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return (hash_ids(ids) % np.uint64(self.count)).astype(np.int32)

    def pack(self, table: pa.Table, key: str) -> Batches:
        """Serialize rows into ``PAYLOAD_SCHEMA`` batches, partitioned by ``key``."""
        return pack(table, self.of(table[key].to_numpy()))

    def send(self, df: DataFrame, key: str) -> DataFrame:
        return serialize_payloads(df, lambda table: self.pack(table, key))

    def deliver(
        self,
        left: DataFrame,
        right: DataFrame | None,
        process_block: Callable[[pa.Table, Payloads], Batches],
        schema: str = PAYLOAD_SCHEMA,
    ) -> DataFrame:
        """Cogroup by block and apply ``process_block`` to each block that has ``left`` payloads.

        The ``left`` payloads are passed as one table. The ``right`` payloads are streamed one at a
        time, so they need not fit in a task's memory.
        """

        def process_partition(batches: Batches) -> Batches:
            rows = (row for batch in batches for row in iter_rows(batch.columns))
            for _, block_rows in groupby(rows, lambda row: row[0]):
                sides = groupby(block_rows, lambda row: row[2])
                is_right, side_rows = next(sides)
                if not is_right:
                    table = pa.concat_tables(
                        _deserialize_payload(row[1]) for row in side_rows
                    ).combine_chunks()
                    yield from process_block(
                        table,
                        (
                            _deserialize_payload(row[1])
                            for _, side in sides
                            for row in side
                        ),
                    )

        limit_arrow_batch_size(left.sparkSession)
        combined = left.withColumn("is_second", lit(False))
        if right is not None:
            combined = combined.union(right.withColumn("is_second", lit(True)))
        partitioned = combined.repartitionById(
            self.count, "block"
        ).sortWithinPartitions("block", "is_second")
        return partitioned.mapInArrow(process_partition, schema)


def serialize_payloads(
    df: DataFrame, serializer: Callable[[pa.Table], Batches]
) -> DataFrame:
    """Apply ``serializer`` to each Arrow batch to produce ``PAYLOAD_SCHEMA`` rows."""

    def serialize_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from serializer(pa.table(batch.columns, batch.schema.names))

    return df.mapInArrow(serialize_partition, PAYLOAD_SCHEMA)


def pack(table: pa.Table, block_ids: np.ndarray) -> Batches:
    """Serialize rows into ``PAYLOAD_SCHEMA`` batches, grouped by each row's block id."""
    order = np.argsort(block_ids, kind="stable")
    unique_block_ids, starts = np.unique(block_ids[order], return_index=True)
    rows_per_payload = max(PAYLOAD_BYTES * len(table) // max(table.nbytes, 1), 1)
    for block_id, row_indices in zip(unique_block_ids, np.split(order, starts[1:])):
        for start in range(0, len(row_indices), rows_per_payload):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(
                    table.take(row_indices[start : start + rows_per_payload])
                )
            columns = [
                pa.array([block_id], pa.int32()),
                pa.array([sink.getvalue().to_pybytes()]),
            ]
            yield pa.record_batch(columns, ["block", "parcel"])


def hash_ids(ids: np.ndarray, *salts: np.ndarray | int) -> np.ndarray:
    """Hash each id with SplitMix64, mixing in any ``salts``."""
    hashes = np.zeros(len(ids), np.uint64)
    for values in (ids, *salts):
        hashes = (
            hashes + np.asarray(values, np.int64).view(np.uint64) + 0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
        hashes ^= hashes >> 31
    return hashes


def _deserialize_payload(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()
