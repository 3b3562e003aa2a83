"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the sequence length. The chunks are partitioned into
fixed-size pools, and each pool is packed independently: the longest remaining chunk starts a
sequence, and a subset-sum over the remaining lengths selects the chunks that best fill it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from featuretide.functions.columns import record
from featuretide.llm.batches import map_partitions, map_rows
from featuretide.llm.documents import text_or_empty
from featuretide.llm.tokens import ID_TYPE, Encoder
from featuretide.operators.ordered import number_rows
from featuretide.session import stored

SEQUENCE_LENGTH = 2048
CHUNKS_PER_POOL = 32_768


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of at most ``max_length``.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the latter encoded
    as little-endian uint32 values. The tokenizer file only needs to be readable on the driver.

    Texts are never truncated, and a null or empty text yields only ``eos_id``. Every row is treated
    as a document, including duplicates and rows with null ids. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, eos = None, np.array([eos_id], ID_TYPE)
        for doc_id, text in rows:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids = np.concatenate([encoder.encode(text), eos])
            for start in range(0, len(ids), max_length):
                chunk = ids[start : start + max_length]
                yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    texts = documents.select("doc_id", text_or_empty())
    fields = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_partitions(
        texts, tokenize_partition, f"doc_id {texts.dtypes[0][1]}, {fields}"
    )


def pack(
    chunks: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Chunks must have a ``length`` from 1 to ``max_length``. Other columns of any type are preserved,
    but existing assignments are replaced. Sequence ids are unique but not consecutive. The result
    is independent of row order and cluster configuration: ties are broken by a hash of the whole
    row. Duplicate rows are all packed, and empty input produces empty output.
    """
    row_structs = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    row_hash = xxhash64(to_json("row"))
    chunks = stored(
        row_structs.withColumns(
            {"draw": row_hash, "piece": monotonically_increasing_id()}
        ),
        "pieces",
    )
    numbered = number_rows(
        chunks.select("piece", "draw", "row.length"), ["draw", "piece"]
    )
    pool_id = col("row_number") % ceil(col("row_count") / pool_pieces)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row_number")
        sequence_ids, offsets = pack_chunks(pool["length"].to_pylist(), max_length)
        sequence_ids += pool["pool"][0].as_py() * pool_pieces
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pools = numbered.select(
        "piece", "length", "row_number", pool_id.alias("pool")
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "piece bigint, sequence_id bigint, offset bigint"
    )
    return chunks.join(assignments, "piece").select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one row per sequence with ``input_ids``, ``n_tokens`` and chunk start ``offsets``.

    A sequence is padded to ``max_length`` unless its length is a power of two.
    """

    def concat_and_pad(chunks: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(chunks), ID_TYPE).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else max_length - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    sorted_chunks = sort_array(collect_list(record(offset="offset", ids="ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        map_rows(concat_and_pad, "array<int>", "pieces.ids").alias("input_ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def pack_chunks(
    lengths: Sequence[int], max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return the sequence id and offset of each chunk."""
    if not all(length and 0 < length <= max_length for length in lengths):
        raise ValueError(f"every piece must have a length from 1 to {max_length}")
    chunks_by_length = defaultdict(list)
    for chunk_index, length in enumerate(lengths):
        chunks_by_length[length].append(chunk_index)
    length_counts = Counter(lengths)
    available_lengths = sorted(chunks_by_length)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_id = 0
    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        pattern = solve_subset_sum(
            length_counts, available_lengths, max_length - longest
        )
        length_counts[longest] += 1
        pattern[longest] += 1
        # Counts only decrease, so a packing pattern stays optimal while enough chunks remain for it.
        for _ in range(
            min(length_counts[length] // needed for length, needed in pattern.items())
        ):
            offset = 0
            for length in pattern.elements():
                chunk_index = chunks_by_length[length].pop()
                sequence_ids[chunk_index], offsets[chunk_index] = sequence_id, offset
                length_counts[length] -= 1
                offset += length
            sequence_id += 1
        for length in pattern:
            if not length_counts[length]:
                del available_lengths[bisect_left(available_lengths, length)]
    return sequence_ids, offsets


def solve_subset_sum(
    length_counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter:
    """Return the chunk count per length that best fills ``capacity`` without exceeding it.

    ``lengths`` must be sorted in ascending order. Bit ``s`` of ``reachable`` is set if the lengths
    tried so far can sum to ``s``. Long chunks are tried first, which saves the short ones for gaps
    that nothing else fits.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        steps.append((length, reachable))
        remaining = min(length_counts[length], capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= reachable << batch_size * length & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected_counts = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected_counts[length] += 1
            total -= length
    return selected_counts
