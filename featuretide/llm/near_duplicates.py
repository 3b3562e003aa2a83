"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints have Hamming distance ``d``, their distances to any
pivot differ by at most ``d``. A pivot table stores each fingerprint's distance to many pivots.
Candidate pairs are pruned if any of these distances differ too much, and the remaining pairs are
verified by exact Hamming distance.

An all-pairs scan of the corpus is infeasible, so each tile has its own table. The bits are split
into blocks, and a matching pair can differ in at most ``d`` of them. Fingerprints that agree on a
combination of the other blocks share a bucket (``cell``), and oversized cells are split into tiles.
Tiles whose members are already known to be connected are skipped. This pruning is lossless: the
connected components are unchanged.
"""

from __future__ import annotations

import math
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from featuretide.functions.columns import all_not_null, record
from featuretide.llm.batches import map_rows
from featuretide.llm.components import connected_components, union_sets
from featuretide.llm.documents import (
    document_key,
    get_unused_column_name,
    text_or_empty,
    join_result_column,
)
from featuretide.llm.joins import skew_join
from featuretide.operators.lookup import Lookup
from featuretide.session import core_capped_partitions, stored

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Use the rows of a Hadamard matrix so that pivot distances are uncorrelated.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(32)
    ],
    np.uint64,
)

# Target number of unrelated fingerprints per cell, subject to a limit on the number of masks.
CELL_ROWS, MAX_MASKS = 64, 256

# Target chunk size when splitting an oversized cell. A tile is one chunk or a pair of chunks.
CHUNK_ROWS = 512

# Target number of rows per batch of tiles sent to a Python worker.
BATCH_ROWS = 32_768


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than
    ``shingle_words`` words forms a single shingle. Text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Two documents share an edge if their fingerprints are within Hamming distance
    ``max_distance``. The component id is the smallest document id in the connected component.

    Text is never truncated; null, empty and blank texts all have fingerprint zero. Each input row
    produces one output row and is matched on its own text, even if ids are duplicated. Rows with
    null ids are included, but a component id is null only if all ids in the component are null.
    Other columns are ignored. Empty input produces empty output.
    """
    grouped = _group_by_component(documents, shingle_words, max_distance)
    component_id = col("first.key.doc_id").alias("component_id")
    return grouped.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the
    remaining columns.
    """
    grouped = _group_by_component(documents, shingle_words, max_distance)
    is_canonical = (col("key") == col("first.key")).alias("result")
    key_counts = grouped.groupBy("key", is_canonical).count()
    # True marks a retained key with multiple rows, false a key to drop. Other keys need no flag.
    key_flags = stored(
        key_counts.filter(~col("result") | (col("count") > 1)).drop("count"), "fates"
    )
    flag_col = get_unused_column_name(documents, "fate")
    flagged = join_result_column(documents, flag_col, document_key(), key_flags)
    unique_rows = flagged.filter(isnull(flag_col)).drop(flag_col)
    if key_flags.filter("result").isEmpty():
        return unique_rows
    duplicate_rows = flagged.filter(col(flag_col)).drop(flag_col)
    packed = duplicate_rows.select(
        document_key().alias("key"), struct("*").alias("row")
    )
    deduplicated = packed.groupBy("key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Build an edge list with the same connected components as the full near-duplicate graph.

    The input must be a materialized table of distinct ``fingerprint`` values. Each batch of tiles
    emits at most one edge per fingerprint, regardless of how many pairs match. Oversized cells
    are first compared only within chunks, which takes linear time and connects most of a large
    near-duplicate group. Only the remaining fingerprints then need cross-chunk comparisons.
    """
    total = fingerprints.count()
    masks = build_block_masks(total, max_distance)
    cells = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    bucketed = fingerprints.select("fingerprint", explode(array(*cells)).alias("cell"))
    chunk_counts = bucketed.groupBy("cell").agg(
        ceil(F.count("*") / chunk_rows).alias("chunks")
    )
    oversized_cells = stored(chunk_counts.filter(col("chunks") > 1), "cells")
    bucketed = Lookup(oversized_cells, ["cell"]).attach(bucketed)

    chunk = _assign_chunk(coalesce("chunks", lit(1)))
    intra_chunk_edges = _tile_links(
        bucketed, chunk, chunk, total * len(masks), max_distance
    )
    if oversized_cells.isEmpty():
        return intra_chunk_edges
    root_edges = connected_components(intra_chunk_edges).toDF(
        *intra_chunk_edges.columns
    )
    members = _with_root(
        bucketed.filter(all_not_null("chunks")).drop("chunks"), root_edges
    )
    return root_edges.union(
        _build_cross_chunk_edges(stored(members, "cells"), max_distance, chunk_rows)
    )


def _build_cross_chunk_edges(
    members: DataFrame, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Build the edges within each ``cell``, skipping pairs inside its largest component.

    The largest component occupies the cell's last chunks. These are compared only with the
    ``loose`` chunks, which hold all other members.
    """
    component_sizes = members.groupBy("cell", "root").count()
    largest_size = F.max("count")
    loose_size = F.sum("count") - F.max("count")
    loose_chunks = ceil(loose_size / chunk_rows)
    chunks = loose_chunks + ceil(largest_size / chunk_rows)
    plans = component_sizes.groupBy("cell").agg(
        max_by("root", struct("count", "root")).alias("largest"),
        loose_chunks.alias("loose"),
        chunks.alias("chunks"),
        (largest_size * loose_chunks + loose_size * chunks).alias("tile_rows"),
    )
    plans = stored(plans.filter(col("loose") > 0), "cells")
    tile_rows = plans.agg(F.sum("tile_rows")).first()[0] or 0

    in_largest = col("root") == col("largest")
    loose_chunks = col("loose")
    chunks = col("chunks")
    own_chunk = when(
        in_largest, loose_chunks + _assign_chunk(chunks - loose_chunks)
    ).otherwise(_assign_chunk(loose_chunks))
    partner_chunks = sequence(
        lit(0), when(in_largest, loose_chunks).otherwise(chunks) - 1
    )
    with_plan = Lookup(plans, ["cell"]).attach(members).filter(all_not_null("loose"))
    paired = with_plan.withColumn("partner", explode(partner_chunks))
    return _tile_links(paired, own_chunk, col("partner"), tile_rows, max_distance)


def _assign_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("fingerprint", "cell"), num_chunks)


def _tile_links(
    members: DataFrame, own: Column, partner: Column, rows: int, max_distance: int
) -> DataFrame:
    """Group members into tiles by chunk pair and build edges. ``rows`` is the input row count."""
    num_batches = max(
        math.ceil(rows / BATCH_ROWS), core_capped_partitions(members.sparkSession)
    )
    tiled = members.select(
        "fingerprint",
        xxhash64("cell", least(own, partner), greatest(own, partner)).alias("tile"),
        signum(own - partner).cast("byte").alias("side"),
    )
    batched = tiled.withColumn("batch", pmod("tile", lit(num_batches))).groupBy("batch")
    return batched.applyInArrow(
        lambda tiles: _link_tiles(tiles, max_distance),
        "fingerprint bigint, linked bigint",
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _group_by_component(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical row (``first``)."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {BITS - 1}"
        )
    text = text_or_empty().cast("binary")
    fingerprint = map_rows(lambda value: simhash(value, shingle_words), "bigint", text)
    rows = documents.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )
    rows = stored(rows, "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(_first_row_agg()), "fingerprints")

    roots = connected_components(build_fingerprint_edges(distinct, max_distance))
    with_roots = stored(_with_root(distinct, roots), "components")
    canonical_rows = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    canonical_lookup = skew_join(with_roots.drop("first"), canonical_rows, "root").drop(
        "root"
    )
    return skew_join(rows, canonical_lookup, "fingerprint")


def _first_row_agg() -> Column:
    return F.min(record(lacks_id=isnull("key.doc_id"), key="key")).alias("first")


def build_block_masks(total: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any pair within ``max_distance`` matches on at least one.

    More blocks produce more and wider masks, which keeps cells small as the corpus grows.
    """
    num_blocks = max_distance + 1
    while total > CELL_ROWS * 2 ** (BITS * (num_blocks - max_distance) / num_blocks):
        if math.comb(num_blocks + 1, max_distance) > MAX_MASKS:
            break
        num_blocks += 1
    subsets = combinations(range(num_blocks), num_blocks - max_distance)
    masks = [
        sum(1 << bit for bit in range(BITS) if bit % num_blocks in subset)
        for subset in subsets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within these tiles.

    Rows are sorted by their first pivot distance and compared with the row ``lag`` positions
    ahead, until that distance alone excludes further matches. In a two-chunk tile, only rows
    from different chunks are compared.
    """
    fingerprints, nodes = np.unique(
        tiles["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ PIVOTS).view(np.int8)
    tile_ids = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    # Offset the sort keys by tile so that a comparison window never spans two tiles.
    sort_keys = tile_ids * 2 * BITS + pivot_distances[nodes, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    nodes = nodes[order]
    side = tiles["side"].to_numpy()[order]
    window_end = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    roots = np.arange(len(fingerprints))
    rows = np.arange(len(nodes))
    for lag in count(1):
        rows = rows[rows + lag < window_end[rows]]
        if not len(rows):
            break
        candidates = rows[side[rows] * side[rows + lag] <= 0]
        pairs = np.stack([nodes[candidates], nodes[candidates + lag]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(pivot_distances[pairs[0]] - pivot_distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        union_sets(
            roots,
            *pairs[
                :, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance
            ],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "fingerprint": fingerprints[non_roots],
            "linked": fingerprints[roots[non_roots]],
        }
    )
