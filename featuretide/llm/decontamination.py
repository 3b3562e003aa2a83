"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by rarity in the corpus. A text
that contains a fraction ``t`` of ``n`` shingles must contain one of the first
``n - ceil(t n) + 1``, so for full containment the prefix is just the rarest shingle. Only
occurrences of these prefixes are joined to the windows. Length and position filters then prune
candidates where the window cannot fit, and the words at each remaining position are compared
exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    when,
)
from xxhash import xxh3_64_intdigest

from featuretide.functions.columns import record
from featuretide.functions.numbers import or_zero
from featuretide.llm.batches import map_partitions
from featuretide.llm.documents import (
    document_key,
    get_unused_column_name,
    text_or_empty,
    join_result_column,
)
from featuretide.operators.lookup import Lookup
from featuretide.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Odd multiplier with well-mixed bits, used to combine word hashes into a shingle hash.
HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Number of 64-bit Bloom filter slots per shingle; the total filter size is capped at 32 MiB.
SLOTS_PER_SHINGLE, MAX_SLOTS = 16, 2**22

# A task flushes its partial counts once its buffer reaches this many entries.
MAX_BUFFERED_COUNTS = 2**18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that prunes most unmatched shingles before a join, with no false negatives."""

    slots: np.ndarray
    sizes: tuple[int, ...]

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the size, position and hash of each shingle in ``words`` that may be in the set."""
        hashes = _hash_words(words)
        for size in self.sizes:
            shingles = _hash_shingles(hashes, size)
            slots = self.slots[shingles & (len(self.slots) - 1)]
            is_candidate = (
                (slots >> (shingles >> 58 & 63)) & (slots >> (shingles >> 52 & 63)) & 1
            )
            for position in is_candidate.nonzero()[0].tolist():
                yield size, position, int(shingles[position])


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. ``hit_words`` lists the zero-based positions of words covered by any
    matching window, and ``item_ids`` lists the items of those windows, sorted as strings.

    Texts are searched in full regardless of length; null and empty texts have no words. Each input
    row produces one output row, even with null ids or duplicate rows. Items that share an id count
    as one, and an item with a null id matches words but is not listed. Other columns are ignored.
    An empty corpus produces no rows, and an empty benchmark produces no matches.
    """
    word_counts, matches = _find_benchmark_matches(documents, benchmark, window_words)
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``compute_benchmark_overlap`` finds a match, keeping all columns."""
    _, matches = _find_benchmark_matches(documents, benchmark, window_words)
    contaminated = materialize(matches.select("key", lit(True).alias("result")))
    flag_col = get_unused_column_name(documents, "contaminated")
    flagged = join_result_column(documents, flag_col, document_key(), contaminated)
    return flagged.filter(isnull(flag_col)).drop(flag_col)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key`` and ``n_words``, and the matches for each key that has any."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    prefixes = materialize(_select_rarest_shingles(windows, texts))
    probes = materialize(
        _build_probe_rows(texts, _broadcast_bloom_filter(prefixes), window_words)
    )

    start = col("position") - col("offset")
    length = col("length")
    candidate_words = F.slice(
        split("context", " "), start - col("context_start") + 1, length
    )
    occurrences = (
        Lookup(prefixes, ["shingle"])
        .attach(probes.filter(col("shingle").isNotNull()))
        .filter(length <= col("n_words"))
        .filter(start + length <= col("n_words"))
        .filter(
            when(start >= col("context_start"), candidate_words == split("words", " "))
        )
    )
    positions = flatten(collect_set(sequence(start, start + length - 1)))
    matches = occurrences.groupBy("key").agg(
        sort_array(array_distinct(positions)).alias("hit_words"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return probes.filter(isnull("shingle")).select("key", "n_words"), matches


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its ``shingles`` of ``size`` words and its ``item_ids``."""

    def generate_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            words = _split_words(text)
            length = min(window_words, len(words))
            size = min(SHINGLE_WORDS, length)
            shingles = _hash_shingles(_hash_words(words), size).tolist()
            for start in range(len(words) - length + 1 if words else 0):
                window_shingles = shingles[start : start + length - size + 1]
                yield item_id, b" ".join(
                    words[start : start + length]
                ), length, size, window_shingles

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    schema = (
        "item_id string, words string, length int, size int, shingles array<bigint>"
    )
    windows = map_partitions(items, generate_windows, schema).groupBy(
        "words", "length", "size", "shingles"
    )
    return windows.agg(collect_set("item_id").alias("item_ids"))


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each window with its rarest ``shingle`` and that shingle's ``offset`` in the window.

    Shingles are ranked by the number of candidate pairs they would produce in the join: their
    occurrences in the corpus times the number of windows that contain them.
    """
    window_shingles = windows.select(
        "words", "size", posexplode("shingles").alias("offset", "shingle")
    )
    window_counts = window_shingles.groupBy("shingle").agg(
        F.count("*").alias("windows")
    )
    counts = window_counts.join(
        _count_corpus_shingles(texts, _broadcast_bloom_filter(window_shingles)),
        "shingle",
        "left",
    )
    pair_count = (col("windows") * or_zero(col("occurrences")).cast("double")).alias(
        "pairs"
    )
    scored = Lookup(
        materialize(counts.select("shingle", pair_count)), ["shingle"]
    ).attach(window_shingles)
    rarest = F.min(record(pairs="pairs", shingle="shingle", offset="offset")).alias(
        "rarest"
    )
    prefixes = windows.join(scored.groupBy("words").agg(rarest), "words")
    return prefixes.select(
        "words", "length", "size", "item_ids", "rarest.shingle", "rarest.offset"
    )


def _count_corpus_shingles(texts: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Count the corpus-wide ``occurrences`` of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (text,) in rows:
            counts.update(
                shingle
                for _, _, shingle in BloomFilter(*bloom_filter.value).search(
                    _split_words(text)
                )
            )
            if len(counts) >= MAX_BUFFERED_COUNTS:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    partial_counts = map_partitions(
        texts.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("occurrences"))


def _build_probe_rows(
    texts: DataFrame, bloom_filter: Broadcast, window_words: int
) -> DataFrame:
    """Emit a row with a null ``shingle`` per text, plus a row per shingle passing the Bloom filter.

    ``context`` holds the words that a window around the shingle could cover, so the full texts
    are never shuffled.
    """

    def generate_probes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words = _split_words(text)
            yield key, len(words), None, None, None, None
            for size, position, shingle in BloomFilter(*bloom_filter.value).search(
                words
            ):
                context_radius = window_words - size if size == SHINGLE_WORDS else 0
                context_start = max(position - context_radius, 0)
                context = b" ".join(
                    words[context_start : position + size + context_radius]
                )
                yield key, len(words), shingle, position, context_start, context

    schema = (
        f"key {dict(texts.dtypes)['key']}, n_words bigint, shingle bigint, position int, "
        "context_start int, context string"
    )
    return map_partitions(texts, generate_probes, schema)


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast the fields of a ``BloomFilter`` from ``shingle`` and ``size`` columns."""
    count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
    slots = np.zeros(
        min(1 << (count * SLOTS_PER_SHINGLE).bit_length(), MAX_SLOTS), np.int64
    )
    bitmask = expr(
        "shiftleft(1L, int(shingle >> 58 & 63)) | shiftleft(1L, int(shingle >> 52 & 63))"
    )
    slot = col("shingle").bitwiseAND(len(slots) - 1).alias("slot")
    slot_masks = shingles.groupBy(slot).agg(bit_or(bitmask).alias("bits")).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast((slots, tuple(sorted(sizes))))


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TRANSLATION_TABLE).split()


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every run of ``size`` consecutive words."""
    shingles = word_hashes
    for offset in range(1, size):
        shingles = shingles[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    return shingles
