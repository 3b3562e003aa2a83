"""Test tokenization and subset sum against reference implementations, and the packing round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from featuretide.llm import queries
from featuretide.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    pack_chunks,
    solve_subset_sum,
    pack,
)
from featuretide.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(texts, name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == offsets and total <= capacity
        yield total


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    fragments = [
        *" \n\t\r\xa0\x85\x1c\u2003\x00'1½é中\U0001f600\u0301.",
        "  ",
        "'ll",
        "'S",
        "word",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        "".join(texts),
        "a<|endoftext|>b",
        " " * 50_000 + "x",
        "z" * 50_000,
        generate_text(0, 9000),
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert [
        encoder.encode(text).tolist() for text in texts
    ] == encode_with_reference_tokenizer(texts, name)


def test_subset_sum_solution_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        length_counts = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 120)
        candidates = product(*[range(count + 1) for count in length_counts.values()])
        sums = {
            sum(n * length for n, length in zip(counts, length_counts))
            for counts in candidates
        }
        solution = solve_subset_sum(length_counts, sorted(length_counts), capacity)
        assert solution <= Counter(length_counts)
        assert sum(solution.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_finds_exact_fit_that_greedy_packing_misses():
    sequence_ids, _ = pack_chunks([5, 4, 4, 3, 2, 2], 10)
    assert len(set(sequence_ids)) == 2
    with pytest.raises(ValueError):
        pack_chunks([11], 10)


def test_packed_sequences_round_trip_every_document(spark):
    rows = (
        [(n, generate_text(n, n)) for n in range(60)]
        + [(60, generate_text(60, 20_000))]
        + make_edge_case_rows("twice")
    )
    corpus_df = with_colliding_columns(documents(spark, rows))
    packed_df = pack(
        tokenize_into_chunks(
            corpus_df, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 1, 96
        ),
        96,
        pool_pieces=200,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 96).collect()
    }
    assert sorted(get_sequence_lengths(chunks, 96)) == sorted(
        row.n_tokens for row in sequences.values()
    )
    for row in sequences.values():
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 96
        )

    actual = [
        (
            chunk.doc_id,
            chunk.doc_tokens,
            chunk.start + n,
            sequences[chunk.sequence_id][1][position],
        )
        for chunk in chunks
        for n, position in enumerate(range(chunk.offset, chunk.offset + chunk.length))
    ]
    encoded = zip(rows, encode_with_reference_tokenizer(text for _, text in rows))
    expected = [
        (row[0], len(ids) + 1, *indexed_token)
        for row, ids in encoded
        for indexed_token in enumerate([*ids, 1])
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 64), "old") for n in range(400)] + [(0, 9, None)] * 200
    schema = "piece int, length int, offset string"
    baseline = pack(table(spark, rows, schema, 1), 64, pool_pieces=100).collect()
    repartitioned_df = pack(
        table(create_no_broadcast_session(spark), rows[::-1], schema, 5),
        64,
        pool_pieces=100,
    )
    assert to_multiset(baseline) == to_multiset(repartitioned_df) and sum(
        get_sequence_lengths(baseline, 64)
    ) == sum(row[1] for row in rows)
    assert max(Counter(chunk.sequence_id // 100 for chunk in baseline).values()) <= 100


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_into_chunks(
                documents(spark, []), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 1
            )
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_little_padding(spark, small_data):
    rows = read_rows(small_data, "documents", "doc_id", "text")
    expected = []
    for (doc_id, _), ids in zip(
        rows, encode_with_reference_tokenizer(text for _, text in rows)
    ):
        ids = np.array([*ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    chunks = queries.packed_sequences(spark, small_data).collect()
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(expected)
    assert np.mean(list(get_sequence_lengths(chunks, 2048))) > 0.98 * 2048
