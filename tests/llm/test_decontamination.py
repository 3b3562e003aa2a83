"""Tests for the prefix-filtered join, using a brute-force n-gram search as the reference."""

import random
import re

import duckdb
import pytest

from featuretide.llm import queries
from featuretide.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from featuretide.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping


def benchmark(spark, items):
    return with_colliding_columns(table(spark, items, "item_id bigint, text string"))


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlap(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def compute_overlap(spark, rows, items, window=10):
    corpus_df = with_colliding_columns(documents(spark, rows))
    overlap_rows = compute_benchmark_overlap(
        corpus_df, benchmark(spark, items), window
    ).collect()
    return to_multiset(
        [(*row[:2], tuple(row.hit_words), tuple(row.item_ids)) for row in overlap_rows]
    )


@pytest.mark.parametrize("window, is_large", [(10, False), (6, True), (3, False)])
def test_overlap_matches_brute_force_on_small_vocabulary(spark, window, is_large):
    rng = random.Random(window)

    def make_text(num_words):
        words = rng.choices(["a", "A", "É", "b7"], k=num_words)
        return "".join(word + rng.choice([" ", "_", ",\n", "\x00"]) for word in words)

    items = [(item_id, make_text(rng.randint(3, 16))) for item_id in range(40)]
    items += [
        (40, "é"),
        (41, None),
        (42, "?!"),
        (None, "another text"),
        (3, make_text(12)),
        items[5],
    ]
    rows = [
        (doc_id, make_text(rng.randint(0, 60))) for doc_id in range(150)
    ] + make_edge_case_rows(items[0][1])
    session = create_no_broadcast_session(spark) if is_large else spark
    assert compute_overlap(session, rows, items, window) == to_multiset(
        list(brute_force_overlap(rows, items, window))
    )


def test_matches_ngrams_at_text_boundaries_but_not_partial_ngrams(spark):
    words = generate_text(1, 14).split()
    texts = [
        words[:10],
        words[4:],
        words[:9],
        words[5:],
        words[:5] + ["x"] + words[5:],
        words[::-1],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (9, f"{generate_text(2, 200_000)} {' '.join(words).upper()}"),
    ]
    hit_counts = {
        row[0]: len(row[2])
        for row in compute_overlap(spark, rows, [(7, " ".join(words))])
    }
    assert hit_counts == {0: 10, 1: 10, 2: 0, 3: 0, 4: 0, 5: 0, 9: 14}


def test_drop_contaminated_filters_by_text_and_preserves_columns(spark):
    leaked_text = generate_text(3, 20)
    rows = [
        (1, generate_text(4, 50)),
        (2, f"{generate_text(5, 9)} {leaked_text}"),
        *make_edge_case_rows(leaked_text),
    ]
    clean_df = drop_contaminated(
        with_colliding_columns(documents(spark, rows)),
        benchmark(spark, [(1, leaked_text)]),
    )
    assert to_multiset(clean_df) == to_multiset(
        [
            (*row, *COLLIDING_COLUMN_NAMES)
            for row in rows
            if leaked_text not in (row[1] or "")
        ]
    )


def test_empty_tables(spark):
    assert compute_overlap(spark, [], [(1, "some words")]) == to_multiset([])
    assert compute_overlap(spark, [(1, "some words")], []) == to_multiset(
        [(1, 2, (), ())]
    )


def test_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
    expected = connection.sql(BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, small_data)
    ) == to_multiset(expected)
