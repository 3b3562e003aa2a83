"""Test graph-based nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from featuretide.llm import queries
from featuretide.llm.neighbours import (
    NNDescentSettings,
    RecallTarget,
    BeamSearchSettings,
    build_graph,
    find_exact_neighbours,
    recall,
)
from tests.llm.corpus import (
    to_multiset,
    read_rows,
    table,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping


def embeddings(spark, rows, num_partitions=3):
    return with_colliding_columns(
        table(spark, rows, "vec_id bigint, embedding array<float>", num_partitions)
    )


def generate_vectors(seed, size, dimension, first_id=0):
    vectors = (
        np.random.default_rng(seed).normal(size=(size, dimension)).astype(np.float32)
    )
    return list(enumerate(vectors.tolist(), first_id))


def brute_force_knn(rows, query_rows, count=10):
    for query_id, query_vector in query_rows:
        ranked = sorted(
            (math.dist(query_vector, vector), i) for i, vector in rows if i != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:count], start=1):
            yield query_id, rank, vec_id, round(distance, 9)


def collect_rounded(neighbours_df):
    return to_multiset(
        [(*row[:3], round(row[3], 9)) for row in neighbours_df.collect()]
    )


def test_recall_for_unindexed_queries_with_narrow_beam(spark):
    rows = generate_vectors(0, 3000, 10)
    query_rows = generate_vectors(1, 40, 10, first_id=5000)
    vectors_df = embeddings(spark, rows)
    queries_df = embeddings(spark, query_rows)
    exact_df = find_exact_neighbours(vectors_df, queries_df)
    assert collect_rounded(exact_df) == to_multiset(
        list(brute_force_knn(rows, query_rows))
    )
    neighbours_df = build_graph(vectors_df, NNDescentSettings(degree=12)).search(
        queries_df, walk=BeamSearchSettings(beam=24, stride=24)
    )
    assert recall(neighbours_df, exact_df) >= 0.95


def test_search_to_recall_widens_beam_or_reports_low_recall(spark):
    vectors_df = embeddings(spark, generate_vectors(0, 400, 24))
    queries_df = embeddings(spark, generate_vectors(1, 20, 24, 500))
    graph = build_graph(vectors_df, NNDescentSettings(degree=6, iterations=1))
    narrow_beam = BeamSearchSettings(beam=11, stride=11)
    _, baseline_recall = graph.search_to_recall(
        queries_df, walk=narrow_beam, target=RecallTarget(1.0, max_beam=11)
    )
    target = RecallTarget(baseline_recall + 0.05)
    neighbours_df, achieved_recall = graph.search_to_recall(
        queries_df, walk=narrow_beam, target=target
    )
    assert baseline_recall < 0.9 and achieved_recall >= target.recall
    assert achieved_recall == recall(
        neighbours_df, find_exact_neighbours(vectors_df, queries_df)
    )


def test_handles_malformed_vectors_duplicates_and_ties(spark):
    valid_rows = [(n, [1.0, 1.0]) for n in range(10, 40)] + [
        (1, [2.0, 1.0]),
        (2, [1.0, 2.0]),
    ]
    valid_rows += [(3, [3.0, 1.0]), (4, [3e38, 0.0]), (50, [2.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows[:-1],
        (50, [2.0]),
        *enumerate(invalid_vectors, 60),
        (None, [2.0, 1.0]),
    ]
    vectors_df = embeddings(spark, [*rows, (1, [2.0, 1.0]), (3, [9.0, 9.0])])
    neighbours_df = build_graph(vectors_df).search(vectors_df.filter("vec_id != 4"))
    query_rows = [row for row in valid_rows if row[0] != 4]
    assert collect_rounded(neighbours_df) == to_multiset(
        list(brute_force_knn(valid_rows, query_rows))
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_tables_with_fewer_rows_than_neighbours(spark, size):
    rows = generate_vectors(0, size, 3)
    vectors_df = embeddings(spark, rows)
    neighbours_df, achieved_recall = build_graph(vectors_df).search_to_recall(
        vectors_df
    )
    assert (
        collect_rounded(neighbours_df) == to_multiset(list(brute_force_knn(rows, rows)))
        and achieved_recall == 1
    )


def test_graph_is_independent_of_partitioning_and_hub_degree_is_bounded(spark):
    def build_adjacency(session, rows, num_partitions):
        graph = build_graph(
            embeddings(session, rows, num_partitions),
            NNDescentSettings(degree=6, iterations=1),
        )
        return {row.node: frozenset(row.links) for row in graph.nodes.collect()}

    # A point near the origin acts as a hub: it is closer to most points than they are to each other.
    rows = [*generate_vectors(0, 300, 32), (300, [0.001] * 32)]
    adjacency = build_adjacency(spark, rows, 1)
    assert adjacency == build_adjacency(
        create_no_broadcast_session(spark), rows[::-1], 4
    )
    assert (
        len(adjacency) == len(rows) and max(map(len, adjacency.values())) <= 2 * 6 + 4
    )


def test_nearest_neighbours_query_meets_recall_target(spark, small_data):
    rows = read_rows(small_data, "embeddings", "vec_id", "embedding")
    expected = {
        (q, i, d)
        for q, _, i, d in brute_force_knn(rows, [r for r in rows if r[0] % 100 == 0])
    }
    actual = {
        (q, i, d)
        for q, _, i, d in collect_rounded(queries.nearest_neighbours(spark, small_data))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
