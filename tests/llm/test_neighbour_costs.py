"""Test the neighbour graph's shuffle volume and that block size does not affect results."""

from featuretide.llm import neighbours
from featuretide.llm.neighbours import (
    NNDescentSettings,
    BeamSearchSettings,
    build_graph,
)
from tests.comparison import count_shuffled_rows
from tests.llm.test_neighbours import generate_vectors, embeddings, collect_rounded


def test_edges_are_shuffled_in_batches_and_block_size_does_not_affect_results(
    spark, monkeypatch
):
    vectors_df = embeddings(spark, generate_vectors(0, 1000, 4, first_id=-500))
    results = []

    def build_and_search():
        graph = build_graph(vectors_df, NNDescentSettings(iterations=2))
        results.append(
            collect_rounded(
                graph.search(
                    vectors_df.filter("vec_id % 50 = 0"),
                    walk=BeamSearchSettings(32, 32),
                )
            )
        )

    assert (
        0
        < count_shuffled_rows(spark, build_and_search)
        < 1000 * NNDescentSettings().degree
    )
    monkeypatch.setattr(neighbours, "MIN_COMPONENTS", 2**16)
    build_and_search()
    assert results[0] == results[1]
