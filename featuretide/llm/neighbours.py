"""Approximate nearest neighbour search using an NN-descent graph and greedy beam search.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from a
random graph, each node's forward and reverse neighbours form its neighbourhood. Neighbourhoods are
joined with the vectors, their members are compared pairwise, and each node keeps its nearest
candidates. A search starts from a few entry points and repeatedly expands the nearest unexpanded
nodes.

Both stages partition nodes or queries into blocks, which exchange payloads through Spark shuffles
(see ``parcels``). A block of neighbourhoods receives each required vector once, and the number of
vectors per block is bounded regardless of table size or in-degree skew. Queries are routed to the
blocks that store their candidate nodes. Neither the vectors nor the graph are ever broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    inline,
    isnull,
    lit,
    pmod,
    reverse,
    try_element_at,
    xxhash64,
)

from featuretide.llm.joins import skew_join
from featuretide.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    accept_offers,
    advance_beams,
    answer_requests,
    circle_links,
    find_neighbour_candidates,
    euclidean_distance,
    to_matrix,
    measure_visits,
    plan_visits,
    random_circles,
    request_circles,
    request_links,
    reverse_edges,
)
from featuretide.llm.parcels import (
    Batches,
    BlockPartitioner,
    Payloads,
    serialize_payloads,
)
from featuretide.operators.ordered import top_n_per_group
from featuretide.session import stored, materialize_iteration

# Approximate bounds on the total number of vector components per block. In larger blocks, more
# neighbourhoods share each vector, which is then shuffled only once.
MIN_COMPONENTS, MAX_COMPONENTS = 2**22, 2**26

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for building the graph with NN-descent.

    Each node keeps ``degree`` neighbours and considers the ``offers`` nearest candidates from each
    of its neighbourhoods. The algorithm stops after ``iterations``, or once the fraction of edges
    replaced in an iteration is at most ``min_change``. Each node also keeps ``far_links`` of its
    initial random neighbours as long-range edges between clusters.
    """

    degree: int = 32
    offers: int = 4
    iterations: int = 12
    min_change: float = 0.1
    far_links: int = 4


@dataclass(frozen=True)
class BeamSearchSettings:
    """The beam width (``beam``) and the number of nodes to expand per step (``stride``)."""

    beam: int = 192
    stride: int = 96


@dataclass(frozen=True)
class RecallTarget:
    """Required ``recall`` on a sample of ``probes`` queries, with the beam capped at ``max_beam``.

    The default is about two standard errors above 0.9 for a sample of this size.
    """

    recall: float = 0.93
    probes: int = 100
    max_beam: int = 2**13


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index over ``rows``. ``nodes`` has one row per distinct vector, with its ``links``."""

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimension: int
    degree: int

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        walk: BeamSearchSettings = BeamSearchSettings(),
    ) -> DataFrame:
        """Return the ``count`` approximate nearest neighbours of each query, excluding its own id.

        Queries need ``vec_id`` and ``embedding`` and are cleaned by ``filter_valid_vectors``. The
        result has ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision Euclidean
        ``distance``. Ties are broken by the smaller id. Identical query vectors share one search.
        """
        if walk.beam <= count:
            raise ValueError("the beam must be wider than the number of neighbours")
        queries = stored(
            _pad_vectors(filter_valid_vectors(queries), self.dimension), "queries"
        )
        unique_queries = stored(
            queries.groupBy("vector").agg(F.min("vec_id").alias("owner")), "queries"
        )
        beams = self._walk(unique_queries, walk)
        # Keep all nodes tied at the cutoff distance, since any of them may hold smaller ids.
        cutoff = try_element_at("distances", lit(count + 1)).alias("last")
        exploded = beams.select(
            "owner", cutoff, inline(arrays_zip("nodes", "distances"))
        )
        within_cutoff = exploded.filter(
            isnull("last") | (col("distances") <= col("last"))
        )

        vector_rows = top_n_per_group(self.rows, ["vector"], ["vec_id"], count + 1)
        node_id = F.min("vec_id").over(Window.partitionBy("vector")).alias("nodes")
        rows = within_cutoff.join(
            stored(vector_rows.select(node_id, "vec_id"), "copies"), "nodes"
        )
        candidates = rows.selectExpr("owner", "vec_id", "distances AS distance")
        nearest = top_n_per_group(
            candidates, ["owner"], ["distance", "vec_id"], count + 1
        )
        query_owners = skew_join(queries, unique_queries, "vector").selectExpr(
            "vec_id AS query_id", "owner"
        )
        return _ranked(
            skew_join(stored(query_owners, "queries"), nearest, "owner"), count
        )

    def search_to_recall(
        self,
        queries: DataFrame,
        count: int = 10,
        walk: BeamSearchSettings = BeamSearchSettings(),
        target: RecallTarget = RecallTarget(),
    ) -> tuple[DataFrame, float]:
        """Return the ``search`` results and their recall against brute force on a query sample.

        A fixed beam width loses recall on larger or harder datasets, so the width is doubled until
        the target is met. If the widest beam falls short, logs a warning and returns its results.
        """
        shuffled_queries = filter_valid_vectors(queries).orderBy(
            xxhash64("vec_id"), "vec_id"
        )
        rows, sample_queries = (
            df.withColumnRenamed("vector", "embedding")
            for df in (self.rows, shuffled_queries.limit(target.probes))
        )
        ground_truth = stored(
            find_exact_neighbours(rows, sample_queries, count, target.probes), "exact"
        )
        while True:
            results = stored(self.search(queries, count, walk), "neighbours")
            sample_recall = recall(results, ground_truth)
            if sample_recall >= target.recall:
                return results, sample_recall
            if walk.beam >= self.size or 2 * walk.beam > target.max_beam:
                logger.warning(
                    "recall is only %.3f with a beam of %d", sample_recall, walk.beam
                )
                return results, sample_recall
            walk = BeamSearchSettings(2 * walk.beam, 2 * walk.stride)

    def _walk(self, queries: DataFrame, walk: BeamSearchSettings) -> DataFrame:
        """Run beam search until every node in each beam is expanded, and return the final beams."""
        spark = queries.sparkSession
        fanout = walk.stride * 2 * self.degree
        query_partitioner = _create_partitioner(
            spark, queries.count() * fanout * max(self.dimension, 2 * self.degree)
        )
        node_partitioner = _create_partitioner(
            spark, self.size * (self.dimension + 4 * self.degree)
        )
        vectors = node_partitioner.send(self.nodes.select("node", "vector"), "node")
        links = node_partitioner.send(self.nodes.select("node", "links"), "node")
        schema = f"{NEIGHBOUR_LIST_SCHEMA}, next array<bigint>, vector {dict(queries.dtypes)['vector']}"
        advance_fn = partial(advance_beams, beam=walk.beam, stride=walk.stride)

        beams = _with_empty_neighbour_lists(queries)
        entry_points = self._entry_points(queries).select(
            "owner", array("node").alias("links")
        )
        candidates = query_partitioner.send(entry_points, "owner")
        while True:
            query_vectors = query_partitioner.send(
                beams.select("owner", "vector", _kth_neighbour_distance(walk.beam)),
                "owner",
            )
            visits = query_partitioner.deliver(
                query_vectors, candidates, partial(plan_visits, homes=node_partitioner)
            )
            scored = node_partitioner.deliver(
                vectors, visits, partial(measure_visits, walkers=query_partitioner)
            )
            updated_beams = query_partitioner.deliver(
                query_partitioner.send(beams, "owner"), scored, advance_fn, schema
            )
            beams = materialize_iteration(updated_beams, "beams")
            frontier = beams.select("owner", "next").filter(F.size("next") > 0)
            if frontier.isEmpty():
                return beams
            requests = serialize_payloads(
                frontier,
                partial(
                    request_links, homes=node_partitioner, walkers=query_partitioner
                ),
            )
            candidates = node_partitioner.deliver(links, requests, answer_requests)

    def _entry_points(self, queries: DataFrame) -> DataFrame:
        """Return each query's entry points: a random neighbourhood and any exact vector match."""
        node_group = _assign_random_neighbourhood(
            "node", self.size, self.degree, 0
        ).alias("circle")
        query_group = _assign_random_neighbourhood(
            "owner", self.size, self.degree, 1
        ).alias("circle")
        random_nodes = queries.select("owner", query_group).join(
            self.nodes.select("node", node_group), "circle"
        )
        exact_matches = queries.join(self.nodes, "vector")
        return random_nodes.select("owner", "node").union(
            exact_matches.select("owner", "node")
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each valid ``vec_id`` with its ``embedding`` as ``vector``, dropping other columns.

    Excludes rows with a null id and vectors that are null, empty, all zeros or contain a null or
    non-finite component. Deduplicates by id, keeping the smallest vector.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = is_finite & exists("embedding", lambda component: component != 0)
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def build_graph(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NeighbourGraph:
    """Build a k-NN graph over all vectors that pass ``filter_valid_vectors``.

    The result is independent of the cluster configuration. Identical vectors share a node, and
    shorter vectors are zero-padded. Empty input produces a graph whose searches return no rows.
    """
    rows = stored(filter_valid_vectors(embeddings), "vectors")
    dimension = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = _pad_vectors(rows, dimension)
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "nodes")
    num_nodes, degree = nodes.count(), settings.degree
    partitioner = _create_partitioner(
        nodes.sparkSession, num_nodes * 2 * degree * max(dimension, 2 * degree)
    )
    schema = f"{NEIGHBOUR_LIST_SCHEMA}, vector {dict(nodes.dtypes)['vector']}"

    def refine_graph(
        graph: DataFrame, members: DataFrame, num_candidates: int
    ) -> DataFrame:
        def generate_candidates(block: pa.Table, _: Payloads) -> Batches:
            return partitioner.pack(
                find_neighbour_candidates(block, num_candidates, degree), "owner"
            )

        existing = partitioner.send(graph, "owner")
        candidates = partitioner.deliver(members, None, generate_candidates)
        merged = partitioner.deliver(
            existing, candidates, partial(accept_offers, degree=degree), schema
        )
        return materialize_iteration(merged, "graph")

    def build_bidirectional_edges(
        graph: DataFrame, draw: int
    ) -> tuple[DataFrame, DataFrame]:
        forward = graph.select("owner", "nodes")
        backward = serialize_payloads(
            forward, partial(reverse_edges, homes=partitioner, degree=degree, draw=draw)
        )
        return partitioner.send(forward, "owner"), backward

    initial_members = serialize_payloads(
        nodes,
        partial(random_circles, homes=partitioner, count=max(num_nodes // degree, 1)),
    )
    graph = _with_empty_neighbour_lists(nodes.withColumnRenamed("node", "owner"))
    graph = initial_graph = refine_graph(graph, initial_members, degree)
    for iteration in range(settings.iterations):
        request_fn = partial(
            request_circles, homes=partitioner, degree=degree, draw=iteration
        )
        requests = partitioner.deliver(
            *build_bidirectional_edges(graph, iteration), request_fn
        )
        members = graph.select(
            col("owner").alias("node"), "vector", _kth_neighbour_distance(degree)
        )
        responses = partitioner.deliver(
            partitioner.send(members, "node"), requests, answer_requests
        )
        graph = refine_graph(graph, responses, settings.offers)
        num_changed = (
            graph.agg(F.sum(F.size(array_remove("is_new", False)))).first()[0] or 0
        )
        if num_changed <= settings.min_change * num_nodes * degree:
            break

    link_fn = partial(circle_links, degree=degree, draw=settings.iterations)
    edges = build_bidirectional_edges(graph, settings.iterations)
    near_links = partitioner.deliver(
        *edges, link_fn, "owner bigint, near array<bigint>"
    )
    far_links = initial_graph.select(
        "owner", "vector", F.slice(reverse("nodes"), 1, settings.far_links)
    )
    adjacency = far_links.toDF("owner", "vector", "far").join(near_links, "owner")
    adjacency = adjacency.selectExpr(
        "owner AS node", "vector", "array_union(near, far) AS links"
    )
    return NeighbourGraph(
        rows, stored(adjacency, "graph"), num_nodes, dimension, degree
    )


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, count: int = 10, max_queries: int = 1000
) -> DataFrame:
    """Find exact nearest neighbours for up to ``max_queries`` queries in one brute-force scan."""
    query_rows = filter_valid_vectors(queries).take(max_queries + 1)
    if len(query_rows) > max_queries:
        raise ValueError(f"brute force takes at most {max_queries} queries")
    rows = filter_valid_vectors(embeddings)
    max_length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    dimension = max([max_length, *(len(vector) for _, vector in query_rows)])
    padded_queries = [
        (vec_id, np.pad(vector, (0, dimension - len(vector))))
        for vec_id, vector in query_rows
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for query_id, query_vector in padded_queries:
                distances = euclidean_distance(vectors, query_vector)
                top_k = np.lexsort((ids, distances))[: count + 1]
                columns = [np.full(len(top_k), query_id), ids[top_k], distances[top_k]]
                yield pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    schema = "query_id bigint, vec_id bigint, distance double"
    return _ranked(
        _pad_vectors(rows, dimension).mapInArrow(scan_partition, schema), count
    )


def recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found, or 1.0 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        found.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _ranked(candidates: DataFrame, count: int) -> DataFrame:
    without_self = candidates.filter(col("query_id") != col("vec_id"))
    top_k = top_n_per_group(without_self, ["query_id"], ["distance", "vec_id"], count)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "distance")


def _pad_vectors(rows: DataFrame, dimension: int) -> DataFrame:
    zeros = array_repeat(lit(0).cast("float"), dimension - F.size("vector"))
    return rows.withColumn("vector", concat("vector", zeros))


def _with_empty_neighbour_lists(owners: DataFrame) -> DataFrame:
    dtypes = {"nodes": "bigint", "distances": "double", "is_new": "boolean"}
    return owners.withColumns(
        {name: array().cast(f"array<{dtypes[name]}>") for name in dtypes}
    )


def _kth_neighbour_distance(size: int) -> Column:
    """Return the distance cutoff for entering a top-``size`` list, or infinity if not yet full."""
    return coalesce(get("distances", size - 1), lit(math.inf)).alias("radius")


def _create_partitioner(spark: SparkSession, components: int) -> BlockPartitioner:
    """Use the fewest blocks that fit in memory, but at least one per core given enough data."""
    cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        components / MAX_COMPONENTS, min(components / MIN_COMPONENTS, cores), 1
    )
    return BlockPartitioner(
        math.ceil(num_blocks)
        if num_blocks <= cores
        else cores * math.ceil(num_blocks / cores)
    )


def _assign_random_neighbourhood(
    id_col: str, size: int, degree: int, draw: int
) -> Column:
    return pmod(xxhash64(id_col, lit(draw)), lit(max(size // degree, 1)))
