"""Connected components: an in-memory union-find and a distributed DataFrame implementation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from featuretide.session import stored


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place; ``roots`` maps each index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each node takes its smallest neighbour as its parent. Each
    iteration repoints parent edges to the grandparent (pointer jumping) and all other edges to
    their endpoints' parents, so long paths halve and the edge count never grows. Minima are
    partially aggregated before the shuffle, and both joins are between materialized tables so that
    Spark can split the skewed partitions of a very large component.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = stored(edges.filter(col("node") != col("root")).distinct(), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("hook")), "hooks"
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "root_hook"), "root", "left"
        )
        is_parent_edge = col("root") == col("hook")
        new_src = when(is_parent_edge, col("node")).otherwise(col("hook"))
        new_dst = coalesce("root_hook", "root")
        endpoints = [
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        ]
        has_changed = F.max(~is_parent_edge | col("root_hook").isNotNull()).alias(
            "has_moved"
        )
        updated_edges = stored(
            joined.filter(new_src != new_dst).groupBy(*endpoints).agg(has_changed),
            "links",
        )
        edges = updated_edges.drop("has_moved")
        if not updated_edges.agg(F.max("has_moved")).first()[0]:
            return edges
