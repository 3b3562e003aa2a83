"""Infer categories for uncategorized content by label propagation over the user-item graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from featuretide.functions.columns import all_not_null
from featuretide.operators.lookup import Lookup, salted_join
from featuretide.operators.metadata import UNKNOWN
from featuretide.operators.ordered import number_rows
from featuretide.operators.skew import find_skewed_keys
from featuretide.session import materialize, stored, materialize_iteration

SIDES = ("user_id", "content_id")
LINK = ("user", "item", "intake", "events")
WEIGHTS = "item bigint, band int, weights array<double>"

# Work is split into tiles: the edges of one user block and the weights of one category band.
LINKS_PER_BLOCK, LINKS_PER_ROW = 2**22, 2**14
MIN_BAND, MAX_BAND = 8, 32

# Tiles are hash-partitioned; over-partitioning by this factor reduces collisions.
TASKS_PER_TILE = 2


def propagate_categories(events: DataFrame, iterations: int = 5) -> DataFrame:
    """Run label propagation between users and unknown-category items in categorized events.

    Each iteration sets a user's category weights to the event-weighted mean of their items'
    weights, then sets each unknown item's weights to the mean of its users'. Items with a known
    category are fixed, so their direct contribution is summed once and only edges to unknown items
    are iterated over. Zero weights are omitted from the result.

    Every category soon reaches nearly every user, so user weights stay local to the task that
    computes them. Item weights are shuffled as arrays and mapped back to category names at the end.
    """
    is_unknown = col("category") == UNKNOWN
    counts = stored(
        events.filter(all_not_null(*SIDES))
        .groupBy(
            "user_id",
            "category",
            when(is_unknown, col("content_id")).alias("content_id"),
        )
        .agg(count("*").alias("events")),
        "interactions",
    )
    users = _build_indexed_totals(counts, "user_id", "user")
    items = _build_indexed_totals(counts.filter(is_unknown), "content_id", "item")
    shares = Lookup(users, ["user_id"]).attach(counts)
    shares = shares.withColumn("user_share", col("events") / col("user_events"))
    edges = Lookup(items, ["content_id"]).attach(shares.filter(is_unknown))
    # Fraction of an item's summed weights that contributes to the user's mean.
    edge_weight = col("user_share") / col("item_events")
    edges = stored(edges.withColumn("intake", edge_weight).select(*LINK), "links")

    category_index = number_rows(
        counts.filter(~is_unknown).select("category").distinct(), ["category"]
    )
    num_categories = category_index.count()
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    band_size = min(max(math.ceil(num_categories / num_cores), MIN_BAND), MAX_BAND)
    category_id = (col("row_number") - 1).cast("int")
    position_cols = (category_id / band_size).cast("int").alias("band"), (
        category_id % band_size
    ).alias("slot")
    category_index = stored(
        category_index.select("category", *position_cols), "categories"
    )

    known_shares = Lookup(category_index, ["category"]).attach(
        shares.filter(~is_unknown)
    )
    weight_sums = direct = materialize_iteration(
        _sum_direct_weights(edges, known_shares, band_size), "weights"
    )
    blocks, packed_edges = _pack_edges(edges)
    for _ in range(iterations - 1):
        indirect = _propagate_through_users(
            weight_sums,
            packed_edges,
            blocks,
            max(math.ceil(num_categories / band_size), 1),
        )
        slot_sums = [F.sum(col("weights")[slot]) for slot in range(band_size)]
        merged = direct.unionByName(indirect).groupBy("item", "band")
        weight_sums = materialize_iteration(
            merged.agg(array(*slot_sums).alias("weights")), "weights"
        )

    exploded = weight_sums.join(items, "item").select(
        "*", posexplode("weights").alias("slot", "sum")
    )
    item_categories = Lookup(category_index, ["band", "slot"]).attach(
        exploded.filter(col("sum") > 0)
    )
    weight = col("sum") / col("item_events")
    return item_categories.select("content_id", "category", weight.alias("weight"))


def _build_indexed_totals(counts: DataFrame, side: str, index_col: str) -> DataFrame:
    """Return a unique numeric id and the total event count for each user or item."""
    totals = counts.groupBy(side).agg(F.sum("events").alias(f"{index_col}_events"))
    return stored(
        totals.withColumn(index_col, monotonically_increasing_id()), f"{index_col}s"
    )


def _sum_direct_weights(
    edges: DataFrame, known_shares: DataFrame, band_size: int
) -> DataFrame:
    """Sum users' weights from known items over each unknown item's events, as ``WEIGHTS`` rows."""
    skewed_keys = materialize(find_skewed_keys(edges, ["user"]))
    known_shares = known_shares.select("user", "band", "slot", "user_share")
    joined = salted_join(edges, known_shares, ["user"], skewed_keys, how="inner")
    weight = col("user_share") * col("events")
    slot_sums = [
        F.sum(when(col("slot") == slot, weight).otherwise(0.0))
        for slot in range(band_size)
    ]
    return joined.groupBy("item", "band").agg(array(*slot_sums).alias("weights"))


def _pack_edges(edges: DataFrame) -> tuple[int, DataFrame]:
    """Return the block count and each block's edges as arrays, for cheap replication per band."""
    num_edges = max(edges.count(), 1)
    blocks = math.ceil(num_edges / LINKS_PER_BLOCK)
    num_rows = blocks * math.ceil(num_edges / blocks / LINKS_PER_ROW)
    row_id = pmod(xxhash64("user"), lit(num_rows)).alias("row")
    edge_lists = edges.groupBy(row_id).agg(
        sort_array(collect_list(struct(*LINK))).alias("links")
    )
    block = (col("row") % blocks).cast("int").alias("block")
    return blocks, stored(
        edge_lists.select(block, *[f"links.{name}" for name in LINK]), "links"
    )


def _propagate_through_users(
    weight_sums: DataFrame, packed_edges: DataFrame, blocks: int, bands: int
) -> DataFrame:
    """Compute each user block's summed contribution to the item weights, as ``WEIGHTS`` rows."""

    def group_by_tile(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiles = replicated.withColumn("tile", col("block") * bands + col("band"))
        return tiles.repartition(TASKS_PER_TILE * blocks * bands, "tile").groupBy(
            "tile"
        )

    cogrouped = group_by_tile(weight_sums, "block", blocks).cogroup(
        group_by_tile(packed_edges, "band", bands)
    )
    return cogrouped.applyInArrow(
        lambda held, edges: _propagate_block(held, edges), WEIGHTS
    )


def _propagate_block(held: pa.Table, edges: pa.Table) -> pa.Table:
    """Propagate one band's current item weights (``held``) to one block's users and back."""
    if not (len(held) and len(edges)):
        return held.select(["item", "band", "weights"]).slice(0, 0)
    user, item, edge_weight, events = (
        pc.list_flatten(edges[name]).to_numpy() for name in LINK
    )
    user = np.unique(user, return_inverse=True)[1]
    item_ids, item_indices = np.unique(
        np.append(held["item"].to_numpy(), item), return_inverse=True
    )
    input_weights = pc.list_flatten(held["weights"]).to_numpy().reshape(len(held), -1)
    band_size = input_weights.shape[1]
    item = item_indices[len(held) :]
    weights = np.zeros((band_size, len(item_ids)))
    weights[:, item_indices[: len(held)]] = input_weights.T
    for category_weights in weights:
        user_means = np.bincount(user, category_weights[item] * edge_weight)
        category_weights[:] = np.bincount(
            item, user_means[user] * events, len(item_ids)
        )
    nonzero_indices = np.flatnonzero(weights.any(axis=0))
    offsets = np.arange(len(nonzero_indices) + 1, dtype=np.int32) * band_size
    weight_lists = pa.ListArray.from_arrays(offsets, weights.T[nonzero_indices].ravel())
    band = pa.repeat(held["band"][0], len(nonzero_indices))
    return pa.table(
        [item_ids[nonzero_indices], band, weight_lists], ["item", "band", "weights"]
    )
