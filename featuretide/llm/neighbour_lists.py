"""Per-block k-NN graph operations: lookup requests, distance computation and neighbour lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuretide.llm.parcels import Batches, BlockPartitioner, Payloads, hash_ids, pack

NEIGHBOUR_LIST_SCHEMA = (
    "owner bigint, nodes array<bigint>, distances array<double>, is_new array<boolean>"
)

# Approximate number of vector components per batch of distance computations.
COMPONENTS_PER_STEP = 2**16


class Edges(NamedTuple):
    """An edge list: ``NEIGHBOUR_LIST_SCHEMA`` rows flattened to one entry per (owner, node)."""

    owners: np.ndarray
    nodes: np.ndarray
    distances: np.ndarray
    is_new: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Edges:
        sizes = pc.list_value_length(table["nodes"]).to_numpy()
        values = [pc.list_flatten(table[name]).to_numpy() for name in cls._fields[1:]]
        return cls(np.repeat(table["owner"].to_numpy(), sizes), *values)

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*(column[indices] for column in self))

    def followed_by(self, *others: Edges) -> Edges:
        return Edges(*map(np.concatenate, zip(self, *others)))

    def nearest(self, k: int) -> Edges:
        """Return each owner's ``k`` nearest nodes in order, keeping the first of any duplicates."""
        owner_ranks = _rank_ids(self.owners)
        edge_keys = owner_ranks << 32 | _rank_ids(self.nodes)
        order = np.argsort(edge_keys)
        rows = np.minimum.reduceat(order, _find_group_starts(edge_keys[order]))
        distance_ranks = np.unique(self.distances[rows], return_inverse=True)[1]
        rows = rows[np.argsort(owner_ranks[rows] << 32 | distance_ranks, kind="stable")]
        return self.take(rows[_get_group_positions(owner_ranks[rows]) < k])

    def lists(self, owners: np.ndarray) -> pa.Table:
        """Return one neighbour list per owner. Owners and edges must be sorted by owner id."""
        offsets = np.append(
            np.searchsorted(self.owners, owners), len(self.owners)
        ).astype(np.int32)
        columns = [pa.ListArray.from_arrays(offsets, values) for values in self[1:]]
        return pa.table([owners, *columns], ["owner", *self._fields[1:]])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    return components.reshape(len(vectors), len(components) // max(len(vectors), 1))


def euclidean_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff = left.astype(np.float64)
    diff -= right
    return np.sqrt(np.square(diff, out=diff).sum(axis=-1))


def random_circles(nodes: pa.Table, homes: BlockPartitioner, count: int) -> Batches:
    """Assign each node to one of ``count`` random neighbourhoods, once for each of two seeds."""
    ids = nodes["node"].to_numpy()
    offsets = np.arange(len(nodes) + 1, dtype=np.int32)
    nodes = nodes.append_column("radius", pa.array(np.full(len(ids), np.inf)))
    for seed in range(2):
        neighbourhood_ids = (hash_ids(ids, seed) % np.uint64(count)).astype(
            np.int64
        ) * 2 + seed
        members = nodes.append_column(
            "owners", pa.ListArray.from_arrays(offsets, neighbourhood_ids)
        )
        yield from pack(members, homes.of(neighbourhood_ids))


def reverse_edges(
    forward: pa.Table, homes: BlockPartitioner, degree: int, draw: int
) -> Batches:
    """Send each node its reverse edges, pre-sampling to skip those its final sample would drop."""
    owners, rows = _flatten_lists(forward["nodes"])
    sampled = _sample_edges(owners, forward["owner"].to_numpy()[rows], degree, draw)
    return homes.pack(pa.table(list(sampled), ["owner", "node"]), "owner")


def request_circles(
    forward: pa.Table,
    backward: Payloads,
    homes: BlockPartitioner,
    degree: int,
    draw: int,
) -> Batches:
    """Request each distinct ``node`` in a block's neighbourhoods, listing its ``owners``."""
    owners, nodes = _build_neighbourhoods(forward, backward, degree, draw)
    order = np.argsort(nodes)
    owners, nodes = owners[order], nodes[order]
    starts = _find_group_starts(nodes)
    columns = [nodes[starts], _to_list_array(owners, starts), homes.of(owners[starts])]
    return homes.pack(pa.table(columns, ["node", "owners", "sender"]), "node")


def circle_links(
    forward: pa.Table, backward: Payloads, degree: int, draw: int
) -> Batches:
    """Yield each ``owner`` with its neighbourhood members in the ``near`` column."""
    owners, nodes = _build_neighbourhoods(forward, backward, degree, draw)
    order = np.argsort(owners)
    ids = np.sort(forward["owner"].to_numpy())
    neighbours = _to_list_array(nodes[order], np.searchsorted(owners[order], ids))
    yield pa.record_batch([ids, neighbours], ["owner", "near"])


def answer_requests(held: pa.Table, requests: Payloads) -> Batches:
    """Join each request with ``held`` on ``node`` and route the result back to its ``sender``."""
    held = held.sort_by("node")
    ids = held["node"].to_numpy()
    values = held.drop_columns("node")
    for batch in requests:
        responses = values.take(np.searchsorted(ids, batch["node"].to_numpy()))
        for name in batch.drop_columns("sender").column_names:
            responses = responses.append_column(name, batch[name])
        yield from pack(responses, batch["sender"].to_numpy())


def find_neighbour_candidates(
    members: pa.Table, num_candidates: int, degree: int
) -> pa.Table:
    """Find each member's nearest candidates within its radius in each of its neighbourhoods.

    ``members`` has the columns ``node``, ``vector``, ``radius`` and ``owners`` (neighbourhood ids).
    """
    ids = members["node"].to_numpy()
    radii = members["radius"].to_numpy()
    vectors = to_matrix(members["vector"])
    owners, member_rows = _flatten_lists(members["owners"])
    owners = _rank_ids(owners)
    member_rows = member_rows[np.argsort(owners << 32 | _rank_ids(ids)[member_rows])]
    sizes = np.bincount(owners)
    starts = np.cumsum(sizes) - sizes
    edge_batches = [Edges(ids[:0], ids[:0], radii[:0], radii[:0] > 0)]
    for size in np.unique(sizes[sizes > 1]):
        groups = member_rows[starts[sizes == size, None] + np.arange(size)]
        num_batches = min(
            len(groups),
            1 + groups.size * max(vectors.shape[1], size) // COMPONENTS_PER_STEP,
        )
        for batch in np.array_split(groups, num_batches):
            sq_distances = _pairwise_squared_distances(
                vectors[batch].astype(np.float64)
            )
            nearest_idx, min_sq_distances = _pop_smallest(
                sq_distances, min(num_candidates, size - 1)
            )
            distances = np.sqrt(min_sq_distances.clip(0))
            group_idx, member_idx, _ = in_radius = np.nonzero(
                distances < radii[batch][:, :, None]
            )
            pairs = (
                ids[batch[group_idx, member_idx]],
                ids[batch[group_idx, nearest_idx[in_radius]]],
            )
            edge_batches.append(
                Edges(*pairs, distances[in_radius], np.ones(len(member_idx), bool))
            )
    candidates = Edges(*map(np.concatenate, zip(*edge_batches))).nearest(degree)
    return candidates.lists(np.unique(candidates.owners))


def accept_offers(known: pa.Table, offered: Payloads, degree: int) -> Batches:
    """Merge candidates into each neighbour list, keeping ``vector`` and marking additions new."""
    known = known.sort_by("owner")
    existing = Edges.of(known)
    existing = existing._replace(is_new=np.zeros_like(existing.is_new))
    merged = (
        existing.followed_by(*map(Edges.of, offered))
        .nearest(degree)
        .lists(known["owner"].to_numpy())
    )
    yield from merged.append_column("vector", known["vector"]).to_batches()


def request_links(
    frontier: pa.Table, homes: BlockPartitioner, walkers: BlockPartitioner
) -> Batches:
    """Request the adjacency list of each node in a query's ``next`` column."""
    nodes, rows = _flatten_lists(frontier["next"])
    owners = frontier["owner"].to_numpy()[rows]
    requests = pa.table(
        [nodes, owners, walkers.of(owners)], ["node", "owner", "sender"]
    )
    return homes.pack(requests, "node")


def plan_visits(
    probes: pa.Table, reached: Payloads, homes: BlockPartitioner
) -> Batches:
    """Route each query to the blocks that store its ``links``, with the ``nodes`` to score."""
    if not (batches := list(reached)):
        return
    probes = probes.sort_by("owner")
    adjacency = pa.concat_tables(batches)
    nodes, rows = _flatten_lists(adjacency["links"])
    query_idx = np.searchsorted(
        probes["owner"].to_numpy(), adjacency["owner"].to_numpy()
    )[rows]
    encoded = pa.array(nodes).dictionary_encode()
    ids = encoded.dictionary.to_numpy()
    block_order = np.argsort(homes.of(ids))
    pair_keys = np.sort(
        query_idx << 32 | np.argsort(block_order)[encoded.indices.to_numpy()]
    )
    query_idx, node_idx = np.divmod(pair_keys[_find_group_starts(pair_keys)], 2**32)
    nodes = ids[block_order][node_idx]
    blocks = homes.of(ids[block_order])[node_idx]
    starts = _find_group_starts(query_idx << 32 | blocks)
    visits = probes.take(query_idx[starts]).append_column(
        "nodes", _to_list_array(nodes, starts)
    )
    yield from pack(visits, blocks[starts])


def measure_visits(
    held: pa.Table, visits: Payloads, walkers: BlockPartitioner
) -> Batches:
    """Compute each query's distance to its ``nodes`` and send back those within its ``radius``."""
    held = held.sort_by("node")
    ids = held["node"].to_numpy()
    vectors = to_matrix(held["vector"])
    chunk_size = max(COMPONENTS_PER_STEP // vectors.shape[1], 1)
    for batch in visits:
        (nodes, query_idx), query_vectors = _flatten_lists(batch["nodes"]), to_matrix(
            batch["vector"]
        )
        rows = np.searchsorted(ids, nodes)
        distances = np.empty(len(nodes))
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances[chunk] = euclidean_distance(
                vectors[rows[chunk]], query_vectors[query_idx[chunk]]
            )
        query_ids = batch["owner"].to_numpy()
        radii = batch["radius"].to_numpy()
        candidates = Edges(
            query_ids[query_idx], nodes, distances, np.ones(len(rows), bool)
        )
        yield from walkers.pack(
            candidates.take(distances <= radii[query_idx]).lists(query_ids), "owner"
        )


def advance_beams(beams: pa.Table, met: Payloads, beam: int, stride: int) -> Batches:
    """Merge scored candidates into each query's beam and select the nodes to expand ``next``.

    A node stays new until it is selected. Evicted nodes cannot re-enter, as beams only improve.
    """
    beams = beams.sort_by("owner")
    query_ids = beams["owner"].to_numpy()
    merged = Edges.of(beams).followed_by(*map(Edges.of, met)).nearest(beam)

    unexpanded = np.flatnonzero(merged.is_new)
    selected = unexpanded[_get_group_positions(merged.owners[unexpanded]) < stride]
    merged.is_new[selected] = False
    next_nodes = merged.take(selected).lists(query_ids)["nodes"]
    updated_beams = merged.lists(query_ids).append_column("next", next_nodes)
    yield from updated_beams.append_column("vector", beams["vector"]).to_batches()


def _build_neighbourhoods(
    forward: pa.Table, backward: Payloads, degree: int, draw: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (owner, node) pairs: all neighbours plus up to ``degree`` reverse ones."""
    nodes, rows = _flatten_lists(forward["nodes"])
    owners = forward["owner"].to_numpy()[rows]
    if batches := list(backward):
        reverse = [column.to_numpy() for column in pa.concat_tables(batches).columns]
        owners, nodes = map(
            np.concatenate, zip((owners, nodes), _sample_edges(*reverse, degree, draw))
        )
    edge_keys = _rank_ids(owners) << 32 | _rank_ids(nodes)
    order = np.argsort(edge_keys)
    rows = order[_find_group_starts(edge_keys[order])]
    return owners[rows], nodes[rows]


def _sample_edges(
    owners: np.ndarray, nodes: np.ndarray, max_edges: int, draw: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``max_edges`` per owner by hash, so sampling in stages gives the same result."""
    order = np.argsort(hash_ids(owners, nodes, draw))
    order = order[
        np.sort(_rank_ids(owners)[order] << 32 | np.arange(len(order))) % 2**32
    ]
    rows = order[_get_group_positions(owners[order]) < max_edges]
    return owners[rows], nodes[rows]


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and the parent row index of each."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _pop_smallest(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and values of the smallest entries along the last axis, overwriting them."""
    flat = values.reshape(-1, values.shape[-1])
    rows = np.arange(len(flat))
    shape = (*values.shape[:-1], count)
    indices = np.empty((len(flat), count), np.intp)
    smallest = np.empty((len(flat), count))
    for rank in range(count):
        min_idx = indices[:, rank] = flat.argmin(axis=1)
        smallest[:, rank] = flat[rows, min_idx]
        flat[rows, min_idx] = np.inf
    return indices.reshape(shape), smallest.reshape(shape)


def _pairwise_squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute a squared distance matrix per neighbourhood, with infinity on the diagonal."""
    vectors -= vectors[:, :1]
    sq_distances = vectors @ (-2 * vectors.transpose(0, 2, 1))
    diagonal = np.arange(vectors.shape[1])
    sq_norms = sq_distances[:, diagonal, diagonal] / -2
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    sq_distances[:, diagonal, diagonal] = np.inf
    return sq_distances


def _rank_ids(ids: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each id."""
    encoded = pa.array(ids).dictionary_encode()
    return np.argsort(np.argsort(encoded.dictionary.to_numpy()))[
        encoded.indices.to_numpy()
    ]


def _find_group_starts(groups: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(groups) > 0, groups[1:] != groups[:-1]))


def _get_group_positions(groups: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal values."""
    starts = _find_group_starts(groups)
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )
