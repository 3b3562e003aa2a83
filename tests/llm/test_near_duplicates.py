"""Test SimHash fingerprints, edges and connected components against reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from featuretide.llm import queries
from featuretide.llm.components import connected_components
from featuretide.llm.near_duplicates import (
    build_block_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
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


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 4]).encode(), 42).intdigest()
        for n in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return groups


def find_pairs_within_hamming_distance(values, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    groups = components(values, find_pairs_within_hamming_distance(values))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def perturb_text(seed, text):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("distance, is_large", [(4, False), (4, True), (1, False)])
def test_skewed_buckets_preserve_connected_components(spark, distance, is_large):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = {
        flip_random_bits(rng, c, rng.randint(1, 6)) for c in centres for _ in range(250)
    }
    values = [
        to_signed_int64(value)
        for value in values | {rng.getrandbits(64) for _ in range(200)}
    ]
    session = create_no_broadcast_session(spark) if is_large else spark
    fingerprints_df = table(
        session, [(value,) for value in values], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, chunk_rows=16).collect()
    assert components(values, edges) == components(
        values, find_pairs_within_hamming_distance(values, distance)
    )


@pytest.mark.parametrize("total", [10, 10**8, 10**11])
def test_near_duplicates_share_a_blocking_key_at_every_scale(total):
    rng = random.Random(0)
    masks = build_block_masks(total, 4)
    bit_diffs = [flip_random_bits(rng, 0, 4) for _ in range(2000)]
    assert all(any(not diff & mask for mask in masks) for diff in bit_diffs)
    assert total / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 200


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = (
        [(n, n + 1) for n in range(40)] + list(zip(path, path[1:])) + [(7, 7), (1, 0)]
    )
    edges += [(999, leaf) for leaf in range(500, 900)]
    groups = components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert to_multiset(
        connected_components(table(spark, edges, "a bigint, b bigint"))
    ) == to_multiset(expected)


def test_groups_match_brute_force(spark):
    rows = [
        (n, perturb_text(n, generate_text(n % 5, 400))) for n in range(60)
    ] + make_edge_case_rows(generate_text(0, 400))
    rows += [
        (70, "One two"),
        (71, "ONE\x0btwo "),
        (72, "É a b c"),
        (73, generate_text(9, 30_000)),
    ]
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(documents(spark, rows))
    )
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert to_multiset(groups_df) == to_multiset(expected)
    assert (
        len({row[2] for row in expected[:60]})
        < 30
        < len({row[1] for row in expected[:60]})
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (None, c),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, [*rows, (9, ""), (7, "short")]))
    )
    expected = [(2, a.upper()), (7, b), (None, c), (8, None), (7, "short")]
    assert to_multiset(deduplicated_df) == to_multiset(
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_groups_query_matches_brute_force(spark, small_data):
    rows = read_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert to_multiset(queries.simhash_groups(spark, small_data)) == to_multiset(
        expected
    )
