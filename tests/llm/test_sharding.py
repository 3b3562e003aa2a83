"""Test that the external shuffle preserves every record and is uniform and reproducible."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, to_json

from featuretide.llm import queries
from featuretide.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_rows,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(600)]


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_written_shards_match_input(spark, tmp_path):
    rows = [*ROWS, *make_edge_case_rows("twice"), (1, "long " * 400_000)]
    input_df = with_colliding_columns(documents(spark, rows)).withColumn(
        "tags", expr("map('a', doc_id)")
    )
    written_df = write_shards(
        input_df, str(tmp_path / "shards"), 7, bucket_bytes=200_000
    )
    serialized_dfs = [
        df.withColumn("tags", to_json("tags")) for df in (written_df, input_df)
    ]
    assert to_multiset(serialized_dfs[0].drop("shard", "slot")) == to_multiset(
        serialized_dfs[1]
    )
    assert_balanced_and_contiguous(written_df.collect(), 7)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_shuffled_ids(session, rows, num_partitions, seed):
        sharded_df = shuffle_into_shards(
            documents(session, rows, num_partitions), 4, seed, bucket_bytes=4000
        )
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline = collect_shuffled_ids(spark, ROWS, 1, seed=1)
    assert baseline == collect_shuffled_ids(
        create_no_broadcast_session(spark), ROWS[::-1], 5, seed=1
    )
    assert baseline != collect_shuffled_ids(spark, ROWS, 1, seed=-2)
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 0.15


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    rows = [(0, "same")] * 5000 + [(doc_id, "other") for doc_id in range(1, 10_001)]
    sharded_rows = shuffle_into_shards(
        documents(spark, rows), 10, bucket_bytes=20_000
    ).collect()
    assert_balanced_and_contiguous(sharded_rows, 10)
    duplicates_per_shard = Counter(row.shard for row in sharded_rows if row.doc_id == 0)
    assert len(duplicates_per_shard) == 10 and all(
        400 < count < 600 for count in duplicates_per_shard.values()
    )


def test_handles_more_shards_than_rows_and_existing_shard_columns(spark):
    input_df = documents(spark, ROWS[:3]).withColumns(
        {"shard": lit("old"), "slot": lit(9)}
    )
    sharded_df = shuffle_into_shards(input_df, 16)
    assert sharded_df.columns == ["doc_id", "text", "shard", "slot"]
    assert_balanced_and_contiguous(sharded_df.collect(), 16)


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 4).count() == 0


def test_shuffled_shards_query_returns_every_document(spark, small_data):
    sharded_rows = queries.shuffled_shards(spark, small_data).collect()
    texts = {
        i: text.encode()
        for i, text in read_rows(small_data, "documents", "doc_id", "text")
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert to_multiset([row[:4] for row in sharded_rows]) == to_multiset(expected)
    assert_balanced_and_contiguous(sharded_rows, 16)
