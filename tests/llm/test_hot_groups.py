"""Data skew tests: work on a large duplicate group scales linearly and is spread across tasks."""

import random

from pyspark.sql.functions import col, spark_partition_id

from featuretide.llm import near_duplicates, sharding
from featuretide.llm.components import connected_components
from featuretide.llm.joins import skew_join
from featuretide.session import overridden
from tests.llm.corpus import to_multiset, documents, table, create_no_broadcast_session


def test_near_duplicate_detection_scales_linearly_with_group_size(spark, monkeypatch):
    original_tile_links = near_duplicates._tile_links
    row_counts = []

    def spy_tile_links(members, own, partner, num_rows, distance):
        assert members.count() == num_rows
        row_counts[-1] += num_rows
        return original_tile_links(members, own, partner, num_rows, distance)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    for size in (1000, 4000):
        # Near-duplicate fingerprints differ in the few bits where shingle votes are nearly tied.
        fingerprints = random.Random(0).sample(range(2**18), size)
        df = table(
            spark,
            [(fingerprint,) for fingerprint in fingerprints],
            "fingerprint bigint",
        )
        row_counts.append(0)
        components_df = connected_components(
            near_duplicates.build_fingerprint_edges(df, chunk_rows=32)
        )
        assert (
            components_df.filter(col("root") == min(fingerprints)).count() == size - 1
        )
    assert row_counts[1] <= 4.5 * row_counts[0]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, shuffle_join_conf):
        joined = (
            skew_join(skewed_df, lookup_df, "key")
            .select("*", spark_partition_id())
            .collect()
        )
    assert len(joined) == 9000 and all(key == -value for key, value, _ in joined)
    assert len({partition_id for key, _, partition_id in joined if key == 0}) >= 4


def test_only_duplicate_records_are_shuffled_for_numbering(spark, monkeypatch):
    original_numbered_copies = sharding._numbered_copies
    row_counts = []

    def spy_numbered_copies(counts_df):
        row_counts.append(counts_df.count())
        return original_numbered_copies(counts_df)

    rows = (
        [(n, f"text {n}") for n in range(600)]
        + [(0, "text 0")] * 300
        + [(None, None)] * 2
    )
    expected_df = sharding.shuffle_into_shards(
        documents(create_no_broadcast_session(spark), rows), 4
    )
    monkeypatch.setattr(sharding, "_numbered_copies", spy_numbered_copies)
    sharded_df = sharding.shuffle_into_shards(documents(spark, rows), 4)
    assert set(row_counts) == {2}
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(rows)
    assert to_multiset(sharded_df) == to_multiset(expected_df)
