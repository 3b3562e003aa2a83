"""Writes to output tables are atomic and idempotent across failures and retries."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from featuretide.operators.features import FEATURE_ROW_SCHEMA
from featuretide.session import materialize, new_scratch_path
from featuretide.sources.outputs import BatchTable, KeyedTable
from tests.comparison import to_sorted_tuples
from tests.rows import at, frame

pytestmark = pytest.mark.overlapping

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_ignores_duplicate_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    assert table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), batch=4)
    assert not table.append(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]), batch=4)
    assert table.append(frame(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert (table.batches(), to_sorted_tuples(table.read())) == (
        [4, 5],
        [("a", 1), ("c", 3)],
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("0", -1)]))
    value = when(col("id") < 3, col("id")).otherwise(raise_error(lit("lost executor")))
    failing_df = spark.range(4, numPartitions=4).select(
        col("id").cast("string"), value.cast("int")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(failing_df.toDF("key", "value"))
    assert to_sorted_tuples(table.read()) == [("0", -1)]


def test_upserts_replace_whole_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    upserts = [
        [("a", 1), ("b", 1)],
        [("a", None)],
        [("c", 3)],
        [],
        [("b", 5)],
        [("c", 6)],
    ]
    expected: dict[str, int | None] = {}
    for batch_id, rows in enumerate(upserts):
        previous_snapshot = sorted(expected.items())
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, rows), batch_id)
        expected.update(rows)
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
        assert to_sorted_tuples(table.read(before=batch_id)) == previous_snapshot

    active_files = (
        table.read().inputFiles() + table.read(before=len(upserts) - 1).inputFiles()
    )
    assert table.obsolete_paths()
    assert not [
        path
        for path in table.obsolete_paths()
        for file in active_files
        if f"{path}/" in file
    ]


def make_minute_click_rates(spark, **values_by_start: float):
    """Build per-minute click rates for one user; ``m5=0.5`` sets the window starting at 10:05."""
    rows = []
    for name, value in values_by_start.items():
        start = at("10:00") + timedelta(minutes=int(name[1:]))
        rows.append(
            (
                "u:click_rate",
                start,
                start + timedelta(minutes=1),
                "click_rate",
                value,
                "",
            )
        )
    return frame(spark, FEATURE_ROW_SCHEMA, rows)


def test_reader_discovers_batches_from_another_writer(spark, tmp_path):
    reader, writer = (
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )
    written_ids = []
    for batch_ids in ([-7], [3, 900], [5]):
        for batch_id in batch_ids:
            writer.append(frame(spark, KEY_VALUE_SCHEMA, []), batch_id)
        written_ids += batch_ids
        assert reader.batches() == sorted(written_ids)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(new_scratch_path(spark, "job")).parent == checkpoint_dir


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "job")
