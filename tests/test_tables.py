"""Batch and streaming reads of input tables return the same data regardless of file layout."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from featuretide.sources.outputs import BatchTable
from featuretide.sources.tables import Table
from featuretide.streaming.job import Stage, StreamJob
from tests.comparison import to_sorted_tuples
from tests.rows import at, event, to_arrow

pytestmark = pytest.mark.overlapping

ROWS = [event(1, at("10:00")), event(2, None, None)]


@pytest.mark.parametrize(
    "file",
    [
        "events.parquet",
        "events.parquet/part.parquet",
        "events.parquet/day=2025-03-10/hour=10/part.parquet",
        "events.parquet/log_partition=0/part.parquet",
    ],
    ids=["one_file", "folder", "partitioned_by_time", "partitioned_by_own_column"],
)
def test_table_uses_declared_schema_for_any_file_layout(spark, tmp_path, file):
    arrow_table = to_arrow("user_events", ROWS)
    (tmp_path / file).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table.drop([n for n in arrow_table.column_names if n in file]),
        tmp_path / file,
    )
    table = Table(spark, "user_events", f"{tmp_path}/events.parquet")
    assert to_sorted_tuples(table.read()) == ROWS

    sink = BatchTable(spark, f"{tmp_path}/copy", table.schema)
    assert table.stream().columns == sink.columns
    StreamJob(
        spark, str(tmp_path), Stage("copy", table.stream(), sink.append)
    ).run_available()
    assert to_sorted_tuples(sink.read()) == ROWS
