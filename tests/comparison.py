"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from featuretide.sources.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str, **views: DataFrame) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and DataFrames registered by keyword name."""
    with connect(data_dir) as connection:
        for name, df in views.items():
            connection.register(name, to_normalized_arrow(df))
        return connection.sql(sql).to_arrow_table()


def to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, 0 if value is None else value) for value in row
        )

    return sorted(
        zip(*(column.to_pylist() for column in to_normalized_arrow(data).columns)),
        key=sort_key,
    )


def records(data: DataFrame | pa.Table) -> list[dict]:
    return to_normalized_arrow(data).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage it executes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stages.append(scala_sc.statusStore().lastStageAttempt(stage_id))
    return stages


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert equal schemas and rows, tolerating floating-point error from summation order."""
    actual, expected = to_normalized_arrow(actual), to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                if not _values_match(*pair):
                    actual_row, expected_row = (
                        table.slice(index, 1).to_pylist()
                        for table in (actual, expected)
                    )
                    raise AssertionError(
                        f"{name} differs:\n{actual_row}\nis not\n{expected_row}"
                    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
