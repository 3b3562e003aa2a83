"""Helpers for building input rows and converting them to DataFrames and Parquet tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import category_lookup
from featuretide.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_of_day: str, day: int = 10) -> datetime:
    """Return a naive datetime representing a UTC time in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02}T{time_of_day}")


def event(
    seq: int,
    time: datetime | str | None,
    user: str | None = "u1",
    content: str | None = "c1",
    kind: str | None = "view",
    dwell: int | None = 1000,
) -> tuple:
    """Build a ``user_events`` row, received at ``time`` if it is a datetime and at 12:00 otherwise."""
    if isinstance(time, datetime):
        return seq, 0, time, user, content, kind, dwell, f"{time.isoformat()}Z"
    return seq, 0, at("12:00"), user, content, kind, dwell, time


def event_message(row: tuple) -> tuple:
    """Convert a ``user_events`` row to an ``event_messages`` row."""
    payload_fields = (
        "user_id",
        "content_id",
        "event_type",
        "dwell_time_ms",
        "timestamp",
    )
    return *row[:3], row[3], json.dumps(dict(zip(payload_fields, row[3:])))


def to_arrow(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a flat DDL string or a standard table name."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows))


def categories(spark: SparkSession, **category_by_content: str) -> Lookup:
    return category_lookup(
        frame(spark, "default_categories", list(category_by_content.items()))
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each of the named standard tables in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename atomically so a running stream never reads a partial file.
        pq.write_table(to_arrow(name, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)
