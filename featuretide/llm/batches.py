"""Helpers for applying Python functions to a task's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from featuretide.functions.columns import ColumnOrName

OUTPUT_BATCH_ROWS = 2048

# Each task holds several off-heap copies of its input batch, and Spark's default limit is
# tuned for small rows.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over rows as tuples, converting lazily to limit memory use on long texts."""
    return zip(*[(value.as_py() for value in column) for column in columns])


def build_double_schema(tuple_type: type[tuple]) -> str:
    """Build a struct DDL string with a double field for each field of a named tuple."""
    return f"struct<{', '.join(f'{name}: double' for name in tuple_type._fields)}>"


def map_rows(
    func: Callable[..., object], return_type: str, *input_cols: ColumnOrName
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF and return a column of ``return_type``."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in iter_rows(columns)], arrow_type)

    return apply(*input_cols)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition, streaming both input and output rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(row for batch in batches for row in iter_rows(batch.columns))
        while chunk := list(islice(output_rows, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(apply, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
