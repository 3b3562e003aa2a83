"""Small helpers for building column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, struct

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in col_names])


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literal columns, which may include generator expressions."""
    return spark.range(1, numPartitions=1).select(*columns)


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*[to_column(value).alias(name) for name, value in fields.items()])


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


def explode_records(*structs: Column) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters reuse its result.

    Catalyst inlines a plain projection into every filter it pushes down, which would reparse
    the same text for each predicate. Generators are never inlined.
    """
    return explode(array(expr))
