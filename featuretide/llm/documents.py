"""Document keys and helpers for joining results to DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from featuretide.functions.columns import record
from featuretide.operators.lookup import Lookup


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return record(doc_id="doc_id", digest=xxhash64(text_or_empty()))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_result_column(
    df: DataFrame, output_col: str, join_key: Column, results: DataFrame
) -> DataFrame:
    """Set ``output_col`` from a materialized table of ``key`` and ``result``; null if unmatched.

    ``df`` is not shuffled if ``results`` is small enough to broadcast.
    """
    temp_col = get_unused_column_name(df, "_result")
    packed = df.select(struct("*").alias("row"), join_key.alias("key"))
    joined = (
        Lookup(results, ["key"])
        .attach(packed)
        .select("row.*", col("result").alias(temp_col))
    )
    return joined.withColumn(output_col, col(temp_col)).drop(temp_col)
