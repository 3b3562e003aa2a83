"""Read corpus tables from a data directory and split labels into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# One in this many documents is held out from training to evaluate the classifiers.
HOLDOUT_MODULUS = 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from the ``labels`` table as ``label``, excluding holdout documents."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
