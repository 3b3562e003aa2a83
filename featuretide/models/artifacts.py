"""Write training artifacts. Output from earlier runs is never overwritten."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from featuretide.functions.columns import create_literal_df

logger = logging.getLogger(__name__)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the saved files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_quality(spark: SparkSession, output: str, **metrics: float | None) -> None:
    """Log model metrics and write them to ``output/quality`` as a single row."""
    logger.info("quality of the model in %s: %s", output, metrics)
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    create_literal_df(spark, *columns).write.parquet(f"{output}/quality")
