"""Batch and streaming readers for the standard input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featuretide.sources.folders import ANY_FILE_AGE, Folder
from featuretide.sources.schemas import TABLE_SCHEMAS

SPLIT_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory, optionally partitioned, with a schema looked up by name."""

    spark: SparkSession
    name: str
    path: str

    @classmethod
    def inside(cls, spark: SparkSession, data_dir: str, name: str) -> Table:
        """Return the table stored at ``<data_dir>/<name>.parquet``."""
        return cls(spark, name, f"{str(data_dir).rstrip('/')}/{name}.parquet")

    @property
    def schema(self) -> str:
        return TABLE_SCHEMAS[self.name]

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream the table's files as they arrive."""
        reader = self.spark.readStream.schema(self.schema).options(**ANY_FILE_AGE)
        path = self.path
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if Folder(self.spark, path).is_file():
            # The file source accepts a single file only if its path is a glob pattern.
            parent, sep, filename = path.rpartition("/")
            path = f"{parent}{sep}{{{filename}}}"
        return self.spread(reader.parquet(path).select(*self.columns))

    def size_in_bytes(self) -> int:
        return Folder(self.spark, self.path).size_in_bytes()

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition raw messages with too few input splits, so decoding uses all cores."""
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            "payload" in df.columns and self.size_in_bytes() < cores * SPLIT_BYTES
        )
        return df.repartition(cores, df.columns[0]) if needs_repartition else df
