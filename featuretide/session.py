"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A task that sorts or groups this many narrow rows needs a few hundred megabytes of memory.
TASK_ROWS = "spark.featuretide.rowsPerTask"
DEFAULT_TASK_ROWS = 2**20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs more plans than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "featuretide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the tuning."""
    settings = {**SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def core_capped_partitions(spark: SparkSession) -> int:
    """Return the partition count for work with fixed per-partition overhead, such as state stores.

    In local mode it is capped at the core count, since extra partitions only add overhead.
    """
    partitions = shuffle_partitions(spark)
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def required_task_count(spark: SparkSession, rows: float) -> int:
    """Return the task count that satisfies ``max_rows_per_task``, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / max_rows_per_task(spark) / cores), 1)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scaled_shuffle_settings(spark: SparkSession, rows: float) -> dict[str, str]:
    """Return settings that add shuffle partitions if each would exceed ``max_rows_per_task``."""
    exceeds_limit = rows > max_rows_per_task(spark) * shuffle_partitions(spark)
    return (
        {"spark.sql.shuffle.partitions": str(required_task_count(spark, rows))}
        if exceeds_limit
        else {}
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; that gets a temporary folder for the life of the
    process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featuretide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet under the checkpoint directory and read it back.

    Iterative jobs need this instead of ``materialize``, which propagates size estimates that
    multiply with every join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_iteration(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize one iteration of a numerical algorithm using ``stored``.

    Shuffle files are cleaned up so that they do not accumulate. Parquet dictionary encoding is
    disabled because the values rarely repeat.
    """
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return stored(rows, prefix, **{"parquet.enable.dictionary": "false"})
