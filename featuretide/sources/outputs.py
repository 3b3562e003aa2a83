"""Parquet output tables with atomic, exactly-once batch writes.

Each batch is written to a hidden staging directory and renamed into place, so readers never see a
partial batch. Like Spark's own streaming checkpoints, this requires a file system with atomic
renames and a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import DateType, LongType, StructField, StructType

from featuretide.functions.times import utc_date
from featuretide.operators.days import ALL_DATES, DateRange
from featuretide.operators.latest import latest_per_key
from featuretide.sources.folders import ANY_FILE_AGE, Folder

BATCH, BUCKET, DATE = "batch", "bucket", "date"

# Changing the bucket count breaks compatibility with existing tables.
KEY_BUCKETS = 4096


class BatchTable:
    """An append-only table with one ``batch=<id>`` directory per write.

    If ``dated_by`` is set, the table is partitioned by the UTC date of that timestamp column. Each
    write records its batch ID under ``_after/<previous batch ID>``, so after an initial listing,
    readers can discover new batches incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.dated_by = dated_by
        fields = StructType.fromDDL(schema)
        self.columns = fields.names
        partition_fields = [fields[name] for name in partition_by]
        partition_fields += [StructField(DATE, DateType())] if dated_by else []
        self.partition_by = [field.name for field in partition_fields]
        # A file stream that starts on an empty directory needs the partition columns last.
        data_fields = [field for field in fields if field.name not in partition_by]
        self._stored = StructType(
            [*data_fields, StructField(BATCH, LongType()), *partition_fields]
        )
        self._known: list[int] = []

    def batches(self, before: int | None = None) -> list[int]:
        """Return batch IDs in ascending order. Older batches may have since been deleted."""
        known = self._known or self.folder.numbered(BATCH)
        while known and (
            new := set(self._after(known[-1]).numbered(BATCH)).difference(known)
        ):
            committed = [
                batch
                for batch in new
                if Folder(self.spark, self.path_of(batch)).exists()
            ]
            if not committed:
                break
            known = sorted(known + committed)
        self._known = known
        return [batch for batch in known if before is None or batch < before]

    def last_batch(self) -> int | None:
        return max(self.batches(), default=None)

    def path_of(self, batch: int) -> str:
        return f"{self.folder.path}/{BATCH}={batch}"

    def append(self, df: DataFrame, batch: int | None = None) -> bool:
        """Write rows as the given batch (default: the next). Return False if it already exists."""
        last_batch = self.last_batch()
        if batch is None:
            batch = 0 if last_batch is None else last_batch + 1
        target = Folder(self.spark, self.path_of(batch))
        if target.exists():
            return False
        if last_batch is not None:
            (self._after(last_batch) / f"{BATCH}={batch}").create()
        df = df.select(*self.columns)
        if self.dated_by:
            df = df.withColumn(DATE, utc_date(self.dated_by))
        with target.written_atomically() as staging_path:
            df.write.partitionBy(*self.partition_by).parquet(staging_path)
        return True

    def read_numbered(
        self, batches: Sequence[int], dates: DateRange = ALL_DATES
    ) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        reader = self.spark.read.schema(self._stored)
        if batches:
            reader = reader.option("basePath", self.folder.path)
        df = reader.parquet(*map(self.path_of, batches))
        df = df if dates == ALL_DATES else df.filter(dates.hold_date(DATE))
        return df.select(*self.columns, BATCH)

    def read(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read all batches. Tables with ``dated_by`` can be filtered to a date range."""
        return self.read_numbered(self.folder.numbered(BATCH), dates).drop(BATCH)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read_numbered(self.batches(before)[-1:]).drop(BATCH)

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream the table from the beginning. Without a byte limit, batches are never split."""
        self.folder.create()
        reader = self.spark.readStream.schema(self._stored).options(**ANY_FILE_AGE)
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.folder.path).select(*self.columns)

    def _after(self, batch: int) -> Folder:
        return self.folder / f"_after/{batch}"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts. Keys must not be null.

    Upserts write only the changed rows, and reads return the latest row per key. After
    ``compact_after`` upserts, the table is compacted into a new base snapshot to keep reads fast.

    If ``buckets`` is set, the first key column is hashed into that many buckets and each file is
    sorted by bucket, so reading a few buckets skips the Parquet pages of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 32,
        buckets: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets
        self.columns = StructType.fromDDL(schema).names
        schema = f"{schema}, {BUCKET} int" if buckets else schema
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._bases = BatchTable(spark, f"{path}/bases", schema)

    def last_batch(self) -> int | None:
        return self._changes.last_batch()

    def upsert(self, df: DataFrame, batch: int | None = None) -> bool:
        """Upsert rows with unique keys. Return False if the batch was already applied."""
        if not self._changes.append(self._laid_out(df), batch):
            return False
        _, change_ids = self._parts()
        if len(change_ids) >= self.compact_after:
            self._bases.append(self._laid_out(self.read()), change_ids[-1])
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch.

        The base snapshot is only anti-joined with the keys changed since, which avoids a shuffle
        as long as those keys are few enough for Spark to broadcast.
        """
        return self._merged(before, lit(True)).select(*self.columns)

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Read the current rows in the given buckets, including the ``bucket`` column."""
        return self._merged(None, in_buckets(buckets)).select(*self.columns, BUCKET)

    def read_matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read rows that match ``df`` on the first key column, pruning the other buckets."""
        buckets = df.agg(collect_set(self._bucket)).first()[0]
        # A filter that matches most buckets would not skip any Parquet pages.
        predicate = (
            in_buckets(buckets) if 2 * len(buckets) <= self.buckets else lit(True)
        )
        keys_df = df.select(self.keys[0]).distinct()
        return (
            self._merged(before, predicate)
            .join(keys_df, keys_df.columns)
            .select(*self.columns)
        )

    def changes_of(self, batch: int) -> DataFrame:
        return self._changes.read_numbered([batch]).select(*self.columns)

    def buckets_changed_by(self, batch: int) -> list[int]:
        return self._changes.read_numbered([batch]).agg(collect_set(BUCKET)).first()[0]

    def obsolete_paths(self) -> list[str]:
        """List directories that no reader or retried batch needs, for a retention job to delete."""
        base_ids = self._bases.batches()
        if len(base_ids) < 2:
            return []
        tables = (self._bases, self._changes)
        existing = [
            (table, batch) for table in tables for batch in table.folder.numbered(BATCH)
        ]
        return [
            table.path_of(batch) for table, batch in existing if batch < base_ids[-2]
        ]

    def _merged(self, before: int | None, predicate: Column) -> DataFrame:
        base, changes = self._parts(before)
        if base:
            df = self._bases.read_numbered(base).filter(predicate)
        else:
            df = self._changes.read_numbered(changes[:1]).filter(predicate)
            changes = changes[1:]
        if changes:
            updates = self._changes.read_numbered(changes).filter(predicate)
            latest = (
                latest_per_key(updates, self.keys, BATCH)
                if len(changes) > 1
                else updates
            )
            df = df.join(updates, self.keys, "left_anti").unionByName(latest)
        return df

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        return df.withColumn(BUCKET, self._bucket).sortWithinPartitions(BUCKET)

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.buckets)).cast("int")

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        base_ids = self._bases.batches(before)[-1:]
        change_ids = self._changes.batches(before)
        return base_ids, [
            batch for batch in change_ids if not base_ids or batch > base_ids[0]
        ]


def in_buckets(buckets: Sequence[int]) -> Column:
    """Build a ``bucket`` filter, using SQL text to pass a long list to the JVM in one call."""
    return (
        expr(f"{BUCKET} IN ({', '.join(map(str, buckets))})") if buckets else lit(False)
    )


class PartitionedTable:
    """A date-partitioned Parquet table that is overwritten one date range at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def replace(self, df: DataFrame, dates: DateRange = ALL_DATES) -> None:
        """Overwrite the partitions in the date range, removing those that have no rows in ``df``.

        The table changes only after all rows are staged. Replaced partitions are backed up under
        ``_replaced``, which readers ignore, so that a bad run can be rolled back.
        """
        table = Folder(self.spark, self.path)
        run_id = uuid.uuid4().hex
        date_col = self.partition_by
        staging = table / f"_replaced/{run_id}/new"
        backup = table / f"_replaced/{run_id}"
        df.select(*self.schema.names).write.partitionBy(date_col).parquet(staging.path)
        staged = set(staging.labelled(date_col))
        existing = set(table.labelled(date_col))
        for date in sorted(staged | set(filter(dates.include, existing))):
            partition = f"{date_col}={date}"
            if date in existing:
                (table / partition).rename(backup / partition)
            if date in staged:
                (staging / partition).rename(table / partition)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
