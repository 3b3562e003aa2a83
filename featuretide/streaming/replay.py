"""Ordered replay of historical data into a streaming job."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from featuretide.functions.times import floor_time
from featuretide.operators.skew import RangeBlocks
from featuretide.session import new_scratch_path, shuffle_partitions
from featuretide.sources.logs import FolderLog
from featuretide.sources.outputs import BatchTable
from featuretide.sources.tables import Table
from featuretide.streaming.job import StreamJob

BYTES_PER_PARTITION = 64 * 2**20


def batch_bytes(spark: SparkSession) -> int:
    """Return the target input size of a micro-batch, in stored bytes."""
    return BYTES_PER_PARTITION * shuffle_partitions(spark)


class Replay:
    """Streams tables with unordered files in order of a numeric or timestamp ``position`` column.

    The history is split into slices by position range. Each slice is read on demand with a
    pushed-down filter, which bounds both the micro-batch size and the job's state.

    Slice boundaries are quantiles of the last table, and their number depends on the input size.
    If a job's result depends on the boundaries, pass ``step`` instead to get one slice per
    ``step`` seconds of ``received_at``.

    Slices are staged in ``folder``, so a later replay can resume from the undelivered positions.
    Without a folder they are staged in a new scratch directory, and history that fits in one
    micro-batch is streamed directly from the source. ``head`` is a predicate that limits the
    replay to matching rows, which must precede all other rows.
    """

    def __init__(
        self,
        tables: Sequence[Table | FolderLog],
        position: str,
        min_slices: int = 1,
        folder: str | None = None,
        head: Column | None = None,
        step: int | None = None,
    ) -> None:
        self._spark = spark = tables[0].spark
        self._tables = tables
        self._position = col(position)
        self._is_time = f"{position} timestamp" in tables[0].schema
        self._min_slices = min_slices
        self._head = head
        self._step = step
        uses_defaults = folder is None and head is None and step is None
        self._in_place = uses_defaults and self._slice_count(1.0) == 1
        folder = folder or new_scratch_path(spark, "replay")
        self._delivered = [
            BatchTable(spark, f"{folder}/{t.name}", t.schema) for t in tables
        ]

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per table for the job to read."""
        return [
            source.stream()
            for source in (self._tables if self._in_place else self._delivered)
        ]

    def feed(
        self,
        job: StreamJob,
        after_slice: Callable[[], object] = lambda: None,
        follow_seconds: float | None = None,
        caught_up: Callable[[], object] = lambda: None,
    ) -> None:
        """Run a job that reads ``streams`` until it has processed the full history.

        If ``follow_seconds`` is set, poll for new rows at that interval until a stage is stopped.
        ``caught_up`` is called whenever there are no pending slices.
        """
        if self._in_place:
            job.run_available()
            after_slice()
            caught_up()
            return
        with job.running():
            while True:
                job.catch_up()
                for _ in self._deliveries():
                    job.catch_up()
                    after_slice()
                caught_up()
                if not (
                    follow_seconds
                    and all(query.isActive for query in job.queries.values())
                ):
                    return
                time.sleep(follow_seconds)

    def _deliveries(self) -> Iterator[None]:
        """Stage the currently undelivered rows, yielding after each slice."""
        pending = [
            self._undelivered(*pair) for pair in zip(self._tables, self._delivered)
        ]
        if not any(fraction for _, fraction in pending):
            return
        boundaries = sorted(set(self._cuts(*pending[-1])))
        for start, end in zip([None, *boundaries], [*boundaries, None]):
            for table, delivered, (df, _) in zip(
                self._tables, self._delivered, pending
            ):
                df = (
                    df
                    if start is None
                    else df.filter(self._position >= self._at(start))
                )
                df = df if end is None else df.filter(self._position < self._at(end))
                delivered.append(table.spread(df) if isinstance(table, Table) else df)
            yield

    def _cuts(self, rows: DataFrame, fraction: float) -> Sequence[int]:
        if self._step is not None:
            starts_df = rows.groupBy(floor_time("received_at", self._step)).agg(
                F.min(self._number)
            )
            return sorted(
                start for (start,) in starts_df.select(starts_df[1]).collect()
            )[1:]
        num_slices = self._slice_count(fraction)
        return (
            RangeBlocks.of(rows, self._number, pieces=num_slices).cuts
            if num_slices > 1
            else []
        )

    def _slice_count(self, fraction: float) -> int:
        size_bytes = fraction * sum(table.size_in_bytes() for table in self._tables)
        return max(self._min_slices, math.ceil(size_bytes / batch_bytes(self._spark)))

    def _undelivered(
        self, table: Table, delivered: BatchTable
    ) -> tuple[DataFrame, float]:
        """Return the undelivered rows and the fraction of the table they represent.

        Positions are not unique, so a new row can tie with the last delivered row. Earlier slices
        are only counted, which avoids reading their columns.
        """
        df = table.read() if self._head is None else table.read().filter(self._head)
        if delivered.last_batch() is None:
            return df, 1.0
        last_position = self._last_position(delivered)
        delivered_df = delivered.read()
        new_df = (
            df
            if last_position is None
            else df.filter(self._position > self._at(last_position))
        )
        new_count = new_df.count()
        total_count = df.count()
        if (missed_count := total_count - new_count - delivered_df.count()) <= 0:
            return new_df, new_count / max(total_count, 1)
        is_tie = self._position == self._at(last_position)
        tied_df = (
            df.filter(is_tie)
            .select(*delivered.columns)
            .exceptAll(delivered_df.filter(is_tie))
        )
        if tied_df.count() < missed_count:
            raise ValueError(
                f"{table.path} has gained rows before those that were replayed"
            )
        return new_df.unionByName(tied_df), (new_count + missed_count) / total_count

    def _last_position(self, delivered: BatchTable) -> int | None:
        """Return the maximum position in the latest non-empty slice, if any."""
        slices = (
            delivered.read_numbered([batch_id])
            for batch_id in reversed(delivered.batches())
        )
        max_positions = (df.agg(F.max(self._number)).first()[0] for df in slices)
        return next(
            (position for position in max_positions if position is not None), None
        )

    @property
    def _number(self) -> Column:
        return unix_micros(self._position) if self._is_time else self._position

    def _at(self, value: int) -> Column:
        return timestamp_micros(lit(value)) if self._is_time else lit(value)
