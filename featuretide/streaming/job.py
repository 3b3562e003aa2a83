"""Stage definitions and query lifecycle management shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuretide.session import core_capped_partitions, overridden
from featuretide.sources.folders import Folder
from featuretide.sources.outputs import BatchTable, KeyedTable

# Defaults, used unless set on the session. RocksDB keeps state on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so query starts are serialized across threads.
_start_lock = Lock()


@dataclass(frozen=True)
class Stage:
    """A streaming query. ``write`` receives each micro-batch and its ID, and reruns after a crash.

    ``outputs`` are the tables that deduplicate writes by that batch ID. ``settings`` are the
    values that the persisted state depends on, so they must not change across restarts.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    outputs: Sequence[BatchTable | KeyedTable] = ()
    mode: str = "append"
    settings: object = None


class StreamJob:
    """An ordered pipeline of stages, each with its own checkpoint under ``state``."""

    def __init__(self, spark: SparkSession, state: str, *stages: Stage) -> None:
        self.spark = spark
        self.state = state
        self.stages = stages
        self.queries: dict[str, StreamingQuery] = {}

    def run_available(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        try:
            for stage in self.stages:
                self._start(stage, availableNow=True).awaitTermination()
        finally:
            self._stop()

    @contextmanager
    def running(self, interval_seconds: float = 0) -> Iterator[None]:
        """Run the streaming queries in the background for the duration of a ``with`` block."""
        try:
            for stage in self.stages:
                self._start(
                    stage, processingTime=f"{int(interval_seconds * 1000)} milliseconds"
                )
            yield
        finally:
            self._stop()

    def catch_up(self) -> None:
        """Block until the running job has processed all available data."""
        for query in self.queries.values():
            query.processAllAvailable()

    def run_forever(
        self,
        interval_seconds: float = 5,
        on_interval: Callable[[], object] = lambda: None,
    ) -> None:
        """Run until a stage terminates, raising its exception if it failed."""
        with self.running(interval_seconds):
            timeout = interval_seconds / len(self.stages)
            while not any(
                query.awaitTermination(timeout) for query in self.queries.values()
            ):
                on_interval()

    def _start(self, stage: Stage, **trigger) -> StreamingQuery:
        checkpoint = f"{self.state}/checkpoints/{stage.name}"
        self._check_state(stage, checkpoint)
        writer = (
            stage.rows.writeStream.outputMode(stage.mode)
            .foreachBatch(stage.write)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        with _start_lock, overridden(self.spark, self._query_settings()):
            self.queries[stage.name] = writer.start()
        return self.queries[stage.name]

    def _check_state(self, stage: Stage, checkpoint: str) -> None:
        """Reject changed settings or output without a checkpoint; both silently corrupt results."""
        settings_marker = Folder(
            self.spark, f"{self.state}/settings/{stage.name}/{stage.settings}"
        )
        if Folder(self.spark, checkpoint).exists():
            if stage.settings is not None and not settings_marker.exists():
                raise ValueError(
                    f"{self.state} was begun with other windows or limits than these"
                )
        elif any(table.last_batch() is not None for table in stage.outputs):
            raise ValueError(
                f"the output of {stage.name!r} was written with another state folder than "
                f"{self.state}; new batches would be taken for repeats of the old ones"
            )
        elif stage.settings is not None:
            settings_marker.create()

    def _stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _query_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        unset = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if not conf.get(name, None)
        }
        return {
            **unset,
            "spark.sql.shuffle.partitions": str(core_capped_partitions(self.spark)),
        }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch so that multiple writes don't each read and decode it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def drain_batch(rows: DataFrame) -> None:
    """Run an already written batch into a no-op sink; its state is committed only if it runs."""
    rows.write.format("noop").mode("append").save()


def upsert_stage(
    name: str,
    aggregate: DataFrame,
    table: KeyedTable,
    after_batch: Callable[[int], object] = lambda batch: None,
    settings: object = None,
) -> Stage:
    """Build a stage that syncs a table with a streaming aggregate by upserting changed groups."""

    def write_batch(updates: DataFrame, batch: int) -> None:
        if not table.upsert(updates, batch):
            drain_batch(updates)
        after_batch(batch)

    return Stage(
        name, aggregate, write_batch, [table], mode="update", settings=settings
    )
