"""Run the streaming jobs over historical data. Each function returns its job's output table.

``slices`` is the minimum number of micro-batches that an ordered input is split into; large
inputs are split further according to their size.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds, when

from featuretide.functions.numbers import or_zero, parse_number
from featuretide.functions.times import instant
from featuretide.jobs.correction import correct_features
from featuretide.jobs.publish import EVENT_PARTITIONS, publish_corrections
from featuretide.operators.latest import latest_per_key_two_pass
from featuretide.operators.sequencing import sequenced
from featuretide.plans.inputs import AS_OF, Inputs
from featuretide.reports import monitor
from featuretide.session import new_scratch_path
from featuretide.settings import DAY
from featuretide.sources.logs import ARRIVAL_SEQ, FolderLog, MessageLog, MessageSource
from featuretide.sources.messages import FEATURE_COLUMNS, decode_features
from featuretide.sources.tables import Table
from featuretide.streaming.alerts import StalenessJob
from featuretide.streaming.catalog import CatalogJob
from featuretide.streaming.chain import ChainJob
from featuretide.streaming.features import FeatureJob
from featuretide.streaming.ingest import IngestJob
from featuretide.streaming.job import Stage, StreamJob
from featuretide.streaming.late import LateEventCounter, LateEventRouter
from featuretide.streaming.live_features import (
    EngagementJob,
    LiveAffinityJob,
    UserFeatureJob,
)
from featuretide.streaming.monitor import MonitorJob
from featuretide.streaming.progress import ProgressLog
from featuretide.streaming.replay import Replay, batch_bytes
from featuretide.streaming.serving import FeatureLookupJob

RESTART_AT = AS_OF + timedelta(hours=3)


def _output_and_state_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_scratch_path(spark, label)
    return f"{root}/output", f"{root}/state"


def _stream_unordered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs(spark, data_dir).table(name).stream(batch_bytes(spark))


def _stream_in_arrival_order(
    spark: SparkSession, data_dir: str, name: str, slices: int
) -> tuple[Replay, DataFrame]:
    replay = Replay([Inputs(spark, data_dir).table(name)], "arrival_seq", slices)
    return replay, replay.streams()[0]


def _build_feature_job(
    messages: DataFrame,
    data_dir: str,
    root: str,
    publish_to: MessageLog | None = None,
    metadata: MessageSource | None = None,
) -> FeatureJob:
    inputs = Inputs(messages.sparkSession, data_dir)
    return FeatureJob(
        messages,
        metadata or inputs.table("metadata_messages"),
        sink=f"{root}/store",
        state=f"{root}/state",
        default_categories=inputs.read("default_categories"),
        publish_to=publish_to,
    )


def feature_job_stream(
    spark: SparkSession, data_dir: str, slices: int = 1
) -> DataFrame:
    """Compute the four features from the raw event stream and return the store's changelog."""
    replay, messages = _stream_in_arrival_order(
        spark, data_dir, "event_messages", slices
    )
    job = _build_feature_job(messages, data_dir, new_scratch_path(spark, "features"))
    replay.feed(job)
    return job.store.changelog.read().drop("feature_value")


def feature_job_from_topic(
    spark: SparkSession, data_dir: str, slices: int = 1
) -> DataFrame:
    """Run the feature job on a dump of a partitioned topic and return the store's changelog.

    The partitions are first merged into one ordered log, with redelivered messages deduplicated.
    """
    root = new_scratch_path(spark, "sequenced")
    event_log = Table(spark, "event_messages", f"{root}/log")
    sequenced(Inputs(spark, data_dir).read("event_topic")).write.parquet(event_log.path)
    replay = Replay([event_log], "arrival_seq", slices)
    job = _build_feature_job(*replay.streams(), data_dir, root)
    replay.feed(job)
    return job.store.changelog.read().drop("feature_value")


def feature_job_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Restart the feature job mid-stream; return the store and the run that last wrote each key.

    The first run reads the log as of ``restart_at``. The second resumes with the rest appended.
    """
    messages = Inputs(spark, data_dir).table("event_messages")
    before_restart = messages.read().filter(col("received_at") < instant(restart_at))
    cutoff_seq = before_restart.agg(F.max("arrival_seq")).first()[0]
    root = new_scratch_path(spark, "restart")
    closed_window_cutoffs = []
    for head_filter in (col("arrival_seq") <= cutoff_seq, None):
        replay = Replay(
            [messages], "arrival_seq", folder=f"{root}/log", head=head_filter
        )
        job = _build_feature_job(*replay.streams(), data_dir, root)
        replay.feed(job)
        closed_window_cutoffs.append(job.store.changelog.last_batch())

    in_first_run = unix_seconds("window_end") <= lit(closed_window_cutoffs[0])
    record_counts = (
        job.store.changelog.read().groupBy("entity_id").agg(count("*").alias("records"))
    )
    latest_features = job.store.latest().join(record_counts, "entity_id")
    return latest_features.select(
        "entity_id",
        "feature_name",
        "value",
        "computed_at",
        "window_end",
        "records",
        when(in_first_run, 1).otherwise(2).alias("last_run"),
    )


def feature_job_on_broker(
    spark: SparkSession, data_dir: str, topic: MessageLog | None = None, slices: int = 2
) -> DataFrame:
    """Run the feature job while events are produced and return its compacted output topic.

    Messages are published by key to a three-partition log that the job consumes. The feature
    topic also defaults to a ``FolderLog``; pass ``topic`` to use another, such as a ``KafkaLog``.
    """
    replay, messages = _stream_in_arrival_order(
        spark, data_dir, "event_messages", slices
    )
    root = new_scratch_path(spark, "topics")
    topic = topic or FolderLog(spark, f"{root}/features")
    event_log = FolderLog(spark, f"{root}/events", ARRIVAL_SEQ, EVENT_PARTITIONS)
    producer = Stage("produce", messages, lambda batch, _: event_log.publish(batch))
    job = _build_feature_job(event_log.stream(), data_dir, root, publish_to=topic)
    replay.feed(StreamJob(spark, job.state, producer, *job.stages))
    compacted = latest_per_key_two_pass(topic.read(), ["message_key"], "log_offset")
    return decode_features(compacted).select("message_key", *FEATURE_COLUMNS)


def correct_publish_monitor(
    spark: SparkSession, data_dir: str, frozen_at: datetime = AS_OF, slices: int = 1
) -> DataFrame:
    """Stream, correct and republish features; return the monitor's values before and after.

    The job starts with the metadata received by ``frozen_at``. The remaining metadata arrives
    before the correction runs, but the correction still uses the job's category snapshot.
    """
    root = new_scratch_path(spark, "loop")
    metadata = Inputs(spark, data_dir).read("metadata_messages")
    metadata_log = FolderLog(spark, f"{root}/metadata")
    topic = FolderLog(spark, f"{root}/features")
    metadata_log.publish(metadata.filter(col("received_at") <= instant(frozen_at)))
    replay, messages = _stream_in_arrival_order(
        spark, data_dir, "event_messages", slices
    )
    job = _build_feature_job(
        messages, data_dir, root, publish_to=topic, metadata=metadata_log
    )
    replay.feed(job)

    records = decode_features(topic.stream(batch_bytes(spark)))
    monitor_job = MonitorJob(records, f"{root}/monitor", job.state, frozen_at)

    def refresh_monitor() -> DataFrame:
        monitor_job.run_available()
        return monitor_job.tables.latest.read().withColumn(
            "value", parse_number("feature_value")
        )

    before = refresh_monitor().selectExpr(
        "entity_id", "value stream_value", "computed_at stream_computed_at"
    )
    metadata_log.publish(metadata)
    correction_counts = (
        correct_features(job.store, job.intake).groupBy("entity_id").count()
    )
    publish_corrections(job.store, topic)
    totals = (
        job.store.history()
        .groupBy("entity_id")
        .agg(F.sum("value").alias("history_total"))
    )
    after = refresh_monitor().select(
        "entity_id", "feature_name", "value", "computed_at"
    )
    for metrics in (
        before,
        correction_counts.withColumnRenamed("count", "corrected_windows"),
        totals,
    ):
        after = after.join(metrics, "entity_id", "left")
    return after.withColumn("corrected_windows", or_zero("corrected_windows"))


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, slices: int = 2
) -> DataFrame:
    """Return the feature job's throughput, backlog and watermark lag per stage and micro-batch."""
    replay, messages = _stream_in_arrival_order(
        spark, data_dir, "event_messages", slices
    )
    root = new_scratch_path(spark, "progress")
    job = _build_feature_job(messages, data_dir, root)
    message_count = Inputs(spark, data_dir).read("event_messages").count()
    progress = ProgressLog(job, f"{root}/metrics", lambda: message_count)
    replay.feed(job, after_slice=progress.record)
    return progress.metrics.read()


def publish_compute_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, slices: int = 1
) -> DataFrame:
    """Run the publisher, feature job and monitor as one pipeline and summarize each feature."""
    replay, events = _stream_in_arrival_order(spark, data_dir, "user_events", slices)
    metadata = Inputs(spark, data_dir).read("content_metadata")
    pipeline = ChainJob(events, metadata, new_scratch_path(spark, "chain"), as_of=as_of)
    replay.feed(pipeline)
    return monitor.feature_summary(pipeline.monitor.tables.totals.read_last(), as_of)


def monitor_job_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Consume the raw feature changelog and return each key's latest record with its freshness."""
    records = decode_features(_stream_unordered(spark, data_dir, "feature_messages"))
    job = MonitorJob(records, *_output_and_state_paths(spark, "monitor"), as_of)
    job.run_available()
    return monitor.with_freshness(
        job.tables.latest.read().drop("last_received_at"), as_of
    )


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw event stream, write events with a valid event time and quarantine the rest."""
    messages = _stream_unordered(spark, data_dir, "event_messages")
    job = IngestJob(messages, *_output_and_state_paths(spark, "ingest"))
    job.run_available()
    return job.outcomes()


def late_event_side_output(
    spark: SparkSession, data_dir: str, slices: int = 1
) -> DataFrame:
    """Route events that arrive after their window has closed to a side output table."""
    replay, events = _stream_in_arrival_order(spark, data_dir, "user_events", slices)
    job = LateEventRouter(events, *_output_and_state_paths(spark, "late-events"))
    replay.feed(job)
    return job.late.read().drop("log_partition", "received_at", "event_date")


def stream_late_event_counter(
    spark: SparkSession, data_dir: str, slices: int = 1
) -> DataFrame:
    """Count late events in the stream, per minute and as a running total."""
    replay, events = _stream_in_arrival_order(spark, data_dir, "user_events", slices)
    job = LateEventCounter(events, *_output_and_state_paths(spark, "late-counts"))
    replay.feed(job)
    return job.counts.read()


def stream_hourly_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly user features, including open windows and late events."""
    events = _stream_unordered(spark, data_dir, "user_events")
    job = UserFeatureJob(events, *_output_and_state_paths(spark, "user-features"))
    job.run_available()
    return job.features.read()


def stream_engagement_rate(
    spark: SparkSession, data_dir: str, step: int = DAY
) -> DataFrame:
    """Stream the sliding-window engagement rate with a watermark that advances in steps.

    It advances once per ``step`` seconds of arrival time, regardless of data or cluster size.
    """
    replay = Replay(
        [Inputs(spark, data_dir).table("user_events")], "arrival_seq", step=step
    )
    job = EngagementJob(
        *replay.streams(), *_output_and_state_paths(spark, "engagement")
    )
    replay.feed(job)
    return job.rates.read()


def stream_affinity_live_metadata(
    spark: SparkSession, data_dir: str, slices: int = 2
) -> DataFrame:
    """Join the event and metadata streams and incrementally update hourly category affinity."""
    inputs = Inputs(spark, data_dir)
    tables = [inputs.table("content_metadata"), inputs.table("user_events")]
    replay = Replay(tables, "received_at", slices)
    metadata, events = replay.streams()
    job = LiveAffinityJob(events, metadata, *_output_and_state_paths(spark, "affinity"))
    replay.feed(job)
    return job.scores.read()


def stream_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw metadata stream into the current content table."""
    messages = _stream_unordered(spark, data_dir, "metadata_messages")
    job = CatalogJob(messages, *_output_and_state_paths(spark, "catalog"))
    job.run_available()
    return job.items.read()


def stream_staleness_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, slices: int = 1
) -> DataFrame:
    """Raise an alert when a key has no updates for two minutes, and clear it on the next update."""
    table = Inputs(spark, data_dir).table("feature_log")
    replay = Replay([table], "received_at", slices)
    job = StalenessJob(
        replay.streams()[0], *_output_and_state_paths(spark, "alerts"), until=as_of
    )
    replay.feed(job)
    job.tick(as_of)
    job.run_available()
    return job.alerts.read()


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming event with the stored user and content features."""
    messages = _stream_unordered(spark, data_dir, "event_messages")
    feature_log = Inputs(spark, data_dir).read("feature_log")
    job = FeatureLookupJob(
        messages, feature_log, *_output_and_state_paths(spark, "lookup")
    )
    job.run_available()
    return job.enriched.read()
