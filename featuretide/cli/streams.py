"""CLI commands for streaming jobs.

Each job resumes from its checkpoint, processes the available data and stops. With ``--follow``,
it runs continuously.
"""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from featuretide.cli import options
from featuretide.cli.options import (
    EVENTS_OPTION,
    FEATURE_LOG_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTION,
    WINDOW_OPTIONS,
)
from featuretide.functions.freshness import SLOW_SECONDS, STALE_SECONDS
from featuretide.settings import HOUR, Windowing
from featuretide.sources.folders import Folder
from featuretide.sources.logs import ARRIVAL_SEQ, KafkaLog, MessageSource
from featuretide.sources.messages import decode_features
from featuretide.streaming.alerts import StalenessJob
from featuretide.streaming.catalog import CatalogJob
from featuretide.streaming.chain import ChainJob
from featuretide.streaming.features import FeatureJob
from featuretide.streaming.ingest import IngestJob
from featuretide.streaming.job import StreamJob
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

COMMANDS = options.CommandRegistry()

STATE_OPTION = options.required("--state", "folder for checkpoints; reuse it to resume")
FOLLOW_OPTION = options.optional(
    "--follow",
    "keep running, with a micro-batch at this interval",
    type=float,
    metavar="SECONDS",
)
REPLAY_OPTION = options.bool_option(
    "--replay", "take the input in ordered slices, as any large backlog is"
)
STREAM_OPTIONS = (OUTPUT_OPTION, STATE_OPTION, FOLLOW_OPTION)
STEP_OPTION = options.int_option(
    "--step", "most seconds of receipt per step of the watermark", HOUR
)
WINDOW_SIZE_OPTION = options.int_option("--window", "seconds in a window", HOUR)


def _run_job(
    job: StreamJob, args: Namespace, on_progress: Callable[[], object] = lambda: None
) -> None:
    if args.follow:
        job.run_forever(args.follow, on_progress)
    else:
        job.run_available()
        on_progress()


def _read_rate_limited_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    return source.stream(batch_bytes(spark))


class _OrderedSource:
    """Streaming source that delivers rows in log order, in micro-batches of bounded size.

    Rate-limiting a file stream would split a backlog by file modification time, not log order.
    Files are therefore streamed directly only if they fit in one micro-batch on the job's first
    run. Otherwise, that run and all later ones replay them in ordered slices. Kafka topics are
    rate-limited by offset.
    """

    def __init__(
        self,
        source: MessageSource,
        args: Namespace,
        state: str,
        step: int | None = None,
        position: str = ARRIVAL_SEQ,
    ) -> None:
        spark = source.spark
        replay_dir = f"{state}/replay"
        self._args = args
        self._replay = None
        if isinstance(source, KafkaLog):
            if args.replay:
                raise ValueError("--replay is for files")
            self.rows = _read_rate_limited_stream(spark, source)
            return
        if Folder(spark, f"{state}/checkpoints").exists():
            use_replay = Folder(spark, replay_dir).exists()
        else:
            use_replay = (
                step or args.replay or source.size_in_bytes() > batch_bytes(spark)
            )
        if use_replay:
            self._replay = Replay([source], position, folder=replay_dir, step=step)
        self.rows = self._replay.streams()[0] if self._replay else source.stream()

    def feed(
        self, job: StreamJob, on_progress: Callable[[], object] = lambda: None
    ) -> None:
        if self._replay:
            self._replay.feed(job, on_progress, self._args.follow)
        else:
            _run_job(job, self._args, on_progress)

    def feed_all(self, job: StreamJob, on_caught_up: Callable[[], object]) -> None:
        """Like ``feed``, but never invoke the callback between slices of the same backlog."""
        if self._replay:
            self._replay.feed(
                job, follow_seconds=self._args.follow, caught_up=on_caught_up
            )
        else:
            _run_job(job, self._args, on_caught_up)


@COMMANDS.add(
    "features",
    SOURCE_OPTION,
    options.required("--metadata", f"raw metadata messages: {options.SOURCE_HELP}"),
    options.required("--sink", "folder of the feature store"),
    STATE_OPTION,
    FOLLOW_OPTION,
    REPLAY_OPTION,
    options.optional("--publish-to", f"also send closed windows to {options.LOG_HELP}"),
    options.optional(
        "--metrics", "folder for a log of throughput, backlog and watermark lag"
    ),
    options.bool_option(
        "--refresh-categories", "load the categories anew instead of keeping them"
    ),
    *options.FALLBACK_OPTIONS,
    *WINDOW_OPTIONS,
)
def features(spark: SparkSession, args: Namespace) -> None:
    """Compute the four windowed features from raw event messages and upsert them into the store."""
    source = options.open_source(spark, args.source, "event_messages")
    ordered_source = _OrderedSource(source, args, args.state)
    job = FeatureJob(
        ordered_source.rows,
        options.open_source(spark, args.metadata, "metadata_messages"),
        args.sink,
        args.state,
        options.get_feature_settings(args),
        default_categories=options.load_default_categories(spark, args),
        publish_to=(
            options.open_log(spark, args.publish_to) if args.publish_to else None
        ),
        refresh_categories=args.refresh_categories,
        fall_back_on_error=args.fall_back_on_error,
    )
    if not args.metrics:
        ordered_source.feed(job)
        return
    # Parquet row counts come from file footers, but counting a Kafka topic requires a full scan.
    count_messages = (
        None if isinstance(source, KafkaLog) else lambda: source.read().count()
    )
    ordered_source.feed(job, ProgressLog(job, args.metrics, count_messages).record)


@COMMANDS.add("monitor", SOURCE_OPTION, *STREAM_OPTIONS, options.AS_OF_OPTION)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Consume a feature changelog to maintain latest values and the health and freshness panels."""
    messages = _read_rate_limited_stream(
        spark, options.open_source(spark, args.source, "feature_messages")
    )
    job = MonitorJob(decode_features(messages), args.output, args.state, args.as_of)
    _run_job(job, args, job.refresh_panels)


@COMMANDS.add(
    "chain",
    EVENTS_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    FOLLOW_OPTION,
    REPLAY_OPTION,
    options.AS_OF_OPTION,
    *WINDOW_OPTIONS,
)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the publisher, feature job and monitor end to end, connected only by message logs."""
    ordered_source = _OrderedSource(
        options.get_events_table(spark, args), args, f"{args.output}/state"
    )
    metadata = options.get_metadata_table(spark, args).read()
    job = ChainJob(
        ordered_source.rows,
        metadata,
        args.output,
        options.get_feature_settings(args),
        args.as_of,
    )
    ordered_source.feed(job, job.monitor.refresh_panels)


@COMMANDS.add("ingest", SOURCE_OPTION, *STREAM_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode raw events into a table partitioned by event date and quarantine invalid messages."""
    messages = _read_rate_limited_stream(
        spark, options.open_source(spark, args.source, "event_messages")
    )
    _run_job(IngestJob(messages, args.output, args.state), args)


@COMMANDS.add("catalog", SOURCE_OPTION, *STREAM_OPTIONS)
def catalog(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest record for each content item from raw metadata messages."""
    messages = _read_rate_limited_stream(
        spark, options.open_source(spark, args.source, "metadata_messages")
    )
    _run_job(CatalogJob(messages, args.output, args.state), args)


@COMMANDS.add(
    "route-late", EVENTS_OPTION, *STREAM_OPTIONS, REPLAY_OPTION, *WINDOW_OPTIONS
)
def route_late(spark: SparkSession, args: Namespace) -> None:
    """Separate late events, which missed a window, from on-time events."""
    ordered_source = _OrderedSource(
        options.get_events_table(spark, args), args, args.state
    )
    settings = options.get_feature_settings(args)
    ordered_source.feed(
        LateEventRouter(ordered_source.rows, args.output, args.state, settings)
    )


@COMMANDS.add(
    "count-late", EVENTS_OPTION, *STREAM_OPTIONS, REPLAY_OPTION, *WINDOW_OPTIONS
)
def count_late(spark: SparkSession, args: Namespace) -> None:
    """Count dropped late events per minute and as a running total."""
    ordered_source = _OrderedSource(
        options.get_events_table(spark, args), args, args.state
    )
    settings = options.get_feature_settings(args)
    ordered_source.feed(
        LateEventCounter(ordered_source.rows, args.output, args.state, settings)
    )


@COMMANDS.add("live-users", EVENTS_OPTION, *STREAM_OPTIONS, WINDOW_SIZE_OPTION)
def live_users(spark: SparkSession, args: Namespace) -> None:
    """Maintain click rate and dwell time for open windows, updating them as late events arrive."""
    events = _read_rate_limited_stream(spark, options.get_events_table(spark, args))
    _run_job(
        UserFeatureJob(
            events, args.output, args.state, Windowing.tumbling(args.window)
        ),
        args,
    )


@COMMANDS.add(
    "live-engagement", EVENTS_OPTION, *STREAM_OPTIONS, STEP_OPTION, *WINDOW_OPTIONS
)
def live_engagement(spark: SparkSession, args: Namespace) -> None:
    """Append sliding-window engagement rates, advancing the watermark between micro-batches."""
    ordered_source = _OrderedSource(
        options.get_events_table(spark, args), args, args.state, args.step
    )
    settings = options.get_feature_settings(args)
    ordered_source.feed(
        EngagementJob(ordered_source.rows, args.output, args.state, settings)
    )


@COMMANDS.add(
    "live-affinity", EVENTS_OPTION, METADATA_OPTION, *STREAM_OPTIONS, WINDOW_SIZE_OPTION
)
def live_affinity(spark: SparkSession, args: Namespace) -> None:
    """Maintain category affinity from the event and metadata streams."""
    events = _read_rate_limited_stream(spark, options.get_events_table(spark, args))
    metadata = _read_rate_limited_stream(spark, options.get_metadata_table(spark, args))
    window = Windowing.tumbling(args.window)
    _run_job(LiveAffinityJob(events, metadata, args.output, args.state, window), args)


@COMMANDS.add("serve", SOURCE_OPTION, FEATURE_LOG_OPTION, *STREAM_OPTIONS)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Enrich each incoming event with the stored user and content features."""
    messages = _read_rate_limited_stream(
        spark, options.open_source(spark, args.source, "event_messages")
    )
    feature_log = options.get_feature_log_table(spark, args).read()
    _run_job(FeatureLookupJob(messages, feature_log, args.output, args.state), args)


@COMMANDS.add(
    "alerts",
    FEATURE_LOG_OPTION,
    *STREAM_OPTIONS,
    REPLAY_OPTION,
    options.AS_OF_OPTION,
    options.int_option(
        "--silence", "seconds without an update that are still fine", STALE_SECONDS
    ),
    options.int_option(
        "--grace", "seconds that a record may take to reach the table", SLOW_SECONDS
    ),
)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when a feature key becomes stale and clear it on the key's next update."""
    feature_log = options.get_feature_log_table(spark, args)
    ordered_source = _OrderedSource(
        feature_log, args, args.state, position="received_at"
    )
    job = StalenessJob(
        ordered_source.rows, args.output, args.state, args.silence, until=args.as_of
    )

    def advance_clock() -> None:
        now = args.as_of or datetime.now(timezone.utc) - timedelta(seconds=args.grace)
        job.catch_up()
        job.tick(now)

    ordered_source.feed_all(job, advance_clock)
    if not args.follow:
        job.run_available()
