"""CLI commands for batch jobs and model training."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from featuretide.cli import options
from featuretide.cli.options import (
    DATE_RANGE_OPTIONS,
    EVENTS_OPTION,
    FEATURE_LOG_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTION,
    WINDOW_OPTIONS,
)
from featuretide.jobs import merge, publish
from featuretide.jobs.backfill import backfill, training_replay
from featuretide.jobs.compaction import compact_log
from featuretide.jobs.correction import correct_features, load_history
from featuretide.jobs.reach import update_reach
from featuretide.jobs.restatement import restate_affinity
from featuretide.jobs.snapshot import load_snapshot
from featuretide.jobs.study import SNAPSHOT_SIZE, run_divergence_study
from featuretide.jobs.validation import validate_records
from featuretide.models.behaviour import classify_users, cluster_users
from featuretide.models.engagement import measure_skew_gap, train_ranking
from featuretide.models.recommendations import RecommenderSettings, recommend
from featuretide.operators.sequencing import sequenced
from featuretide.operators.windows import filter_timed_events
from featuretide.sources.feature_store import FeatureStore
from featuretide.sources.job_tables import JobTables
from featuretide.sources.logs import ARRIVAL_SEQ
from featuretide.sources.tables import Table

COMMANDS = options.CommandRegistry()

LOG_OPTION = options.required("--log", f"where to publish: {options.LOG_HELP}")
STORE_OPTION = options.required("--store", "folder of the feature store")
PUBLISH_STATE_OPTION = options.optional(
    "--state", "folder that remembers what was sent; needed for Kafka"
)
JOB_STATE_OPTION = options.required(
    "--job-state", "the feature job's STATE, or load-history's OUTPUT"
)
PUBLISH_TO_OPTION = options.optional(
    "--publish-to", f"also tell the store's readers in {options.LOG_HELP}"
)
SPLIT_OPTION = options.moment(
    "--split", "learn from the events before this time", required=True
)


@COMMANDS.add(
    "publish-events",
    EVENTS_OPTION,
    LOG_OPTION,
    PUBLISH_STATE_OPTION,
    options.int_option(
        "--partitions", "partitions of a log folder", publish.EVENT_PARTITIONS
    ),
)
def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Publish event rows as JSON messages keyed by user."""
    log = options.open_log(spark, args.log, ARRIVAL_SEQ, args.partitions)
    publish.publish_events(
        options.get_events_table(spark, args).read(),
        options.make_resumable(log, args.state),
    )


@COMMANDS.add("publish-metadata", METADATA_OPTION, LOG_OPTION, PUBLISH_STATE_OPTION)
def publish_metadata(spark: SparkSession, args: Namespace) -> None:
    """Publish metadata rows as JSON messages keyed by content."""
    changelog = options.get_metadata_table(spark, args).read()
    log = options.make_resumable(options.open_log(spark, args.log), args.state)
    publish.publish_metadata(changelog, log)


@COMMANDS.add("publish-features", STORE_OPTION, LOG_OPTION)
def publish_features(spark: SparkSession, args: Namespace) -> None:
    """Publish the feature store's history as upsert messages, ordered by window within each key."""
    history = FeatureStore(spark, args.store).revised_history()
    publish.publish_features(history, options.open_log(spark, args.log))


@COMMANDS.add("snapshot", SOURCE_OPTION, OUTPUT_OPTION, *options.FALLBACK_OPTIONS)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Read the full metadata log and write a snapshot of each item's category."""
    source = options.open_source(spark, args.source, "metadata_messages")
    defaults = options.load_default_categories(spark, args)
    load_snapshot(
        spark, source, args.output, defaults, fall_back_on_error=args.fall_back_on_error
    )


@COMMANDS.add(
    "backfill",
    EVENTS_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    options.moment("--cutoff", "count only the events before this time"),
    *DATE_RANGE_OPTIONS,
    *WINDOW_OPTIONS,
)
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill features from all events, including late ones, partitioned by window date."""
    events = options.get_events_table(spark, args).read()
    categories = options.load_categories(spark, args)
    date_range = options.get_date_range(args)
    settings = options.get_feature_settings(args)
    backfill(events, categories, args.output, args.cutoff, date_range, settings)


@COMMANDS.add(
    "training-data",
    EVENTS_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    options.int_option("--period-days", "days in a training period", 1),
    *DATE_RANGE_OPTIONS,
    *WINDOW_OPTIONS,
)
def training_data(spark: SparkSession, args: Namespace) -> None:
    """Write the features that the streaming job would have served, by training period."""
    events = options.get_events_table(spark, args).read()
    categories = options.load_categories(spark, args)
    date_range = options.get_date_range(args)
    settings = options.get_feature_settings(args)
    training_replay(
        events, categories, args.output, args.period_days, date_range, settings
    )


@COMMANDS.add(
    "load-history", EVENTS_OPTION, METADATA_OPTION, OUTPUT_OPTION, *WINDOW_OPTIONS
)
def history(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a feature store and its late-event table as if past events had been streamed."""
    events = options.get_events_table(spark, args)
    metadata = options.get_metadata_table(spark, args)
    load_history(
        events.read(), metadata.read(), args.output, options.get_feature_settings(args)
    )


@COMMANDS.add(
    "correct",
    STORE_OPTION,
    JOB_STATE_OPTION,
    options.optional(
        "--events", "table of decoded events; needed for a loaded history"
    ),
    PUBLISH_TO_OPTION,
    *DATE_RANGE_OPTIONS,
    *WINDOW_OPTIONS,
)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Recompute stored windows that dropped late events and print correction counts."""
    store = FeatureStore(spark, args.store)
    tables = JobTables(spark, args.job_state)
    events = options.get_events_table(spark, args).read() if args.events else None
    date_range = options.get_date_range(args)
    settings = options.get_feature_settings(args)
    corrections = correct_features(store, tables, events, date_range, settings)
    if args.publish_to:
        publish.publish_corrections(store, options.open_log(spark, args.publish_to))
    corrections.groupBy("feature_name", "action").count().show(truncate=False)


@COMMANDS.add(
    "restate",
    STORE_OPTION,
    JOB_STATE_OPTION,
    EVENTS_OPTION,
    METADATA_OPTION,
    PUBLISH_TO_OPTION,
    *WINDOW_OPTIONS,
)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the affinity history with the current categories and print change counts."""
    changes = restate_affinity(
        FeatureStore(spark, args.store),
        JobTables(spark, args.job_state).categories,
        options.get_events_table(spark, args).read(),
        options.get_metadata_table(spark, args).read(),
        options.open_log(spark, args.publish_to) if args.publish_to else None,
        options.get_feature_settings(args),
    )
    changes.groupBy("action").count().show(truncate=False)


@COMMANDS.add(
    "merge",
    STORE_OPTION,
    options.required("--into", "folder of the serving table"),
    options.optional(
        "--feature-log", "table of records with which a new serving table starts"
    ),
)
def merge_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest feature values into a serving table, leaving other keys unchanged."""
    table = merge.get_serving_table(spark, args.into)
    if args.feature_log and table.last_batch() is None:
        merge.import_changelog(table, options.get_feature_log_table(spark, args).read())
    merge.merge_features(table, FeatureStore(spark, args.store).latest())


@COMMANDS.add("compact", SOURCE_OPTION, OUTPUT_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted changelog with the latest message per key, applying tombstones."""
    compact_log(
        options.open_source(spark, args.source, "feature_messages").read(), args.output
    )


@COMMANDS.add("validate", FEATURE_LOG_OPTION, OUTPUT_OPTION)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid feature records to a typed table and quarantine the rest with their errors."""
    validate_records(options.get_feature_log_table(spark, args).read(), args.output)


@COMMANDS.add(
    "study",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    options.int_option("--size", "messages in the snapshot", SNAPSHOT_SIZE),
)
def study(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the head of the event log and compare batch and streaming results at that point."""
    messages = options.open_source(spark, args.source, "event_messages").read()
    divergence = run_divergence_study(messages, f"{args.output}/snapshot", args.size)
    divergence.write.parquet(f"{args.output}/divergence")


@COMMANDS.add("reach", EVENTS_OPTION, OUTPUT_OPTION, *DATE_RANGE_OPTIONS)
def reach(spark: SparkSession, args: Namespace) -> None:
    """Write a mergeable summary of distinct users per item and day."""
    update_reach(
        options.get_events_table(spark, args).read(),
        args.output,
        options.get_date_range(args),
    )


@COMMANDS.add(
    "train-ranking",
    EVENTS_OPTION,
    METADATA_OPTION,
    OUTPUT_OPTION,
    SPLIT_OPTION,
    options.bool_option(
        "--skew-gap", "train on batch features, and score with batch and stream ones"
    ),
    *WINDOW_OPTIONS,
)
def ranking(spark: SparkSession, args: Namespace) -> None:
    """Train a model to predict like or share probability and score the held-out events."""
    train_fn = measure_skew_gap if args.skew_gap else train_ranking
    events = options.get_events_table(spark, args).read()
    categories = options.load_categories(spark, args)
    train_fn(
        events, categories, args.split, args.output, options.get_feature_settings(args)
    )


@COMMANDS.add(
    "train-user-types",
    EVENTS_OPTION,
    OUTPUT_OPTION,
    options.optional(
        "--labels", "table of hand labels; without it, types are found by clustering"
    ),
)
def user_types(spark: SparkSession, args: Namespace) -> None:
    """Assign a behaviour type to each active user by classification or clustering."""
    events = options.get_events_table(spark, args).read()
    if args.labels:
        users = classify_users(
            events, Table(spark, "user_labels", args.labels).read(), args.output
        )
    else:
        users = cluster_users(events, args.output)
    users.write.parquet(f"{args.output}/users")


@COMMANDS.add(
    "recommend",
    EVENTS_OPTION,
    OUTPUT_OPTION,
    SPLIT_OPTION,
    options.int_option("--size", "items per user", 10),
    options.int_option(
        "--segments", "groups of users that share a list", RecommenderSettings.segments
    ),
    options.int_option(
        "--blocks", "parallel blocks of the factorization", RecommenderSettings.blocks
    ),
)
def recommendations(spark: SparkSession, args: Namespace) -> None:
    """Recommend items that each user has not yet interacted with."""
    events = filter_timed_events(options.get_events_table(spark, args).read())
    recommend(
        events,
        args.split,
        args.output,
        args.size,
        RecommenderSettings(args.segments, args.blocks),
    )


@COMMANDS.add(
    "sequence",
    options.required("--topic", "dump of a partitioned event topic"),
    OUTPUT_OPTION,
)
def sequence(spark: SparkSession, args: Namespace) -> None:
    """Merge a partitioned topic dump into one ordered, deduplicated table of event messages."""
    sequenced(Table(spark, "event_topic", args.topic).read()).write.parquet(args.output)
