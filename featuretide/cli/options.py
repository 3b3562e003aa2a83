"""Shared CLI options and helpers that build settings, tables and logs from parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from featuretide.operators.days import DateRange
from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import current_categories
from featuretide.settings import DEFAULTS, FeatureSettings, Windowing
from featuretide.sources.logs import (
    ARRIVAL_SEQ,
    LOG_OFFSET,
    FolderLog,
    KafkaLog,
    MessageLog,
    MessageSource,
    ResumablePublisher,
)
from featuretide.sources.tables import Table

Option = tuple[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], None]

KAFKA_SCHEME = "kafka://"
LOG_HELP = f"a log folder or {KAFKA_SCHEME}SERVERS/TOPIC"
SOURCE_HELP = f"a table named *.parquet, {LOG_HELP}"


@dataclass(frozen=True)
class Command:
    name: str
    run: Action
    options: Sequence[Option]


class CommandRegistry(list[Command]):
    def add(self, name: str, *options: Option) -> Callable[[Action], Action]:
        """Return a decorator that registers a command handler, using its docstring as help text."""

        def register(handler: Action) -> Action:
            self.append(Command(name, handler, options))
            return handler

        return register


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, "required": True, **kwargs}


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def int_option(flag: str, help_text: str, default: int) -> Option:
    return optional(
        flag,
        f"{help_text} (default: {default})",
        type=int,
        default=default,
        metavar="N",
    )


def bool_option(flag: str, help_text: str) -> Option:
    return optional(flag, help_text, action="store_true")


def moment(flag: str, help_text: str, **kwargs: Any) -> Option:
    help_text = f"{help_text}; ISO 8601, UTC unless it names an offset"
    return optional(
        flag, help_text, type=datetime.fromisoformat, metavar="TIME", **kwargs
    )


EVENTS_OPTION = required("--events", "table of decoded events")
METADATA_OPTION = required("--metadata", "table of decoded metadata records")
FEATURE_LOG_OPTION = required("--feature-log", "table of decoded feature records")
SOURCE_OPTION = required("--source", f"raw messages: {SOURCE_HELP}")
OUTPUT_OPTION = required("--output", "folder for the results")
AS_OF_OPTION = moment(
    "--as-of", "the time against which ages are measured (default: now)"
)
FALLBACK_OPTIONS = (
    optional(
        "--defaults",
        "table of categories to use if the metadata log has no valid record",
    ),
    bool_option(
        "--fall-back-on-error",
        "also use the defaults if the metadata log is unreadable",
    ),
)
DATE_RANGE_OPTIONS = (
    optional(
        "--first-day", "first UTC day to cover (default: all)", type=date.fromisoformat
    ),
    optional(
        "--last-day", "last UTC day to cover (default: all)", type=date.fromisoformat
    ),
)
WINDOW_OPTIONS = (
    int_option("--user-window", "seconds in a user window", DEFAULTS.user_window.size),
    int_option(
        "--content-window", "seconds in a content window", DEFAULTS.content_window.size
    ),
    int_option(
        "--content-slide",
        "seconds between content windows",
        DEFAULTS.content_window.slide,
    ),
    int_option(
        "--delay",
        "seconds by which the watermark trails the newest event",
        DEFAULTS.delay,
    ),
)


def get_feature_settings(args: Namespace) -> FeatureSettings:
    content_window = Windowing(args.content_window, args.content_slide)
    return FeatureSettings(
        Windowing.tumbling(args.user_window), content_window, args.delay
    )


def get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.first_day, args.last_day)


def get_events_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, "user_events", args.events)


def get_metadata_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, "content_metadata", args.metadata)


def get_feature_log_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, "feature_log", args.feature_log)


def load_categories(spark: SparkSession, args: Namespace) -> Lookup:
    return current_categories(get_metadata_table(spark, args).read())


def load_default_categories(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        Table(spark, "default_categories", args.defaults).read()
        if args.defaults
        else None
    )


def open_log(
    spark: SparkSession,
    location: str,
    position_col: str = LOG_OFFSET,
    num_partitions: int = 1,
) -> MessageLog:
    """Open a file-based log or Kafka topic. ``num_partitions`` is ignored for Kafka."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderLog(spark, location, position_col, num_partitions)
    url = urlsplit(location)
    servers, topic = url.netloc, url.path.strip("/")
    if not (servers and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}SERVERS/TOPIC, got {location}")
    return KafkaLog(spark, servers, topic, position_col, dict(parse_qsl(url.query)))


def make_resumable(log: MessageLog, state_dir: str | None) -> MessageLog:
    """Return a log that skips already-sent messages when a growing table is republished."""
    if not isinstance(log, KafkaLog):
        return log
    if state_dir is None:
        raise ValueError(
            "publishing to Kafka needs --state, to remember what has been sent"
        )
    return ResumablePublisher(log, state_dir)


def open_source(spark: SparkSession, location: str, table_name: str) -> MessageSource:
    """Open a Parquet table or message log with the schema of the standard table ``table_name``."""
    if location.rstrip("/").endswith(".parquet"):
        return Table(spark, table_name, location)
    return open_log(
        spark, location, ARRIVAL_SEQ if table_name == "event_messages" else LOG_OFFSET
    )
