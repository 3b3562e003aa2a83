"""CLI commands for running queries and printing reports."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from featuretide.cli import options
from featuretide.functions.columns import create_literal_df
from featuretide.plans.directory import named_queries
from featuretide.reports import monitor
from featuretide.streaming.features import Intake
from featuretide.streaming.monitor import MonitorTables

COMMANDS = options.CommandRegistry()

ROWS_OPTION = options.int_option("--rows", "rows to print", 20)


@COMMANDS.add("queries")
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@COMMANDS.add(
    "query",
    options.optional(
        "name", "one of the named queries", choices=named_queries(), metavar="NAME"
    ),
    options.required("--data", "folder that holds each input table as NAME.parquet"),
    options.optional(
        "--output", "write the whole result here as Parquet instead of printing"
    ),
    ROWS_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against the standard tables in a data directory."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


@COMMANDS.add(
    "dashboard",
    options.required("--monitor", "output folder of the monitor job"),
    options.optional(
        "--search", "list the keys that contain this text instead of the newest"
    ),
    options.optional(
        "--job-state", "the feature job's state, to show its drops and watermark"
    ),
    options.AS_OF_OPTION,
    ROWS_OPTION,
    *options.WINDOW_OPTIONS,
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the monitor's health and freshness panels, then the latest or matching features."""
    as_of = args.as_of or datetime.now(timezone.utc)
    tables = MonitorTables(spark, args.monitor)
    totals = tables.totals.read_last()
    latest = tables.latest.read()
    monitor.health(totals, as_of).show(truncate=False)
    if args.job_state:
        Intake(spark, args.job_state, options.get_feature_settings(args)).health(
            as_of
        ).show(truncate=False)
    monitor.freshness(totals, as_of).show(truncate=False)
    if args.search:
        search_query = create_literal_df(spark, lit(0), lit(args.search)).toDF(
            "search_id", "query_text"
        )
        results = (
            monitor.search(latest, search_query, as_of)
            .orderBy("match_rank")
            .drop("search_id")
        )
    else:
        results = monitor.listing(latest, as_of).orderBy("list_position")
    results.show(args.rows, truncate=60)
