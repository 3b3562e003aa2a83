"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featuretide.cli import batch, reports, streams
from featuretide.session import build_session

COMMANDS = (*streams.COMMANDS, *batch.COMMANDS, *reports.COMMANDS)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("featuretide", description="Windowed ML features on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand on ``spark``, defaulting to a session configured by spark-submit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("featuretide").setLevel(logging.INFO)
    args.run(spark or build_session(f"featuretide {args.command}"), args)
