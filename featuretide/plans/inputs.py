"""Prepared input tables and the default reporting period for the named queries."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from featuretide.operators.features import replay_features
from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import current_categories, with_category
from featuretide.operators.ticks import Ticks
from featuretide.operators.windows import filter_timed_events
from featuretide.sources.tables import Table

# Default reporting period for the queries.
PERIOD_START = datetime(2025, 3, 10, tzinfo=timezone.utc)
LAST_MIDNIGHT = datetime(2025, 3, 12, tzinfo=timezone.utc)
AS_OF = datetime(2025, 3, 13, tzinfo=timezone.utc)
PERIOD_TICKS = Ticks(PERIOD_START, AS_OF)


class Inputs:
    """Reader for a directory that stores each standard table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> Table:
        return Table.inside(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    @cached_property
    def categories(self) -> Lookup:
        return current_categories(self.read("content_metadata"))

    def timed_events(self) -> DataFrame:
        return filter_timed_events(self.read("user_events"))

    def categorized_events(self) -> DataFrame:
        """Return events with a valid event time, enriched with their item's current category."""
        return with_category(self.timed_events(), self.categories)

    def replayed_features(self) -> DataFrame:
        return replay_features(self.timed_events(), self.categories)
