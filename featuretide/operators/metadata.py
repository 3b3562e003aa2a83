"""Build snapshots of the content metadata changelog and enrich events with their category."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
)

from featuretide.functions.numbers import null_to_false
from featuretide.functions.times import instant
from featuretide.operators.as_of import as_of_join
from featuretide.operators.latest import latest_per_key
from featuretide.operators.lookup import Lookup
from featuretide.operators.ordered import next_value, previous, running, sum_before
from featuretide.session import materialize

UNKNOWN = "Unknown"
FROM_LOG = "log"
FROM_DEFAULTS = "defaults"
FROM_RESTATEMENT = "restatement"


def or_unknown(col_name: str) -> Column:
    return coalesce(col_name, lit(UNKNOWN))


def valid_metadata(changelog: DataFrame) -> DataFrame:
    """Keep records with a non-empty ``content_id``. The rest are not treated as deletes."""
    return changelog.filter(col("content_id") != "")


def category_records(changelog: DataFrame) -> DataFrame:
    return valid_metadata(changelog).select(
        "content_id",
        or_unknown("category").alias("category"),
        "log_offset",
        "received_at",
    )


def current_metadata(changelog: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields, unmodified, from each item's latest record."""
    records = valid_metadata(changelog).select("content_id", *fields, "log_offset")
    return latest_per_key(records, ["content_id"], "log_offset")


def category_snapshot(changelog: DataFrame) -> DataFrame:
    """Return each item's current category and the ``log_offset`` that set it."""
    return current_metadata(changelog, "category").withColumn(
        "category", or_unknown("category")
    )


def category_lookup(snapshot: DataFrame) -> Lookup:
    return Lookup(snapshot.select("content_id", "category"), ["content_id"])


def current_categories(changelog: DataFrame) -> Lookup:
    return category_lookup(category_snapshot(changelog))


def with_category(
    events: DataFrame, categories: Lookup, estimated_rows: float = 0
) -> DataFrame:
    """Add each event's ``category`` and a ``matched`` flag for items found in the snapshot."""
    return categories.attach(events, estimated_rows).withColumns(
        {"category": or_unknown("category"), "matched": col("category").isNotNull()}
    )


def with_record_as_of(events: DataFrame, records: DataFrame, *fields: str) -> DataFrame:
    """Add a ``known`` struct with the item's latest record as of the event's ``received_at``.

    The struct contains ``log_offset`` and the given fields. It is null if the event precedes all
    records for its item.
    """
    record_struct = struct("log_offset", *fields)
    return as_of_join(
        events, records, "content_id", "received_at", "received_at", known=record_struct
    )


def snapshots_at(
    changelog: DataFrame, defaults: DataFrame, start_times: Sequence[datetime]
) -> DataFrame:
    """Return the point-in-time snapshot that a job would have loaded at each ``job_start``.

    The defaults apply only if no records had been received yet; they never fill in individual items.
    """
    job_start = explode(array(*map(instant, sorted(set(start_times)))))
    records = category_records(changelog)
    available = records.withColumn("job_start", job_start).filter(
        "received_at <= job_start"
    )
    from_log = latest_per_key(
        available.drop("received_at"), ["job_start", "content_id"], "log_offset"
    )
    first_received_at = records.agg(F.min("received_at")).scalar()
    fallback = defaults.withColumn("job_start", job_start).filter(
        ~null_to_false(first_received_at <= col("job_start"))
    )
    columns = ["job_start", "content_id", "category"]
    return from_log.select(*columns, lit(FROM_LOG).alias("source")).unionByName(
        fallback.select(*columns, lit(FROM_DEFAULTS).alias("source"))
    )


def category_periods(changelog: DataFrame) -> DataFrame:
    """Build each item's SCD Type 2 category history, with periods numbered by ``version``."""
    with_lag_lead = running(
        materialize(category_records(changelog).distinct()),
        "log_offset",
        ["content_id"],
        category_before=previous("category"),
        next_receipt=next_value("received_at"),
    )
    change_flag = (~col("category").eqNullSafe(col("category_before"))).cast("int")
    records = materialize(
        with_lag_lead.withColumn("opens", change_flag).drop("category_before")
    )
    with_change_count = running(
        records, "log_offset", ["content_id"], opened=sum_before("opens")
    )
    version = (col("opened") + col("opens")).cast("int").alias("version")
    return with_change_count.groupBy("content_id", version, "category").agg(
        min_by("received_at", "log_offset").alias("valid_from"),
        max_by("next_receipt", "log_offset").alias("valid_to"),
        count("*").alias("records"),
    )
