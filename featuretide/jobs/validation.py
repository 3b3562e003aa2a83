"""Validate feature records and quarantine malformed or out-of-range ones before models use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, rint, size, when

from featuretide.functions.columns import evaluate_once
from featuretide.functions.numbers import null_to_false, parse_number
from featuretide.functions.times import parse_store_time
from featuretide.operators.features import (
    AVG_DWELL_TIME,
    CATEGORY_AFFINITY,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    FEATURE_NAMES,
    FEATURES,
    Feature,
)
from featuretide.sources.outputs import BatchTable
from featuretide.sources.schemas import CHANGELOG_ENVELOPE, TABLE_SCHEMAS

CLEAN_SCHEMA = (
    f"{CHANGELOG_ENVELOPE}, entity_id string, feature_name string, "
    "value double, computed_time timestamp"
)
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['feature_log']}, faults array<string>"


def _passes_feature_check(checks: dict[Feature, Column]) -> Column:
    """Evaluate the check for each record's feature, treating null as a failure."""
    name = col("feature_name")
    return null_to_false(
        coalesce(*[when(name == f.name, check) for f, check in checks.items()])
    )


def with_validation_errors(feature_log: DataFrame) -> DataFrame:
    """Add the numeric ``value``, the parsed ``computed_time`` and a ``faults`` array of error codes.

    The key and value can only be validated for records with a known feature name.
    """
    value = col("value")
    is_known_feature = null_to_false(col("feature_name").isin(FEATURE_NAMES))
    is_valid_key = _passes_feature_check(
        {feature: feature.subject_of_key() != "" for feature in FEATURES}
    )
    is_valid_value = _passes_feature_check(
        {
            CLICK_RATE: value.between(0, 1),
            AVG_DWELL_TIME: col("feature_value").isNull() | (value >= 0),
            ENGAGEMENT_RATE: value >= 0,
            CATEGORY_AFFINITY: (value >= 1) & (value == rint(value)),
        }
    )
    error_conditions = {
        "bad_time": col("computed_time").isNull(),
        "bad_name": ~is_known_feature,
        "bad_key": is_known_feature & ~is_valid_key,
        "bad_value": is_known_feature & ~is_valid_value,
    }
    errors = array_compact(
        array(*[when(condition, code) for code, condition in error_conditions.items()])
    )
    parsed = feature_log.withColumns(
        {
            "value": parse_number("feature_value"),
            "computed_time": parse_store_time("computed_at"),
        }
    )
    return parsed.withColumn("faults", evaluate_once(errors))


def validate_records(feature_log: DataFrame, output: str) -> DataFrame:
    """Write valid records to ``output/clean`` and invalid records to ``output/quarantine``.

    Each run appends a new batch to both tables. Returns the quarantined records.
    """
    spark = feature_log.sparkSession
    validated = with_validation_errors(feature_log)
    is_valid = size("faults") == 0
    BatchTable(spark, f"{output}/clean", CLEAN_SCHEMA).append(
        validated.filter(is_valid)
    )
    quarantine = BatchTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    quarantine.append(validated.filter(~is_valid).hint("rebalance"))
    return quarantine.read_last()
