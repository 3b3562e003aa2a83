"""Reports on a feature store's changelog: history, update cadence, coverage and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    substr,
    substring_index,
    unix_micros,
    when,
)

from featuretide.functions.columns import evaluate_once, all_not_null, record
from featuretide.functions.freshness import STALE_SECONDS
from featuretide.functions.numbers import null_to_false, parse_number
from featuretide.functions.times import (
    seconds_between_floored,
    parse_store_time,
    seconds_between_truncated,
)
from featuretide.operators.features import (
    AVG_DWELL_TIME,
    CATEGORY_AFFINITY,
    CLICK_RATE,
    FEATURE_NAMES,
    FEATURES,
    Feature,
)
from featuretide.operators.latest import with_store_key
from featuretide.operators.ordered import count_before, next_value, max_before, running


def record_history(feature_log: DataFrame) -> DataFrame:
    """Return each record's validity interval and whether it is out of order in event time."""
    records = with_store_key(feature_log).withColumn(
        "computed", parse_store_time("computed_at")
    )
    versioned = running(
        records,
        "log_offset",
        ["entity_id"],
        versions_before=count_before(),
        newest_before=max_before("computed"),
        valid_to=next_value("received_at"),
    )
    return versioned.select(
        "log_offset",
        "entity_id",
        (col("versions_before") + 1).alias("version"),
        "feature_value",
        col("received_at").alias("valid_from"),
        "valid_to",
        null_to_false(col("computed") < col("newest_before")).alias("went_back"),
    )


def update_cadence(feature_log: DataFrame) -> DataFrame:
    """Compute exact statistics on the seconds between consecutive updates of a key, per feature.

    Quantiles come from a histogram, which has at most one row per second that the log spans.
    """
    known_features = with_store_key(feature_log).filter(
        col("feature_name").isin(FEATURE_NAMES)
    )
    updates = running(
        known_features,
        unix_micros("received_at"),
        ["feature_name", "entity_id"],
        spread_ties_by=["log_offset"],
        last_update=max_before("received_at"),
        updates_before=count_before(),
    )
    histogram = (
        updates.filter(all_not_null("last_update"))
        .groupBy(
            "feature_name",
            seconds_between_floored("last_update", "received_at").alias("gap"),
        )
        .agg(
            count("*").alias("n"),
            count_if(col("updates_before") == 1).alias("first_gaps"),
        )
    )
    by_feature = Window.partitionBy("feature_name")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n").over(by_feature.orderBy("gap")),
            "total": F.sum("n").over(by_feature),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percentile, col("gap")))

    fresh_count = when(col("gap") < STALE_SECONDS, col("n")).otherwise(0)
    return cumulative.groupBy("feature_name").agg(
        F.sum("n").alias("gaps"),
        F.sum("first_gaps").alias("entities"),
        compute_percentile(50).alias("median_seconds"),
        compute_percentile(95).alias("p95_seconds"),
        F.max("gap").alias("max_seconds"),
        (F.sum(fresh_count) / F.sum("n")).alias("fresh_share"),
    )


def coverage(events: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Report the store's freshness for each key expected from timestamped, categorized events."""
    keys = explode(array(*[feature.key() for feature in FEATURES]))
    expected = (
        events.select(keys.alias("entity_id"), "event_time")
        .filter(all_not_null("entity_id"))
        .groupBy("entity_id")
        .agg(count("*").alias("events"), F.max("event_time").alias("last_event_time"))
    )
    stored = latest_records.select(
        "entity_id", "computed_at", lit(True).alias("is_stored")
    )
    lag = seconds_between_truncated(parse_store_time("computed_at"), "last_event_time")
    state = (
        when(col("is_stored").isNull(), "missing")
        .when(col("behind_seconds").isNull(), "unreadable")
        .when(col("behind_seconds") >= STALE_SECONDS, "behind")
        .otherwise("current")
    )
    joined = expected.join(stored, "entity_id", "left").withColumn(
        "behind_seconds", lag
    )
    return joined.select(*expected.columns, "behind_seconds", state.alias("state"))


def user_vectors(latest_records: DataFrame) -> DataFrame:
    """Return one row per user with the click rate, average dwell time and top-affinity category.

    The user ID is the part of the key before the first colon, since categories may contain colons.
    """
    user_id, value = col("user_id"), col("value")
    records = latest_records.withColumn("user_id", substring_index("entity_id", ":", 1))
    user_category = CATEGORY_AFFINITY.subject_of_key()
    category = when(
        user_category != user_id, substr(user_category, length(user_id) + 2)
    )
    records = records.withColumn("category", evaluate_once(category))

    def is_feature(feature: Feature) -> Column:
        return col("entity_id") == feature.key()

    is_affinity = col("category").isNotNull()
    has_affinity = is_affinity & value.isNotNull()
    user_features = (
        records.filter(
            (user_id != "")
            & (is_feature(CLICK_RATE) | is_feature(AVG_DWELL_TIME) | is_affinity)
        )
        .withColumn("value", parse_number("feature_value"))
        .groupBy("user_id")
        .agg(
            F.max(when(is_feature(CLICK_RATE), value)).alias("click_rate"),
            F.max(when(is_feature(AVG_DWELL_TIME), value)).alias("avg_dwell_time"),
            count_if(has_affinity).alias("categories"),
            F.min(
                when(has_affinity, record(shortfall=-value, category="category"))
            ).alias("top"),
        )
    )
    return user_features.withColumns(
        {"top_category": col("top.category"), "top_affinity": -col("top.shortfall")}
    ).drop("top")
