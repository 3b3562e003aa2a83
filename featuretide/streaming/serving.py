"""Online serving: enrich streaming events with stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, when

from featuretide.functions.columns import all_not_null
from featuretide.functions.numbers import parse_number
from featuretide.operators.features import (
    AVG_DWELL_TIME,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    Feature,
)
from featuretide.operators.lookup import Lookup
from featuretide.sources.messages import decode_events, is_accepted
from featuretide.sources.outputs import BatchTable
from featuretide.sources.schemas import match_position_type
from featuretide.streaming.job import Stage, StreamJob

FEATURES_BY_ID_COLUMN = {
    "user_id": (CLICK_RATE, AVG_DWELL_TIME),
    "content_id": (ENGAGEMENT_RATE,),
}
ENRICHED_EVENT_SCHEMA = (
    "arrival_seq bigint, user_id string, content_id string, "
    "click_rate double, avg_dwell_time double, engagement_rate double, cold_start boolean"
)


class FeatureLookupJob(StreamJob):
    """Joins accepted events to stored user and item features and appends them to ``enriched``.

    The feature store's changelog is read once, on the first run, and snapshotted in ``state``
    with one row per user and one per item.
    """

    def __init__(
        self, messages: DataFrame, feature_log: DataFrame, output: str, state: str
    ) -> None:
        spark = messages.sparkSession
        self.enriched = BatchTable(
            spark, output, match_position_type(ENRICHED_EVENT_SCHEMA, messages)
        )
        self._lookups = [
            _snapshot_features(feature_log, key, features, f"{state}/by_{key}")
            for key, features in FEATURES_BY_ID_COLUMN.items()
        ]
        events = (
            decode_events(messages)
            .filter(is_accepted())
            .select("arrival_seq", *FEATURES_BY_ID_COLUMN)
        )
        super().__init__(
            spark, state, Stage("lookup", events, self._enrich, [self.enriched])
        )

    def _enrich(self, events: DataFrame, batch_id: int) -> None:
        for lookup in self._lookups:
            events = lookup.attach(events)
        feature_cols = [
            feature.name
            for features in FEATURES_BY_ID_COLUMN.values()
            for feature in features
        ]
        self.enriched.append(
            events.withColumn("cold_start", coalesce(*feature_cols).isNull()), batch_id
        )


def _snapshot_features(
    feature_log: DataFrame, key: str, features: tuple[Feature, ...], path: str
) -> Lookup:
    schema = ", ".join(
        [f"{key} string", *[f"{feature.name} double" for feature in features]]
    )
    table = BatchTable(feature_log.sparkSession, path, schema)
    entity_id = coalesce(*[feature.subject_of_key() for feature in features])
    value = parse_number("feature_value")
    latest_values = [
        max_by(value, when(feature.owns_key(), col("log_offset"))).alias(feature.name)
        for feature in features
    ]
    records = feature_log.withColumn(key, entity_id).filter(all_not_null(key))
    table.append(records.groupBy(key).agg(*latest_values), batch=0)
    return Lookup(table.read(), [key])
