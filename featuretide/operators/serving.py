"""Point-in-time lookups of the feature values available when an event arrived."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    struct,
    substring_index,
    when,
)

from featuretide.operators.as_of import (
    OWNER,
    multi_key_as_of_join,
    plan_timeline_blocks,
)
from featuretide.operators.features import FEATURES, Scope
from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import with_category


def features_as_of(
    events: DataFrame,
    categories: Lookup,
    history: DataFrame,
    lookup_time_col: str,
    valid_from_col: str,
    keep: str | None = None,
    **ranked_structs: Column,
) -> DataFrame:
    """As-of join each event's four feature keys to a history keyed by ``entity_id``.

    Adds a ``<name>_<label>`` column for each ranked struct and feature; see ``as_of_join``. Events
    are shuffled once by item and once by user, and each join adds that entity's values. If ``keep``
    is set, only that field of each struct is carried forward and returned.
    """
    # Every subject starts with a user or item id, so all three scopes can share one set of blocks.
    ids = array(*[_subject_id_prefix(col(name)) for name in ("user_id", "content_id")])
    blocks = plan_timeline_blocks(
        events.select(explode(ids).alias(OWNER), lookup_time_col),
        history.select(
            _subject_id_prefix(col("entity_id")).alias(OWNER), valid_from_col
        ),
        OWNER,
        lookup_time_col,
        valid_from_col,
    )
    events = with_category(events, categories)
    for scopes in ([Scope.CONTENT], [Scope.USER_CATEGORY, Scope.USER]):
        versions, cols_by_key = history, {}
        for scope in scopes:
            join_key = f"subject_{scope.value}"
            cols_by_key[join_key] = {
                f"{name}_{feature.label}": when(feature.owns_key(), value)
                for name, value in ranked_structs.items()
                for feature in scope.features()
            }
            subject = coalesce(
                *[feature.subject_of_key() for feature in scope.features()]
            )
            versions = versions.withColumn(join_key, subject)
            events = events.withColumn(join_key, scope.subject())
        events = multi_key_as_of_join(
            events,
            versions,
            cols_by_key,
            lookup_time_col,
            valid_from_col,
            blocks,
            _subject_id_prefix,
        )
        if keep:
            events = events.withColumns(
                {n: col(n)[keep] for n in chain(*cols_by_key.values())}
            )
        events = events.drop(*cols_by_key)
    return events


def _subject_id_prefix(subject: Column) -> Column:
    return substring_index(subject, ":", 1)


def served_features(
    events: DataFrame, categories: Lookup, feature_log: DataFrame
) -> DataFrame:
    """Return the four stored values as of each event's arrival, with the hit count in ``found``."""
    record_struct = struct("log_offset", "feature_value")
    time_col = "received_at"
    served = features_as_of(
        events, categories, feature_log, time_col, time_col, stored=record_struct
    )
    records = {feature.label: col(f"stored_{feature.label}") for feature in FEATURES}
    return served.select(
        "arrival_seq",
        *[record["feature_value"].alias(label) for label, record in records.items()],
        sum(record.isNotNull().cast("int") for record in records.values()).alias(
            "found"
        ),
    )
