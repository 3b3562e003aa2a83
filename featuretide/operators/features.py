"""The four feature definitions shared by backfills, replays and the live stream.

Each event is expanded into groups by user, by user and category, and by content. A single
aggregation computes the counters for all groups, and each feature is a formula over those counters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    lit,
    max_by,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from featuretide.functions.columns import explode_records, all_not_null, record
from featuretide.functions.measures import TOTALS, Measures
from featuretide.functions.times import floor_time, add_seconds
from featuretide.operators.lookup import Lookup
from featuretide.operators.metadata import with_category
from featuretide.operators.watermarks import (
    is_emitted,
    make_window_status_transform,
    with_window_status,
)
from featuretide.operators.windows import (
    aggregate_per_window,
    as_event_window,
    window_bounds,
    window_ends,
)
from featuretide.session import max_rows_per_task, required_task_count
from featuretide.settings import DEFAULTS, FeatureSettings, Windowing

SHARD, SHARDS_PER_TASK = "_shard", 64

# Approximate rows sampled per task, and the fraction of a task's row limit that marks a key as skewed.
PROBES_PER_TASK, BUSY_SHARE = 2**10, 1 / 8

# Skewed keys are sharded into time buckets of this many window lengths, so few events span two.
WINDOWS_PER_SPAN = 4


class Scope(IntEnum):
    """The entity type that a feature describes."""

    USER = 0
    USER_CATEGORY = 1
    CONTENT = 2

    def subject(self) -> Column:
        """Return an event's grouping key for this scope, or null if the id is missing."""
        if self is Scope.USER_CATEGORY:
            return concat("user_id", lit(":"), "category")
        return col("user_id" if self is Scope.USER else "content_id")

    def windowing(self, settings: FeatureSettings) -> Windowing:
        return (
            settings.content_window if self is Scope.CONTENT else settings.user_window
        )

    def holder(self) -> Scope:
        """Return the scope to partition events by. User-category pairs are partitioned by user."""
        return Scope.CONTENT if self is Scope.CONTENT else Scope.USER

    def features(self) -> list[Feature]:
        return [feature for feature in FEATURES if feature.scope is self]


@dataclass(frozen=True)
class Feature:
    """A formula over one scope's counters, stored under ``<subject>:<label>``."""

    name: str
    label: str
    scope: Scope
    formula: Callable[[Measures], Column]
    is_whole: bool = False

    @property
    def suffix(self) -> str:
        return f":{self.label}"

    def key(self) -> Column:
        """Return the ``entity_id`` that an event contributes to, or null if the id is missing."""
        return concat(self.scope.subject(), lit(self.suffix))

    def owns_key(self) -> Column:
        return col("entity_id").endswith(self.suffix)

    def subject_of_key(self) -> Column:
        """Return ``entity_id`` without its suffix, or null if it belongs to another feature."""
        length = F.length("entity_id") - len(self.suffix)
        return when(self.owns_key(), left("entity_id", length))


# Feature store consumers depend on these names and key labels. The two differ only for affinity.
CLICK_RATE = Feature("click_rate", "click_rate", Scope.USER, Measures.click_rate)
AVG_DWELL_TIME = Feature(
    "avg_dwell_time",
    "avg_dwell_time",
    Scope.USER,
    Measures.avg_dwell_time,
    is_whole=True,
)
ENGAGEMENT_RATE = Feature(
    "engagement_rate", "engagement_rate", Scope.CONTENT, Measures.engagement_rate
)
CATEGORY_AFFINITY = Feature(
    "category_affinity_score",
    "category_affinity",
    Scope.USER_CATEGORY,
    Measures.affinity,
    is_whole=True,
)
FEATURES = (CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE, CATEGORY_AFFINITY)
FEATURE_NAMES = [feature.name for feature in FEATURES]

FEATURE_ROW_SCHEMA = (
    "entity_id string, window_start timestamp, window_end timestamp, "
    "feature_name string, value double, computed_at string"
)
SUBJECT_KEYS = ["scope", "subject"]
GROUP = [*SUBJECT_KEYS, "window"]
IN_BATCH = Measures("batch_")
IN_STREAM = Measures("stream_")


def expand_events(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings,
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Explode each timestamped event into one row per ``scope``, ``subject`` and ``window``.

    A single generator produces all rows, so the events are scanned once. ``categories`` may be
    ``None`` if the events already have a ``category`` column.
    """
    key_structs = _group_key_structs(settings, features)
    expanded = _with_category_if_needed(events, categories, features).select(
        *events.columns, explode_records(*key_structs)
    )
    return as_event_window(expanded.filter(all_not_null("window.end")))


def _with_category_if_needed(
    events: DataFrame,
    categories: Lookup | None,
    features: Sequence[Feature],
    estimated_rows: float = 0,
) -> DataFrame:
    needs_join = categories is not None and any(
        f.scope is Scope.USER_CATEGORY for f in features
    )
    return (
        with_category(events.drop("category"), categories, estimated_rows)
        if needs_join
        else events
    )


def _group_key_structs(
    settings: FeatureSettings, features: Sequence[Feature]
) -> list[Column]:
    return [
        record(
            window=record(
                start=add_seconds(end, -scope.windowing(settings).size), end=end
            ),
            scope=lit(scope.value),
            subject=scope.subject(),
        )
        for scope in sorted({feature.scope for feature in features})
        for end in window_ends("event_time", scope.windowing(settings))
    ]


def aggregate_expanded_events(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings,
    aggregate: Callable[[DataFrame], DataFrame],
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``group_keys``, to the output of ``expand_events``.

    Groups outnumber events, so map-side aggregation would hold many times the input split in
    memory. Above ``max_rows_per_task``, events are instead repartitioned across as many tasks as
    needed and expanded after the shuffle. A task writing to hundreds of partitions buffers all its
    output, so users and items each get their own scan and shuffle, with about one narrow row per
    event. Skewed keys are sharded by time bucket. Hot keys, which exceed the row limit within a
    single bucket, are pre-aggregated before the shuffle.
    """
    parts = _iter_expanded_parts(events, categories, settings, features)
    return reduce(
        DataFrame.unionByName,
        [aggregate(expanded).drop(SHARD) for expanded, _ in parts],
    )


def _iter_expanded_parts(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings,
    features: Sequence[Feature],
) -> Iterator[tuple[DataFrame, Sequence[Feature]]]:
    """Yield the output of ``expand_events`` in parts with disjoint groups, each with its features."""
    loads = _estimate_loads(events, settings, features)
    if sum(load.rows for load in loads.values()) <= max_rows_per_task(
        events.sparkSession
    ):
        yield expand_events(events, categories, settings, features), features
        return
    for partition_scope in sorted({feature.scope.holder() for feature in features}):
        part_features = [
            feature for feature in features if feature.scope.holder() is partition_scope
        ]
        load = loads.get(partition_scope, _LoadEstimate())
        enriched = _with_category_if_needed(
            events,
            categories,
            part_features,
            load.rows / len(_group_key_structs(settings, part_features)),
        )
        yield _expand_sharded_events(
            enriched, settings, part_features, load
        ), part_features
        if load.crowded:
            yield _expand_hot_key_events(
                enriched, settings, part_features, load
            ), part_features


def _expand_sharded_events(
    events: DataFrame,
    settings: FeatureSettings,
    features: Sequence[Feature],
    load: _LoadEstimate,
) -> DataFrame:
    """Repartition by shard and expand, excluding hot keys. Features must share a partition scope."""
    partition_scope = features[0].scope.holder()
    windowing = partition_scope.windowing(settings)
    num_tasks = required_task_count(events.sparkSession, load.rows)

    def compute_shard(key: Column, window_end: Column) -> Column:
        key_hash = load.owner(key)
        is_skewed = key_hash.isin(*load.busy)
        if load.is_prefixed and partition_scope is Scope.USER:
            # Estimates ignore categories, so the load of a key containing part of one is unknown.
            is_skewed |= key.contains(":")
        shard_hash = when(
            is_skewed, xxhash64(key_hash, _time_bucket(window_end, windowing))
        ).otherwise(key_hash)
        return when(
            ~load.is_crowded(key), pmod(shard_hash, lit(num_tasks * SHARDS_PER_TASK))
        )

    ends = window_ends("event_time", windowing)
    shards = [
        compute_shard(key, end)
        for key in _event_partition_keys(features)
        for end in ends
    ]
    replicated = events.withColumn(SHARD, explode(array_distinct(array(*shards))))
    sharded = replicated.filter(all_not_null(SHARD)).repartition(num_tasks, SHARD)
    matches_shard = compute_shard(_expanded_partition_key(), col("window.end")) == col(
        SHARD
    )
    return expand_events(sharded, None, settings, features).filter(matches_shard)


def _expand_hot_key_events(
    events: DataFrame,
    settings: FeatureSettings,
    features: Sequence[Feature],
    load: _LoadEstimate,
) -> DataFrame:
    """Return the expanded rows for the hot keys that ``_expand_sharded_events`` excludes."""
    hot_key_events = events.filter(
        reduce(or_, map(load.is_crowded, _event_partition_keys(features)))
    )
    return expand_events(hot_key_events, None, settings, features).filter(
        load.is_crowded(_expanded_partition_key())
    )


def group_keys(filed: DataFrame, keys: Sequence[str] = GROUP) -> list[str]:
    """Return the grouping keys, plus the shard column if present so Spark avoids another shuffle."""
    return [*keys, SHARD] if SHARD in filed.columns else list(keys)


def _partition_key(scope: Column, subject: Column) -> Column:
    """Return a subject's partition key: its user or item id.

    User ``a:b`` with category ``c`` and user ``a`` with category ``b:c`` are the same subject, so
    user-category subjects are always split at the last colon.
    """
    suffix_length = F.length(substring_index(subject, ":", -1)) + 1
    user_id = left(subject, F.length(subject) - suffix_length)
    return when(scope == Scope.USER_CATEGORY.value, user_id).otherwise(subject)


def _event_partition_keys(features: Sequence[Feature]) -> list[Column]:
    return [
        _partition_key(lit(s.value), s.subject())
        for s in sorted({f.scope for f in features})
    ]


def _expanded_partition_key() -> Column:
    return _partition_key(col("scope"), col("subject"))


def _time_bucket(window_end: Column, windowing: Windowing) -> Column:
    return floor_time(window_end, WINDOWS_PER_SPAN * windowing.size)


@dataclass(frozen=True)
class _LoadEstimate:
    """A partition scope's estimated expanded row count and its skewed and hot keys.

    ``busy`` holds the hashes of skewed keys and ``crowded`` those of hot keys. ``is_prefixed`` is
    true if many rows have ids like ``user:17``. Otherwise keys are truncated at the first colon,
    so an event whose category contains a colon is still shuffled only once.
    """

    rows: float = 0
    busy: Sequence[int] = ()
    crowded: Sequence[int] = ()
    is_prefixed: bool = False

    def owner(self, key: Column) -> Column:
        return xxhash64(key if self.is_prefixed else substring_index(key, ":", 1))

    def is_crowded(self, key: Column) -> Column:
        return self.owner(key).isin(*self.crowded)


def _estimate_loads(
    events: DataFrame, settings: FeatureSettings, features: Sequence[Feature]
) -> dict[Scope, _LoadEstimate]:
    """Estimate the load of each partition scope from a single sample of the events."""
    max_rows = max_rows_per_task(events.sparkSession)
    fraction = min(PROBES_PER_TASK / max_rows, 1.0)
    sample = events.sample(fraction, seed=0).withColumn("category", lit(""))
    time_buckets = array(
        *[_time_bucket(col("window.end"), s.windowing(settings)) for s in Scope]
    )
    by_bucket = expand_events(sample, None, settings, features).groupBy(
        get(lit([scope.holder().value for scope in Scope]), "scope").alias("holder"),
        xxhash64(_expanded_partition_key()).alias("owner"),
        _expanded_partition_key().contains(":").alias("prefixed"),
        get(time_buckets, "scope").alias("stretch"),
    )
    bucket_sizes = by_bucket.agg((count("*") / fraction).alias("size")).groupBy(
        "holder", "owner", "prefixed"
    )
    key_stats = bucket_sizes.agg(
        F.sum("size").alias("all"), F.max("size").alias("most")
    )
    scope_stats = key_stats.groupBy("holder").agg(
        F.sum("all"),
        collect_list(when(col("all") > BUSY_SHARE * max_rows, col("owner"))),
        collect_list(when(col("most") > max_rows, col("owner"))),
        F.sum(when(col("prefixed"), col("all")).otherwise(0)) > BUSY_SHARE * max_rows,
    )
    return {
        Scope(scope_id): _LoadEstimate(*load)
        for scope_id, *load in scope_stats.collect()
    }


def to_feature_rows(
    groups: DataFrame, *measure_sets: Measures, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Explode each group into one row per feature in its scope.

    Each measure set contributes its own ``value`` and ``computed_at``. Groups with a null subject
    are dropped only here, after a generator. An earlier filter would be pushed below the streaming
    watermark, which events without an id must also advance.
    """
    timestamped = groups.withColumns(
        {f"{m.prefix}computed_at": m.computed_at() for m in measure_sets}
    )
    by_scope: dict[Scope, list[Column]] = {}
    for feature in features:
        row = record(
            entity_id=concat("subject", lit(feature.suffix)),
            feature_name=lit(feature.name),
            **{
                f"{m.prefix}value": feature.formula(m).cast("double")
                for m in measure_sets
            },
        )
        by_scope.setdefault(feature.scope, []).append(row)
    row_arrays = [
        when(col("scope") == s.value, array(*rows)) for s, rows in by_scope.items()
    ]
    exploded = timestamped.select("*", *window_bounds(), inline(coalesce(*row_arrays)))
    return exploded.filter(all_not_null("entity_id"))


def count_groups(filed: DataFrame) -> DataFrame:
    """Compute ``TOTALS`` for each group in the output of ``expand_events``."""
    return aggregate_per_window(
        filed, group_keys(filed, SUBJECT_KEYS), TOTALS.aggregates()
    )


def latest_groups(groups: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each subject's latest window, plus aggregates over all its windows.

    At this stage the counters are all numeric, so Spark can use hash aggregation. Feature rows
    contain strings and would require sort-based aggregation.
    """
    counters = [name for name in groups.columns if name not in GROUP]
    return groups.groupBy(*SUBJECT_KEYS).agg(
        record(start=F.max("window.start"), end=F.max("window.end")).alias("window"),
        *[max_by(name, "window.end").alias(name) for name in counters],
        *[expr.alias(name) for name, expr in aggregates.items()],
    )


def features_from_groups(groups: DataFrame) -> DataFrame:
    """Convert aggregated groups to rows matching ``FEATURE_ROW_SCHEMA``."""
    return to_feature_rows(groups, TOTALS).select(
        "entity_id",
        "window_start",
        "window_end",
        "feature_name",
        "value",
        "computed_at",
    )


def expand_arrivals(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings,
    features: Sequence[Feature] = FEATURES,
    log: DataFrame | None = None,
) -> DataFrame:
    """Like ``expand_events``, but add each row's watermark status; see ``with_window_status``.

    If the events are a subset of ``log``, the watermark is computed over the full log.
    """
    expanded = expand_events(events, categories, settings, features)
    return with_window_status(
        expanded, events if log is None else log, settings.windowings, settings.delay
    )


def aggregate_arrivals(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings,
    aggregate: Callable[[DataFrame], DataFrame],
    features: Sequence[Feature] = FEATURES,
    log: DataFrame | None = None,
) -> DataFrame:
    """Like ``aggregate_expanded_events``, but for the output of ``expand_arrivals``."""
    add_status = make_window_status_transform(
        events if log is None else log, settings.windowings, settings.delay
    )
    return aggregate_expanded_events(
        events, categories, settings, lambda rows: aggregate(add_status(rows)), features
    )


def _count_emitted(filed: DataFrame) -> DataFrame:
    return count_groups(filed.filter(is_emitted()))


def compute_features(
    events: DataFrame,
    categories: Lookup,
    settings: FeatureSettings = DEFAULTS,
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Compute features over all timestamped events, including late arrivals."""
    return features_from_groups(
        aggregate_expanded_events(events, categories, settings, count_groups, features)
    )


def replay_features(
    events: DataFrame,
    categories: Lookup,
    settings: FeatureSettings = DEFAULTS,
    log: DataFrame | None = None,
) -> DataFrame:
    """Reproduce the streaming output for these events: closed windows only, without late events."""
    return features_from_groups(
        aggregate_arrivals(events, categories, settings, _count_emitted, log=log)
    )


def replay_latest(
    events: DataFrame, categories: Lookup, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Return the latest ``replay_features`` row per key, as the store serves it after ingestion."""
    return features_from_groups(
        latest_groups(aggregate_arrivals(events, categories, settings, _count_emitted))
    )


def compare_features(
    events: DataFrame,
    categories: Lookup | None,
    settings: FeatureSettings = DEFAULTS,
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Compute batch and streaming results side by side in one aggregation, without a join.

    Each side has prefixed ``value``, ``events`` and ``computed_at`` columns. A streaming result
    exists only where ``stream_events`` is positive; ``closed`` marks closed windows. Each group
    holds every counter twice, so users and items keep only the counters their own features need.
    """
    add_status = make_window_status_transform(
        events, settings.windowings, settings.delay
    )
    parts = _iter_expanded_parts(events, categories, settings, features)
    return reduce(
        DataFrame.unionByName,
        [
            compare_expanded_events(add_status(expanded), part_features)
            for expanded, part_features in parts
        ],
    )


def compare_expanded_events(
    filed: DataFrame, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Like ``compare_features``, but for expanded events that have ``on_time`` and ``closed``."""
    agg_exprs = [*IN_BATCH.aggregates(), *IN_STREAM.aggregates(is_emitted())]
    groups = filed.groupBy(*group_keys(filed), "closed").agg(*agg_exprs)
    return to_feature_rows(groups, IN_BATCH, IN_STREAM, features=features).select(
        "entity_id",
        "window_start",
        "window_end",
        "feature_name",
        "closed",
        "batch_value",
        "batch_events",
        "batch_computed_at",
        when(IN_STREAM["events"] > 0, IN_STREAM["value"]).alias("stream_value"),
        "stream_events",
        "stream_computed_at",
    )


def feature_names_in_scope() -> Column:
    """Return the feature names for a row's ``scope``."""
    return get(
        lit([[feature.name for feature in s.features()] for s in Scope]), "scope"
    )


def is_integer_feature() -> Column:
    return col("feature_name").isin(
        [feature.name for feature in FEATURES if feature.is_whole]
    )


def with_value_text(features: DataFrame) -> DataFrame:
    """Add ``feature_value`` in the store's string format: ``3`` for a count, not ``3.0``."""
    value = col("value")
    integer_text = when(is_integer_feature(), value.cast("long").cast("string"))
    return features.withColumn(
        "feature_value", integer_text.otherwise(value.cast("string"))
    )
