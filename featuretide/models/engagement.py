"""Downstream ranking model that predicts the probability that an event is a like or a share."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, log, when

from featuretide.functions.columns import all_not_null, record
from featuretide.functions.measures import is_reaction
from featuretide.functions.numbers import null_to_false, or_zero
from featuretide.functions.times import instant
from featuretide.models.artifacts import report_quality, save_table
from featuretide.operators.features import (
    FEATURES,
    compare_expanded_events,
    aggregate_expanded_events,
)
from featuretide.operators.lookup import Lookup
from featuretide.operators.serving import features_as_of
from featuretide.operators.watermarks import (
    assign_watermarks,
    with_window_status_from_watermark,
)
from featuretide.session import stored
from featuretide.settings import DEFAULTS, FeatureSettings

INPUT_FEATURES = [feature.label for feature in FEATURES]
OFFLINE, ONLINE = "batch", "stream"

# Dwell times are smoothly bounded because some producers send invalid values; this one maps to 0.5.
TYPICAL_DWELL_MS = 3_000


def build_examples(
    events: DataFrame,
    categories: Lookup,
    sources: list[str],
    output: str,
    settings: FeatureSettings,
) -> DataFrame:
    """Write one example, labelled ``engaged``, per raw event that has a timestamp, user and item.

    Its ``<source>_<feature>`` inputs come from the latest windows closed by the event's watermark.
    This prevents leakage from the event itself or from data that was not final when it arrived.
    """
    required_cols = ["arrival_seq", "user_id", "content_id", "event_time"]
    watermarked = assign_watermarks(events, settings.delay)
    watermarked = stored(
        watermarked.select(*required_cols, "event_type", "dwell_time_ms", "watermark"),
        "marked",
    )

    def compare_batch_and_stream(expanded: DataFrame) -> DataFrame:
        return compare_expanded_events(
            with_window_status_from_watermark(expanded, watermarked, settings.delay)
        )

    windows = aggregate_expanded_events(
        watermarked, categories, settings, compare_batch_and_stream
    ).filter("closed")
    value_cols = [f"{source}_value" for source in sources]
    history = save_table(
        windows.select("entity_id", "window_end", "stream_events", *value_cols),
        f"{output}/windows",
    )
    labelled_events = watermarked.filter(all_not_null("user_id", "content_id")).select(
        *required_cols,
        null_to_false(is_reaction()).alias("engaged"),
        coalesce("watermark", instant(datetime.min)).alias("watermark"),
    )
    has_row = {OFFLINE: lit(True), ONLINE: col("stream_events") > 0}
    version_structs = {
        s: when(has_row[s], record(end="window_end", value=f"{s}_value"))
        for s in sources
    }
    with_features = features_as_of(
        labelled_events,
        categories,
        history,
        "watermark",
        "window_end",
        keep="value",
        **version_structs,
    )
    feature_cols = [f"{source}_{name}" for source in sources for name in INPUT_FEATURES]
    examples = with_features.select(
        "arrival_seq", "event_time", "engaged", *feature_cols
    )
    return save_table(examples, f"{output}/examples")


def _build_feature_vector(source: str) -> Column:
    """Assemble one source's features, scaled for a linear model, with missing-value indicators."""
    clicks, dwell, engagement, affinity = feature_cols = [
        col(f"{source}_{name}") for name in INPUT_FEATURES
    ]
    bounded_dwell = dwell / (F.abs(dwell) + TYPICAL_DWELL_MS)
    scaled = [
        clicks,
        bounded_dwell,
        bounded_dwell**2,
        engagement / (engagement + 1),
        log(affinity),
    ]
    missing_flags = [value.isNull().cast("double") for value in feature_cols]
    return array_to_vector(array(*map(or_zero, scaled), *missing_flags))


def _fit_and_score(
    examples: DataFrame,
    split: datetime,
    output: str,
    training_source: str,
    **scoring_sources: str,
) -> DataFrame:
    """Fit and save a model on the examples before the split, then reload it to score the rest."""
    is_before_split = col("event_time") < instant(split)
    training = examples.filter(is_before_split)
    scored = examples.filter(~is_before_split)
    if training.isEmpty():
        return scored.withColumns({name: lit(0.5) for name in scoring_sources})

    labelled = training.select(
        _build_feature_vector(training_source).alias("features"),
        col("engaged").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-5
    )
    estimator.fit(labelled).save(f"{output}/model")
    model = LogisticRegressionModel.load(f"{output}/model")
    for name, source in scoring_sources.items():
        probability = vector_to_array(col("probability"))[1].alias(name)
        scored = model.transform(
            scored.withColumn("features", _build_feature_vector(source))
        ).select(*scored.columns, probability)
    return save_table(scored, f"{output}/scores")


def _area_under_roc(scored: DataFrame, probability_col: str) -> float:
    labelled = scored.select(
        probability_col, col("engaged").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled
    )


def train_ranking(
    events: DataFrame,
    categories: Lookup,
    split: datetime,
    output: str,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Train on streaming features before the split and score the remaining events.

    If there are no training examples, no model is fitted and every event gets a probability of 0.5.
    """
    examples = build_examples(events, categories, [ONLINE], output, settings)
    scored = _fit_and_score(examples, split, output, ONLINE, probability=ONLINE)
    means = scored.agg(avg(col("engaged").cast("int")), avg("probability"))
    engagement_rate, mean_probability = means.first()
    report_quality(
        events.sparkSession,
        output,
        area_under_roc=_area_under_roc(scored, "probability"),
        engaged_share=engagement_rate,
        mean_probability=mean_probability,
    )
    feature_cols = [col(f"{ONLINE}_{name}").alias(name) for name in INPUT_FEATURES]
    return scored.select("arrival_seq", *feature_cols, "engaged", "probability")


def measure_skew_gap(
    events: DataFrame,
    categories: Lookup,
    split: datetime,
    output: str,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Train on batch features and score later events with both batch and streaming features."""
    examples = build_examples(events, categories, [OFFLINE, ONLINE], output, settings)
    scored = _fit_and_score(
        examples,
        split,
        output,
        OFFLINE,
        offline_probability=OFFLINE,
        online_probability=ONLINE,
    )
    offline_auc = _area_under_roc(scored, "offline_probability")
    online_auc = _area_under_roc(scored, "online_probability")
    report_quality(
        events.sparkSession,
        output,
        offline_area_under_roc=offline_auc,
        online_area_under_roc=online_auc,
        gap=offline_auc - online_auc,
    )
    mismatches = [
        ~col(f"{OFFLINE}_{name}").eqNullSafe(col(f"{ONLINE}_{name}"))
        for name in INPUT_FEATURES
    ]
    return scored.select(
        "arrival_seq",
        "engaged",
        reduce(or_, mismatches).alias("inputs_differ"),
        "offline_probability",
        "online_probability",
    )
