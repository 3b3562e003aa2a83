"""Identify user behaviour types by clustering or by training a classifier on manual labels."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    lit,
    log,
    log1p,
    log2,
    posexplode,
    right,
    stddev_pop,
    when,
)

from featuretide.functions.columns import create_literal_df, all_not_null, record
from featuretide.functions.measures import EVENT_TYPES, is_click, is_reaction
from featuretide.models.artifacts import report_quality, save_table
from featuretide.session import materialize

TRAITS = ("click_rate", "reaction_rate", "log_dwell")

# Dwell times are bucketed in steps of 0.5 on a log2 scale, covering every positive 32-bit integer.
DWELL_BANDS = range(62)

# Above roughly this many events, a user's weight grows logarithmically, so that a bot can't
# dominate its class.
TYPICAL_EVENTS = 50

HOLDOUT_SUFFIXES = ("0", "1", "2")


def build_behaviour_profiles(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute features for users with at least ``min_events`` events and a positive dwell time."""
    profiles = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            (count_if(is_click()) / count("*")).alias("click_rate"),
            (count_if(is_reaction()) / count("*")).alias("reaction_rate"),
            avg(log("dwell_time_ms")).alias("log_dwell"),
        )
    )
    has_enough_data = (col("events") >= min_events) & col("log_dwell").isNotNull()
    return profiles.filter(has_enough_data).drop("events")


def cluster_users(
    events: DataFrame, output: str, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster users with k-means on their standardized behaviour features.

    Selects the lowest-cost model from ``num_runs`` seeded runs. Writes its centres to
    ``output/centres`` and each feature's mean and standard deviation to ``output/scaling``. If all
    users have identical features, they form a single cluster.
    """
    # K-means initialization depends on partitioning and row order; fix both for reproducibility.
    profiles = (
        build_behaviour_profiles(events)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    profiles = materialize(profiles)
    moments = [
        record(mean=avg(name), spread=stddev_pop(name)).alias(name) for name in TRAITS
    ]
    scaling = save_table(profiles.agg(*moments), f"{output}/scaling").first()
    standardized = [
        (col(feature) - stats.mean) / stats.spread if stats.spread else lit(0.0)
        for feature, stats in zip(TRAITS, scaling)
    ]
    points = profiles.withColumn("features", array_to_vector(array(*standardized)))
    if any(stats.spread for stats in scaling):
        kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-3, predictionCol="cluster")
        models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in range(num_runs)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        clustered = best.transform(points)
        centres = [c.tolist() for c in best.clusterCenters()]
    else:
        clustered = points.withColumn("cluster", lit(0))
        centres = [[0.0] * len(TRAITS)]
    indexed_centres = posexplode(lit(centres)).alias("cluster", "centre")
    save_table(
        create_literal_df(events.sparkSession, indexed_centres), f"{output}/centres"
    )
    return clustered.drop("features")


def resolve_known_types(labels: DataFrame) -> DataFrame:
    """Return each labelled user's ``known_type``, which is null unless their labels agree."""
    unanimous_type = when(F.min("user_type") == F.max("user_type"), F.min("user_type"))
    return labels.groupBy("user_id").agg(unanimous_type.alias("known_type"))


def build_type_profiles(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the mean event-type rates and typical dwell time for each labelled user type.

    Users are weighted equally, so that a bot can't dominate its type. The typical dwell time is
    a geometric mean, which is robust to a few outliers.
    """
    rates = {
        f"{event_type}_rate": count_if(col("event_type") == event_type) / count("*")
        for event_type in EVENT_TYPES
    }
    users = events.groupBy("user_id").agg(
        count("*").alias("events"),
        avg(log("dwell_time_ms")).alias("log_dwell"),
        *[rate.alias(name) for name, rate in rates.items()],
    )
    return (
        users.join(resolve_known_types(labels).dropna(), "user_id")
        .groupBy(col("known_type").alias("user_type"))
        .agg(
            count("*").alias("users"),
            F.sum("events").alias("events"),
            *[avg(name).alias(name) for name in rates],
            exp(avg("log_dwell")).alias("typical_dwell_ms"),
        )
    )


def _build_labelled_users(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each active user's events by type and dwell bucket, and attach their label if known."""
    dwell_bucket = floor(log2("dwell_time_ms") * 2)
    counts = [count_if(col("event_type") == event_type) for event_type in EVENT_TYPES]
    counts += [count_if(col("band") == index) for index in DWELL_BANDS]
    users = (
        events.filter(all_not_null("user_id"))
        .withColumn("band", when(col("dwell_time_ms") > 0, dwell_bucket))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            array_to_vector(array(*counts)).alias("features"),
        )
    )
    id_suffix = right("user_id", lit(1))
    is_holdout = col("known_type").isNotNull() & id_suffix.isin(*HOLDOUT_SUFFIXES)
    return users.join(resolve_known_types(labels), "user_id", "left").withColumn(
        "held_out", is_holdout
    )


def classify_users(events: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train a classifier on the labels and predict a behaviour type for every active user.

    The model is multinomial naive Bayes: it is fitted in one pass, and its confidence grows with
    a user's event count. Labelled users whose id ends in one of ``HOLDOUT_SUFFIXES`` are excluded
    from training and used to measure accuracy.
    """
    users = materialize(_build_labelled_users(events, labels))
    training = users.filter(col("known_type").isNotNull() & ~col("held_out"))
    if training.isEmpty():
        defaults = {"predicted_type": lit(None).cast("string"), "confidence": lit(0.0)}
        return users.withColumns(defaults).drop("features")

    indexer = StringIndexer(
        inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(training)
    activity = col("events") / TYPICAL_EVENTS
    weight = log1p(activity) / activity
    weighted = indexer.transform(training).withColumn("weight", weight)
    model = NaiveBayes(weightCol="weight").fit(weighted)
    indexer.save(f"{output}/types")
    model.save(f"{output}/model")

    predictions = predict_types(users, output)
    is_correct = (col("predicted_type") == col("known_type")).cast("int")
    holdout_count, accuracy = (
        predictions.filter("held_out").agg(count("*"), avg(is_correct)).first()
    )
    report_quality(
        events.sparkSession, output, held_out_users=holdout_count, accuracy=accuracy
    )
    return predictions.drop("features")


def predict_types(users: DataFrame, output: str) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` using the model saved in ``output``."""
    type_names = StringIndexerModel.load(f"{output}/types").labels
    scored = NaiveBayesModel.load(f"{output}/model").transform(users)
    return scored.select(
        *users.columns,
        get(lit(type_names), col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
