"""Training runs. Each saves its model to a new scratch directory and returns its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featuretide.models import behaviour, engagement
from featuretide.models.propagation import propagate_categories
from featuretide.models.recommendations import recommend
from featuretide.operators.metadata import with_category
from featuretide.plans.inputs import LAST_MIDNIGHT, Inputs
from featuretide.session import new_scratch_path


def unknown_category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing content categories by label propagation over user-item interactions."""
    inputs = Inputs(spark, data_dir)
    return propagate_categories(
        with_category(inputs.read("user_events"), inputs.categories)
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four behaviour types by their clicks, reactions and dwell times."""
    events = Inputs(spark, data_dir).read("user_events")
    return behaviour.cluster_users(events, new_scratch_path(spark, "clusters"))


def user_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manual labels and predict each active user's behaviour type."""
    inputs = Inputs(spark, data_dir)
    output = new_scratch_path(spark, "user-types")
    return behaviour.classify_users(
        inputs.read("user_events"), inputs.read("user_labels"), output
    )


def engagement_model(
    spark: SparkSession, data_dir: str, split: datetime = LAST_MIDNIGHT
) -> DataFrame:
    """Train the ranking model on replayed features, and score the events after the split."""
    inputs = Inputs(spark, data_dir)
    output = new_scratch_path(spark, "ranking")
    return engagement.train_ranking(
        inputs.read("user_events"), inputs.categories, split, output
    )


def model_skew_gap(
    spark: SparkSession, data_dir: str, split: datetime = LAST_MIDNIGHT
) -> DataFrame:
    """Measure training-serving skew by scoring a batch-trained model on batch and stream features."""
    inputs = Inputs(spark, data_dir)
    output = new_scratch_path(spark, "skew-gap")
    return engagement.measure_skew_gap(
        inputs.read("user_events"), inputs.categories, split, output
    )


def content_recommendations(
    spark: SparkSession, data_dir: str, split: datetime = LAST_MIDNIGHT
) -> DataFrame:
    """Recommend ten items per user, excluding items they have already interacted with."""
    events = Inputs(spark, data_dir).timed_events()
    return recommend(events, split, new_scratch_path(spark, "recommendations"))
