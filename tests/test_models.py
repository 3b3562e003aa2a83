"""Tests for the models, using brute-force results where possible and held-out data otherwise."""

from __future__ import annotations

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from featuretide.models.behaviour import classify_users, cluster_users
from featuretide.models.recommendations import (
    RecommenderSettings,
    fit_recommender,
    assign_user_segments,
    recommend,
)
from featuretide.plans import inputs_sql, models
from featuretide.plans.inputs import LAST_MIDNIGHT, Inputs
from featuretide.plans.inputs_sql import INPUT_CTES
from tests.awkward import EDGE_CASE_TABLES
from tests.comparison import assert_same, records, run_sql, to_sorted_tuples
from tests.rows import at, event, frame

pytestmark = pytest.mark.overlapping

NON_NULL_IDS_FILTER = "user_id IS NOT NULL AND content_id IS NOT NULL"
MODEL_INPUTS = {
    "click_rate": "user_id",
    "avg_dwell_time": "user_id",
    "engagement_rate": "content_id",
    "category_affinity": "user_id || ':' || category",
}


def examples_sql(feature_table: str) -> str:
    """Build SQL for test examples, using the latest feature windows closed by each watermark."""
    feature_exprs = [
        f"""(SELECT arg_max_null(value, window_end) FROM {feature_table}
            WHERE entity_id = {key_expr} || ':{name}' AND window_end <= watermark) AS {name}"""
        for name, key_expr in MODEL_INPUTS.items()
    ]
    return f"""{inputs_sql.with_features()}
        SELECT arrival_seq, {", ".join(feature_exprs)},
            coalesce(event_type IN ('like', 'share'), false) AS engaged
        FROM arrivals WHERE {NON_NULL_IDS_FILTER} AND event_time >= TIMESTAMP '2025-03-12'"""


def area_under_roc(predictions: list[dict], score_col: str) -> float:
    pdf = pd.DataFrame(predictions)
    positive_ranks = pdf[score_col].rank()[pdf.engaged]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~pdf.engaged
    ).sum()


def test_category_propagation_matches_brute_force(spark, awkward_data):
    sql = f"{INPUT_CTES} SELECT user_id, content_id, category FROM enriched WHERE {NON_NULL_IDS_FILTER}"
    events = to_sorted_tuples(run_sql(awkward_data, sql))

    def average_neighbour_weights(edges, weights) -> dict[str, Counter]:
        degrees = Counter(target for target, _ in edges)
        result = defaultdict(Counter)
        for target, source in edges:
            for category, weight in weights.get(source, {}).items():
                result[target][category] += weight / degrees[target]
        return result

    seed_weights = {
        item: {category: 1.0} for _, item, category in events if category != "Unknown"
    }
    inferred_weights = {}
    for _ in range(5):
        user_weights = average_neighbour_weights(
            [(user, item) for user, item, _ in events],
            {**seed_weights, **inferred_weights},
        )
        inferred_weights = average_neighbour_weights(
            [(item, user) for user, item, _ in events if item not in seed_weights],
            user_weights,
        )
    expected = {
        (item, name): w
        for item, weights in inferred_weights.items()
        for name, w in weights.items()
    }
    actual = to_sorted_tuples(models.unknown_category_propagation(spark, awkward_data))
    assert len(actual) == len(expected) > 0
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)


def test_clusters_are_compact_deterministic_and_saved(spark, medium_data, tmp_path):
    clustered_df = cluster_users(
        Inputs(spark, medium_data).read("user_events"), str(tmp_path)
    )
    assert_same(clustered_df, models.user_behaviour_clusters(spark, medium_data))
    matrix = np.array([row[1:] for row in to_sorted_tuples(clustered_df)])
    features = matrix[:, :3]
    cluster_ids = matrix[:, 3].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[cluster_ids == n].mean(axis=0) for n in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((scaled_features - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()
    saved_centroids = [
        centroid
        for _, centroid in to_sorted_tuples(spark.read.parquet(f"{tmp_path}/centres"))
    ]
    assert np.array(saved_centroids) == pytest.approx(centroids, abs=0.05)


def test_clustering_features_match_sql(spark, awkward_data):
    sql = f"""SELECT user_id, {inputs_sql.CLICK_RATE} AS click_rate,
            {inputs_sql.REACTIONS} / count(*) AS reaction_rate,
            avg(ln(if(dwell_time_ms > 0, dwell_time_ms, NULL))) AS log_dwell
        FROM user_events WHERE user_id IS NOT NULL GROUP BY ALL
        HAVING count(*) >= 10 AND log_dwell IS NOT NULL"""
    clustered_df = models.user_behaviour_clusters(spark, awkward_data)
    assert_same(clustered_df.drop("cluster"), run_sql(awkward_data, sql))


def test_identical_users_form_one_cluster(spark, tmp_path):
    events_df = frame(
        spark, "user_events", [event(n, at("10:00"), f"u{n % 2}") for n in range(20)]
    )
    clustered_df = cluster_users(events_df, str(tmp_path))
    assert to_sorted_tuples(clustered_df.select("user_id", "cluster")) == [
        ("u0", 0),
        ("u1", 0),
    ]


def test_classifier_meets_accuracy_threshold_on_held_out_users(spark, medium_data):
    predictions = records(models.user_type_classifier(spark, medium_data))
    is_correct = [
        row["predicted_type"] == row["known_type"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(is_correct) >= 40 and fmean(is_correct) >= 0.72
    assert all(0 <= row["confidence"] <= 1 for row in predictions)


def test_classifier_training_excludes_held_out_and_conflicting_labels(
    spark, awkward_data, tmp_path
):
    def classify(labels: list[tuple], run_name: str):
        events_df = Inputs(spark, awkward_data).read("user_events")
        return classify_users(
            events_df, frame(spark, "user_labels", labels), f"{tmp_path}/{run_name}"
        )

    all_labels_df = classify(EDGE_CASE_TABLES["user_labels"], "full")
    labelled_df = all_labels_df.dropna(subset="known_type").select(
        "user_id", "known_type", "held_out"
    )
    assert to_sorted_tuples(labelled_df) == [
        ("robot", "skimmer", False),
        ("u1", "drifter", True),
        ("u3", "lingerer", False),
    ]
    train_only_df = classify([("robot", "skimmer"), ("u3", "lingerer")], "bare")
    assert_same(
        all_labels_df.drop("known_type", "held_out"),
        train_only_df.drop("known_type", "held_out"),
    )
    assert {row["predicted_type"] for row in records(classify([], "none"))} == {None}


def test_ranking_features_use_latest_closed_stream_windows(spark, awkward_data):
    predictions_df = models.engagement_model(spark, awkward_data)
    assert_same(
        predictions_df.drop("probability"),
        run_sql(awkward_data, examples_sql("stream")),
    )
    distinct_predictions = set(
        to_sorted_tuples(predictions_df.select(*MODEL_INPUTS, "probability"))
    )
    assert len(distinct_predictions) == len({row[:-1] for row in distinct_predictions})
    assert all(0 < row[-1] < 1 for row in distinct_predictions)


def test_training_serving_skew_occurs_only_when_features_differ(spark, awkward_data):
    batch_rows = to_sorted_tuples(run_sql(awkward_data, examples_sql("batch")))
    stream_rows = to_sorted_tuples(run_sql(awkward_data, examples_sql("stream")))
    predictions = to_sorted_tuples(models.model_skew_gap(spark, awkward_data))
    assert [row[:3] for row in predictions] == [
        (b[0], b[-1], b != s) for b, s in zip(batch_rows, stream_rows)
    ]
    assert all(
        offline == online
        for _, _, features_differ, offline, online in predictions
        if not features_differ
    )
    assert any(offline != online for *_, offline, online in predictions)


def test_ranking_model_beats_chance_and_is_calibrated(spark, medium_data):
    predictions = records(models.engagement_model(spark, medium_data))
    assert area_under_roc(predictions, "probability") >= 0.55
    assert (
        abs(fmean(row["probability"] - row["engaged"] for row in predictions)) <= 0.05
    )


def test_offline_model_beats_chance_on_offline_and_online_features(spark, medium_data):
    predictions = records(models.model_skew_gap(spark, medium_data))
    assert area_under_roc(predictions, "offline_probability") >= 0.55
    assert area_under_roc(predictions, "online_probability") >= 0.55


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, folders, tmp_path, data
):
    data_dir = folders[data]
    sql = f"""{INPUT_CTES} SELECT user_id, content_id, min(event_time) < TIMESTAMP '2025-03-12'
        FROM timed WHERE {NON_NULL_IDS_FILTER} GROUP BY ALL"""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, item, is_train in to_sorted_tuples(run_sql(data_dir, sql)):
        (train_items if is_train else test_items)[user].add(item)
    user_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))

    events_df = Inputs(spark, data_dir).timed_events()
    recommendations = defaultdict(list)
    for user, *row in to_sorted_tuples(
        recommend(events_df, LAST_MIDNIGHT, str(tmp_path))
    ):
        recommendations[user].append(row)
    hits = popularity_hits = 0
    for user in train_items:
        unseen_items = [item for item in popular_items if item not in train_items[user]]
        rows = recommendations.pop(user, [])
        items, scores = {row[1] for row in rows}, [row[2] for row in rows]
        assert [row[0] for row in rows] == list(range(1, len(unseen_items[:10]) + 1))
        assert len(items) == len(rows) and items <= set(unseen_items)
        assert scores == sorted(scores, reverse=True)
        hits += len(items & test_items[user])
        popularity_hits += len(test_items[user].intersection(unseen_items[:10]))
    assert not recommendations
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/quality")) == [
        (hits, popularity_hits)
    ]
    assert hits >= popularity_hits or len(train_items) < 200


def test_recommendations_are_independent_of_shuffle_partition_count(spark, medium_data):
    def get_recommendations(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return to_sorted_tuples(models.content_recommendations(session, medium_data))

    with ThreadPoolExecutor() as pool:
        first_result, *other_results = pool.map(get_recommendations, (2, 4, 8))
    assert all(result == first_result for result in other_results)


def test_saved_model_segments_split_and_new_users_using_all_interactions(
    spark, tmp_path
):
    rows = [
        (f"{group}{n}", f"{group}{m}", 1)
        for group in "ab"
        for n in range(8)
        for m in range(9)
    ]
    interactions_df = frame(
        spark, "user_id string, content_id string, events bigint", rows
    )
    model = fit_recommender(
        interactions_df,
        str(tmp_path),
        RecommenderSettings(segments=2, blocks=2, pairs_per_id=4),
    )
    group_segments = {
        (user[0], segment)
        for user, segment in to_sorted_tuples(
            model.members.select("user_id", "segment")
        )
    }
    assert len(group_segments) == len({segment for _, segment in group_segments}) == 2
    new_user_df = interactions_df.where("user_id = 'b0'").replace(
        "b0", "new", "user_id"
    )
    assert to_sorted_tuples(assign_user_segments(new_user_df, str(tmp_path))) == [
        ("new", dict(group_segments)["b"], 9)
    ]


def test_classifier_separates_types_by_very_long_dwell_times_alone(spark, tmp_path):
    dwell_by_user = {"a5": 10**5, "a0": 10**5, "b5": 10**8, "b0": 10**8}
    rows = [
        event(0, None, user, dwell=dwell_ms) for user, dwell_ms in dwell_by_user.items()
    ] * 30
    labels_df = frame(spark, "user_labels", [("a5", "reader"), ("b5", "sleeper")])
    predictions_df = classify_users(
        frame(spark, "user_events", rows), labels_df, str(tmp_path)
    )
    predicted_types = [
        user_type
        for _, user_type in to_sorted_tuples(
            predictions_df.select("user_id", "predicted_type")
        )
    ]
    assert predicted_types == ["reader", "reader", "sleeper", "sleeper"]


@pytest.mark.parametrize(
    "query",
    [
        models.unknown_category_propagation,
        models.user_behaviour_clusters,
        models.user_type_classifier,
        models.engagement_model,
        models.model_skew_gap,
        models.content_recommendations,
    ],
)
def test_empty_input_produces_no_predictions(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
