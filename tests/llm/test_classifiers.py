"""Tests for the learners against known results, and for both classifiers on held-out texts.

The toxic phrases and low-quality texts are synthetic test data.
"""

import numpy as np
import pytest

from featuretide.llm import queries
from featuretide.llm.learners import (
    GradientBoosting,
    fit_isotonic_knots,
    fit_lasso_logistic,
    predict,
    sigmoid,
)
from featuretide.llm.quality import fit_quality, text_statistics
from featuretide.llm.toxicity import Lexicons, fit_toxicity
from featuretide.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping

TOXIC_PHRASES = ["you idiot", "what a grumbolt", "such a snarfle", "stupid people"]
TEXT_CORRUPTORS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:20]}\n" * 20,
]


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


def make_toxicity_corpus(size):
    """Return document and label rows in which every fifth text is toxic."""
    suffixes = [
        TOXIC_PHRASES[n // 5 % 4] if n % 5 == 0 else "such a what you people"
        for n in range(size)
    ]
    rows = [
        (n, f"{generate_text(n, 20 + n % 50)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    return rows, [(n, int(n % 5 == 0)) for n in range(size)]


def make_quality_corpus(size):
    """Return document and label rows in which every fourth text is low quality."""
    texts = [generate_text(n, 40 + n % 90) for n in range(size)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTORS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    return rows, [(n, int(n % 4 != 0)) for n in range(size)]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    targets = (
        (features[:, 0] > 0.3) & (features[:, 2] < 0.6) | (features[:, 1] > 0.9)
    ).astype(int)
    trees = GradientBoosting().fit(features[:2000], targets[:2000])
    assert np.mean((predict(trees, features[2000:]) > 0) == targets[2000:]) > 0.99


def test_isotonic_regression_pools_violators_and_ties():
    knots = fit_isotonic_knots(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 1, 0, 0, 1])
    )
    assert knots == [(1, 0), (2, 0.5), (4, 0.5), (5, 1)]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    columns = rng.random((12, 2000)) < 0.4
    targets = (rng.random(2000) < sigmoid(3.0 * columns[0] - 2.0 * columns[1])).astype(
        int
    )
    bias, weights = fit_lasso_logistic(list(columns), targets, 0.02)
    gradient = columns @ (targets - sigmoid(bias + weights @ columns)) / 2000
    assert (
        np.flatnonzero(weights).tolist() == [0, 1]
        and np.abs(gradient[2:]).max() <= 0.02
    )
    assert gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-3)


def test_features_detect_obfuscated_words():
    extract_features = Lexicons({"idiot": 1.0}, {}, {}).features
    for spelling in ("1d10t", "id!ot", "I.D.I.O.T", "idiooooot"):
        features = extract_features(f"You utter {spelling}!")
        assert (features.listed_hits, features.obfuscated_hits) == (1, 1), spelling
        assert features.second_person_proximity == 0.5
    plain = extract_features("Idiot, 1984")
    assert (plain.listed_density, plain.obfuscation_rate, plain.capital_rate) == (
        0.5,
        0,
        1 / 11,
    )
    assert not any(extract_features(""))


def test_sampling_limits_size_and_resolves_duplicate_labels(spark):
    rows = [
        *enumerate(["a", "a", "a", "tie", "tie", None, "unlabelled", "odd"]),
        (0, "a"),
    ]
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
        (6, None),
        (7, 3),
        (None, 1),
        (99, 1),
    ]
    sample_df = sample_labelled_texts(
        with_colliding_columns(documents(spark, rows)), labels(spark, label_rows), 10
    )
    assert to_multiset(sample_df.select("text", "label")) == to_multiset(
        [("a", 1), ("", 0)]
    )
    rows, label_rows = make_quality_corpus(200)
    assert (
        sample_labelled_texts(
            documents(spark, rows), labels(spark, label_rows), 50
        ).count()
        == 50
    )


def test_toxicity_on_held_out_and_edge_case_texts(spark):
    rows, label_rows = make_toxicity_corpus(600)
    model = fit_toxicity(documents(spark, rows), labels(spark, label_rows[:400]))
    assert {"grumbolt", "snarfle"} <= model.lexicons.decisive.keys()
    other_session = create_no_broadcast_session(spark)
    assert model == fit_toxicity(
        documents(other_session, rows[::-1], 5), labels(other_session, label_rows[:400])
    )

    toxic_rows = [
        (700, f"{generate_text(1, 50_000)} snarfle"),
        (701, f"{generate_text(2, 30)} you 1d10t"),
    ]
    held_out_rows = [
        *rows[400:],
        *toxic_rows,
        *make_edge_case_rows(generate_text(3, 30)),
    ]
    corpus_df = with_colliding_columns(documents(spark, held_out_rows))
    scored = model.score(corpus_df).collect()
    features = np.array([model.lexicons.features(row.text or "") for row in scored])
    expected = np.interp(predict(model.trees, features), *zip(*model.knots))
    assert [row.score for row in scored] == pytest.approx(expected.tolist())
    clean_rows = [
        row for row in held_out_rows if row not in toxic_rows and row not in rows[::5]
    ]
    assert to_multiset(model.drop_toxic(corpus_df)) == to_multiset(
        [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows]
    )


def test_detects_listed_words_absent_from_training_data(spark):
    # Each word occurs only once, which is too rare to be mined into a lexicon.
    words = [f"zork{a}{b}" for a in "abcdefghij" for b in "lmnopqrstu"]
    rows = [
        (n, f"{generate_text(n, 30)} {'' if n % 4 else words[n // 4]}")
        for n in range(400)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    model = fit_toxicity(documents(spark, rows), labels_df, listed_words=words)
    clean_df = model.drop_toxic(documents(spark, rows[300:]))
    assert to_multiset(clean_df) == to_multiset(
        [row for row in rows[300:] if row[0] % 4]
    )


def test_quality_on_held_out_and_edge_case_texts(spark):
    rows, label_rows = make_quality_corpus(600)
    model = fit_quality(documents(spark, rows), labels(spark, label_rows[:400]))
    assert 0 < len(model.rules) <= 15
    held_out_rows = [
        *rows[400:],
        (701, generate_text(1, 50_000)),
        *make_edge_case_rows(generate_text(3, 60)),
    ]
    scored = model.score(
        with_colliding_columns(documents(spark, held_out_rows))
    ).collect()
    assert to_multiset([row[:2] for row in scored]) == to_multiset(held_out_rows)

    features = np.array([text_statistics(row.text or "") for row in scored])
    rule_matches = [
        np.all([condition.holds(features) for condition in rule.conditions], 0)
        for rule in model.rules
    ]
    margins = model.bias + np.array([rule.weight for rule in model.rules]) @ np.array(
        rule_matches
    )
    assert [row.score for row in scored] == pytest.approx(sigmoid(margins).tolist())
    predictions = {row.doc_id: row.score >= 0.3 for row in scored}
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in label_rows[400:]])
        >= 0.98
    )


@pytest.mark.parametrize("fit, unlabelled", [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_fit_without_labels_or_with_single_class(spark, fit, unlabelled):
    corpus_df = documents(spark, [(n, generate_text(n, 9)) for n in range(6)])
    empty_df = documents(spark, [])
    no_label_model = fit(empty_df, labels(spark, []))
    assert {row.score for row in no_label_model.score(corpus_df).collect()} == {
        unlabelled
    }
    assert no_label_model.score(empty_df).count() == 0
    single_class_model = fit(corpus_df, labels(spark, [(n, 1) for n in range(6)]))
    assert all(row.score > 0.9 for row in single_class_model.score(corpus_df).collect())


@pytest.mark.parametrize(
    "query, column",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_query_accuracy_on_held_out_documents(spark, medium_data, query, column):
    true_labels = dict(read_rows(medium_data, "labels", "doc_id", column))
    scored = query(spark, medium_data).collect()
    assert len(scored) == len(read_rows(medium_data, "documents", "doc_id"))
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.92
    )
