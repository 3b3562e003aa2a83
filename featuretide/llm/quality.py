"""Score text quality with a sparse rule ensemble over simple text statistics.

Shallow boosted trees are used only to generate candidate rules: every path from a root is a
conjunction of thresholds. An L1-regularised logistic regression selects the few that matter, and
these become a single human-readable column expression that Spark can compile.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from featuretide.functions.columns import evaluate_once
from featuretide.llm.batches import build_double_schema, map_rows
from featuretide.llm.characters import compute_character_rates, to_code_points
from featuretide.llm.documents import get_unused_column_name, text_or_empty
from featuretide.llm.learners import (
    GradientBoosting,
    Condition,
    Tree,
    fit_lasso_logistic,
    to_sql_double,
)
from featuretide.llm.training import sample_labelled_texts, collect_training_matrix

MAX_TRAINING_ROWS = 30_000
RULE_GENERATOR = GradientBoosting(trees=30, rate=0.1, feature_share=0.5)
L1_PENALTY = 0.001

SENTENCE_TERMINATORS = tuple(".!?…。\"'”")

# In most languages, function words are at most this long. Lists and keyword spam lack them.
SHORT_WORD_LENGTH = 3


class TextStatistics(NamedTuple):
    words: float
    mean_word_length: float
    short_word_share: float
    alphabetic_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_pair_share: float
    words_per_line: float
    repeated_line_share: float
    sentence_line_share: float
    capital_rate: float
    digit_rate: float
    exclamation_rate: float
    punctuation_rate: float
    symbol_rate: float


def text_statistics(text: str) -> TextStatistics:
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_frequencies = Counter(words)
    rates = compute_character_rates(to_code_points(text))
    return TextStatistics(
        words=len(words),
        mean_word_length=lengths.sum() / word_count,
        short_word_share=np.count_nonzero(lengths <= SHORT_WORD_LENGTH) / word_count,
        alphabetic_word_share=sum(map(str.isalpha, words)) / word_count,
        distinct_word_share=len(word_frequencies) / word_count,
        top_word_share=max(word_frequencies.values(), default=0) / word_count,
        repeated_pair_share=1 - (len(set(zip(words, words[1:]))) + 1) / word_count,
        words_per_line=len(words) / line_count,
        repeated_line_share=(len(lines) - len(set(lines))) / line_count,
        sentence_line_share=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / line_count,
        capital_rate=rates.capital,
        digit_rate=rates.digit,
        exclamation_rate=rates.exclamation,
        punctuation_rate=rates.punctuation,
        symbol_rate=rates.symbol,
    )


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to a text's log-odds when all its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float

    def sql(self, feature_names: Sequence[str] = TextStatistics._fields) -> str:
        predicate = " AND ".join(
            condition.sql(feature_names) for condition in self.conditions
        )
        return f"if({predicate}, {to_sql_double(self.weight)}, 0D)"


@dataclass(frozen=True)
class QualityModel:
    bias: float
    rules: list[Rule]

    def sql(self, feature_names: Sequence[str] = TextStatistics._fields) -> str:
        """Return the score as a Spark SQL expression over the text statistics."""
        margin = " + ".join(
            [
                to_sql_double(self.bias),
                *[rule.sql(feature_names) for rule in self.rules],
            ]
        )
        return f"1 / (1 + exp(-({margin})))"

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each ``text`` is of good quality. No other column is read.

        Texts are never truncated, and null is scored as an empty text. Identical texts get the same
        score. All rows and other columns are preserved, but an existing ``output_col`` is replaced.
        """
        stats_col = get_unused_column_name(documents, "_statistics")
        statistics = map_rows(
            text_statistics, build_double_schema(TextStatistics), text_or_empty()
        )
        score = expr(
            self.sql([f"{stats_col}.{name}" for name in TextStatistics._fields])
        )
        with_stats = documents.withColumn(stats_col, evaluate_once(statistics))
        return with_stats.withColumn(output_col, score).drop(stats_col)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    proposer: GradientBoosting = RULE_GENERATOR,
    penalty: float = L1_PENALTY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model on at most ``max_training_rows`` texts with a ``label`` of 1 (good) or 0.

    A higher ``penalty`` selects fewer rules. See ``sample_labelled_texts`` for how duplicates, ties
    and null labels are handled. With only one class, the model has no rules and every score is
    biased towards that class; with no labelled texts, every score is 0.5.
    """
    sample = sample_labelled_texts(documents, labels, max_training_rows)
    statistics = map_rows(text_statistics, build_double_schema(TextStatistics), "text")
    _, features, targets = collect_training_matrix(sample, statistics)
    candidates = _deduplicate_paths(proposer.fit(features, targets), features)
    bias, weights = fit_lasso_logistic(list(candidates.values()), targets, penalty)
    rules = [
        Rule(path, float(weight)) for path, weight in zip(candidates, weights) if weight
    ]
    return QualityModel(bias, sorted(rules, key=lambda rule: -abs(rule.weight)))


def _deduplicate_paths(
    trees: Sequence[Tree], features: np.ndarray
) -> dict[tuple[Condition, ...], np.ndarray]:
    """Map tree paths to their row masks, keeping only the shortest path for each distinct mask."""
    paths = {tuple(sorted(path)) for tree in trees for path in tree.paths()}
    paths_by_mask = {}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        mask = np.logical_and.reduce([condition.holds(features) for condition in path])
        paths_by_mask.setdefault(mask.tobytes(), (path, mask))
    return dict(paths_by_mask.values())
