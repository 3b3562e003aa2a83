"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features are the densities of three lexicons, the proximity of abusive words to second-person
pronouns, and the rates of capitals, punctuation and obfuscated spellings. Two lexicons are mined
from the labelled texts to detect abuse in any language. The caller may supply the third.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
)

from featuretide.functions.columns import evaluate_once, record
from featuretide.llm.batches import build_double_schema, map_rows
from featuretide.llm.characters import compute_character_rates, to_code_points
from featuretide.llm.documents import get_unused_column_name, text_or_empty
from featuretide.llm.learners import (
    GradientBoosting,
    Tree,
    build_interpolation_sql,
    fit_isotonic_knots,
    predict,
)
from featuretide.llm.training import sample_labelled_texts, collect_training_matrix
from featuretide.operators.ordered import top_n_per_group
from featuretide.session import materialize

MAX_TRAINING_ROWS = 30_000

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = frozenset(
    """you your yours yourself yourselves du dich dir dein deine euch euer
    tu toi vous votre tú usted ustedes vosotros contigo""".split()
)

# Digits and symbols commonly substituted for letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

WORD_PATTERN = re.compile(r"\w++(?:[@$!*]\w++)*+")
REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d])\1{2,}")
SEPARATED_LETTERS_PATTERN = re.compile(r"\b[^\W\d](?:[.*_-][^\W\d]\b){3,}")

# The trees and the calibration are fitted on out-of-fold values to avoid label leakage.
NUM_FOLDS = 4
NO_FOLD = NUM_FOLDS

# Each toxic text contributes up to this many of its strongest words, bounding the lexicon size.
WORDS_PER_TEXT = 3
MIN_STRENGTH = 0.5


class Features(NamedTuple):
    listed_hits: float
    listed_density: float
    decisive_hits: float
    decisive_density: float
    decisive_strength: float
    supporting_density: float
    supporting_strength: float
    second_person_density: float
    second_person_proximity: float
    capital_rate: float
    exclamation_rate: float
    punctuation_rate: float
    obfuscation_rate: float
    obfuscated_hits: float


@dataclass(frozen=True)
class Lexicons:
    """Word strengths, at most 1, for the ``listed``, ``decisive`` and ``supporting`` lexicons.

    A mined word is decisive if it is the strongest in at least one toxic text. Words that only
    co-occur with a stronger one, such as rare words in a heavily duplicated text, are supporting.
    """

    listed: Mapping[str, float]
    decisive: Mapping[str, float]
    supporting: Mapping[str, float]

    def features(self, text: str) -> Features:
        code_points = to_code_points(text)
        words, obfuscated = normalize_words(text, code_points)
        num_words = max(len(words), 1)
        distinct_words = set(words)
        listed, decisive, supporting = (
            {word: lexicon[word] for word in lexicon.keys() & distinct_words}
            for lexicon in (self.listed, self.decisive, self.supporting)
        )
        abusive = listed.keys() | decisive.keys()
        listed_hits = len(_find_word_positions(words, listed))
        decisive_hits = len(_find_word_positions(words, decisive))
        pronoun_positions = _find_word_positions(
            words, SECOND_PERSON_PRONOUNS & distinct_words
        )
        rates = compute_character_rates(code_points)
        return Features(
            listed_hits=listed_hits,
            listed_density=listed_hits / num_words,
            decisive_hits=decisive_hits,
            decisive_density=decisive_hits / num_words,
            decisive_strength=max(decisive.values(), default=0.0),
            supporting_density=len(_find_word_positions(words, supporting)) / num_words,
            supporting_strength=max(supporting.values(), default=0.0),
            second_person_density=len(pronoun_positions) / num_words,
            second_person_proximity=1
            / _min_distance(_find_word_positions(words, abusive), pronoun_positions),
            capital_rate=rates.capital,
            exclamation_rate=rates.exclamation,
            punctuation_rate=rates.punctuation + rates.symbol,
            obfuscation_rate=len(obfuscated) / num_words,
            obfuscated_hits=len(_find_word_positions(obfuscated, abusive)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the lexicons, the boosted trees and the calibration curve's ``knots``."""

    lexicons: Lexicons
    trees: list[Tree]
    knots: list[tuple[float, float]]

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each ``text`` is toxic. No other column is read.

        Texts are scored in full, and nulls are treated as empty. Every row is kept, and identical
        texts get the same score. Other columns are preserved, but an existing ``output_col`` is
        replaced.
        """
        broadcast_lexicons = documents.sparkSession.sparkContext.broadcast(
            vars(self.lexicons)
        )
        features = map_rows(
            lambda text: Lexicons(**broadcast_lexicons.value).features(text),
            build_double_schema(Features),
            text_or_empty(),
        )
        features_col = get_unused_column_name(documents, "_features")
        margin_col = get_unused_column_name(documents, "_margin")
        feature_names = [f"{features_col}.{name}" for name in Features._fields]
        margin = expr(" + ".join(tree.sql(feature_names) for tree in self.trees))
        return (
            documents.withColumn(features_col, evaluate_once(features))
            .withColumn(margin_col, evaluate_once(margin))
            .withColumn(
                output_col, expr(build_interpolation_sql(self.knots, margin_col))
            )
            .drop(features_col, margin_col)
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns."""
        score_col = get_unused_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    listed_words: Collection[str] = (),
    boosting: GradientBoosting = GradientBoosting(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` texts with a ``label`` of 1 (toxic) or 0.

    ``listed_words`` is a custom list of abusive words, whose weight is learned from the labels.
    See ``sample_labelled_texts`` for how duplicates, ties and null labels are handled. With no
    labelled texts every score is 0, and with a single class every score equals that label.
    """
    sample = sample_labelled_texts(documents, labels, max_training_rows)
    sample = sample.withColumn("fold", pmod("digest", lit(NUM_FOLDS)))
    lexicons = _mine_lexicons(sample, dict.fromkeys(map(str.lower, listed_words), 1.0))
    broadcast_lexicons = documents.sparkSession.sparkContext.broadcast(
        [vars(fold_lexicons) for fold_lexicons in lexicons]
    )
    out_of_fold_features = map_rows(
        lambda text, fold: Lexicons(**broadcast_lexicons.value[fold]).features(text),
        build_double_schema(Features),
        "text",
        "fold",
    )
    digests, features, targets = collect_training_matrix(sample, out_of_fold_features)

    margins = np.zeros(len(targets))
    for fold in range(NUM_FOLDS):
        holdout_mask = digests % NUM_FOLDS == fold
        margins[holdout_mask] = predict(
            boosting.fit(features[~holdout_mask], targets[~holdout_mask]),
            features[holdout_mask],
        )
    knots = fit_isotonic_knots(margins, targets) or [(0.0, 0.0)]
    return ToxicityModel(lexicons[NO_FOLD], boosting.fit(features, targets), knots)


def normalize_words(text: str, code_points: np.ndarray) -> tuple[list[str], list[str]]:
    """Return the text's lowercased, deobfuscated words and the subset that was obfuscated.

    ``1d10t``, ``i.d.i.o.t`` and ``idiooot`` all become ``idiot``.
    """
    text, obfuscated = text.lower(), []
    # Run the two slow regex searches only if a cheap code point check shows they could match.
    if (
        (code_points[4:] == code_points[2:-2])
        & (code_points[4:] == code_points[:-4])
        & (code_points[4:] != 32)
    ).any():
        obfuscated = [match[::2] for match in SEPARATED_LETTERS_PATTERN.findall(text)]
        text = (
            SEPARATED_LETTERS_PATTERN.sub(lambda match: match[0][::2], text)
            if obfuscated
            else text
        )
    words = WORD_PATTERN.findall(text)
    words_to_normalize = set(filterfalse(str.isdigit, filterfalse(str.isalpha, words)))
    tripled = code_points[2:][
        (code_points[2:] == code_points[1:-1]) & (code_points[2:] == code_points[:-2])
    ]
    if any(chr(code_point).isalpha() for code_point in set(tripled.tolist())):
        words_to_normalize.update(filter(REPEATED_LETTER_PATTERN.search, set(words)))
    if not words_to_normalize:
        return words, obfuscated
    normalized = {
        word: REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(LEETSPEAK_TABLE))
        for word in words_to_normalize
    }
    obfuscated += [normalized[word] for word in words if word in normalized]
    return list(map(normalized.get, words, words)), obfuscated


def _mine_lexicons(sample: DataFrame, listed: Mapping[str, float]) -> list[Lexicons]:
    """Mine lexicons with each fold held out in turn, and finally from the full sample.

    A word's strength is 0 if texts containing it are toxic at the base rate. It approaches 1 as
    the number of such texts grows, provided all of them are toxic.
    """
    num_toxic, num_clean = sample.agg(
        *[count_if(col("label") == label) for label in (1, 0)]
    ).first()
    distinct_words = map_rows(
        lambda text: list(set(normalize_words(text, to_code_points(text))[0])),
        "array<string>",
        "text",
    )

    def explode_words(texts: DataFrame) -> DataFrame:
        return texts.select(
            "digest", "fold", "label", explode(distinct_words).alias("word")
        )

    def compute_strength(holdout_fold: int) -> Column:
        toxic_doc_freq, clean_doc_freq = (
            count_if((col("fold") != holdout_fold) & (col("label") == label))
            for label in (1, 0)
        )
        strength = (toxic_doc_freq - clean_doc_freq * num_toxic / max(num_clean, 1)) / (
            toxic_doc_freq + clean_doc_freq + 2
        )
        return record(left_out=lit(holdout_fold), strength=strength)

    strengths = array(*map(compute_strength, range(NUM_FOLDS + 1))).alias("strengths")
    word_strengths = (
        explode_words(sample)
        .groupBy("word")
        .agg(strengths)
        .select("word", inline("strengths"))
    )
    candidates = (
        explode_words(sample.filter(col("label") == 1))
        .join(
            materialize(word_strengths.filter(col("strength") >= MIN_STRENGTH)), "word"
        )
        .filter(col("fold") != col("left_out"))
    )
    by_strength = [desc("strength"), "word"]
    top_words = top_n_per_group(
        candidates, ["left_out", "digest"], by_strength, WORDS_PER_TEXT
    )
    entries = top_words.groupBy("left_out", "word", "strength").agg(F.min("place"))

    lexicons = [Lexicons(listed, {}, {}) for _ in range(NUM_FOLDS + 1)]
    for holdout_fold, word, strength, best_rank in entries.collect():
        fold_lexicons = lexicons[holdout_fold]
        (fold_lexicons.decisive if best_rank == 1 else fold_lexicons.supporting)[
            word
        ] = strength
    return lexicons


def _find_word_positions(words: list[str], target_words: Collection[str]) -> list[int]:
    return (
        [position for position, word in enumerate(words) if word in target_words]
        if target_words
        else []
    )


def _min_distance(left: list[int], right: list[int]) -> float:
    """Return the minimum distance (at least 1) between two sorted lists, or inf if one is empty."""
    if not left or not right:
        return math.inf
    padded = np.array([-math.inf, *right, math.inf])
    indices = np.searchsorted(padded, left)
    return max(
        1.0, np.minimum(padded[indices] - left, left - padded[indices - 1]).min()
    )
