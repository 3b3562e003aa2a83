"""Lightweight learners that train on a bounded feature matrix and export models as Spark SQL.

Training uses no cluster-dependent randomness, so the same sample always yields the same model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# L2 regularization term added to each leaf's Hessian sum, and the minimum gain required to split.
LEAF_PENALTY, MIN_GAIN = 1.0, 2.0
MIN_LEAF_ROWS = 2

MAX_SWEEPS, TOLERANCE = 200, 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: int
    is_above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.is_above

    def sql(self, columns: Sequence[str]) -> str:
        return f"{columns[self.feature]} {'>' if self.is_above else '<='} {to_sql_double(self.threshold)}"


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf ``value`` or a split on ``test`` with two subtrees."""

    value: float
    test: Condition | None = None
    above: Tree | None = None
    below: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        if self.test is None:
            return self.value
        above = self.above.predict(features)
        below = self.below.predict(features)
        return np.where(self.test.holds(features), above, below)

    def sql(self, columns: Sequence[str]) -> str:
        if self.test is None:
            return to_sql_double(self.value)
        return f"if({self.test.sql(columns)}, {self.above.sql(columns)}, {self.below.sql(columns)})"

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node."""
        for is_above, subtree in (
            ((True, self.above), (False, self.below)) if self.test else ()
        ):
            condition = Condition(self.test.feature, is_above, self.test.threshold)
            yield (condition,)
            yield from ((condition, *subpath) for subpath in subtree.paths())


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss and per-tree feature subsampling."""

    trees: int = 40
    depth: int = 3
    rate: float = 0.25
    feature_share: float = 0.7
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> list[Tree]:
        """Fit an ensemble of trees whose predictions sum to the log-odds of label 1."""
        rng = np.random.default_rng(self.seed)
        num_features = features.shape[1]
        ensemble = [Tree(prior_log_odds(labels))]
        margins = np.full(len(labels), ensemble[0].value)
        sorted_rows = np.argsort(features.T, axis=1, kind="stable")
        for _ in range(self.trees):
            probs = sigmoid(margins)
            feature_ids = np.sort(
                rng.permutation(num_features)[
                    : max(1, round(num_features * self.feature_share))
                ]
            )
            derivatives = np.stack([labels - probs, probs * (1 - probs)])
            ensemble.append(
                self._grow(
                    features,
                    feature_ids,
                    sorted_rows[feature_ids],
                    derivatives,
                    self.depth,
                )
            )
            margins += ensemble[-1].predict(features)
        return ensemble

    def _grow(
        self,
        features: np.ndarray,
        feature_ids: np.ndarray,
        rows: np.ndarray,
        derivatives: np.ndarray,
        depth: int,
    ) -> Tree:
        """Grow a subtree. ``rows`` holds the node's row indices, sorted by each sampled feature."""
        gradient, hessian = derivatives[:, rows[0]].sum(axis=1)
        leaf = Tree(self.rate * gradient / (hessian + LEAF_PENALTY))
        if depth == 0 or rows.shape[1] < 2 * MIN_LEAF_ROWS:
            return leaf
        values = features[rows, feature_ids[:, None]]
        left_gradient, left_hessian = (
            deriv[rows].cumsum(axis=1)[:, :-1] for deriv in derivatives
        )
        gains = (
            left_gradient**2 / (left_hessian + LEAF_PENALTY)
            + (gradient - left_gradient) ** 2 / (hessian - left_hessian + LEAF_PENALTY)
            - gradient**2 / (hessian + LEAF_PENALTY)
        )
        left_sizes = np.arange(1, rows.shape[1])
        gains *= (np.diff(values) > 0) & (
            np.minimum(left_sizes, left_sizes[::-1]) >= MIN_LEAF_ROWS
        )
        column, split = np.unravel_index(gains.argmax(), gains.shape)
        if gains[column, split] < MIN_GAIN:
            return leaf
        condition = Condition(
            int(feature_ids[column]),
            True,
            float(values[column, split : split + 2].mean()),
        )
        is_above = condition.holds(features)[rows]
        above, below = (
            self._grow(
                features,
                feature_ids,
                rows[mask].reshape(len(feature_ids), -1),
                derivatives,
                depth - 1,
            )
            for mask in (is_above, ~is_above)
        )
        return Tree(leaf.value, condition, above, below)


def predict(ensemble: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum((tree.predict(features) for tree in ensemble), np.zeros(len(features)))


def fit_isotonic_knots(
    margins: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float]]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks = []
    for upper, positives, count in zip(values, np.bincount(inverse, labels), counts):
        lower = upper
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            lower, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((lower, upper, positives, count))
    return sorted(
        {(x, positives / count) for *bounds, positives, count in blocks for x in bounds}
    )


def build_interpolation_sql(knots: Sequence[tuple[float, float]], column: str) -> str:
    """Build SQL that linearly interpolates a column between knots, clamping at both ends."""
    cases = [
        f"WHEN {column} <= {to_sql_double(knots[0][0])} THEN {to_sql_double(knots[0][1])}"
    ]
    for (x0, y0), (x1, y1) in pairwise(knots):
        fraction = f"({column} - {to_sql_double(x0)}) / {to_sql_double(x1 - x0)}"
        value = f"least({to_sql_double(y0)} + {fraction} * {to_sql_double(y1 - y0)}, {to_sql_double(y1)})"
        cases.append(f"WHEN {column} < {to_sql_double(x1)} THEN {value}")
    return f"CASE {' '.join(cases)} ELSE {to_sql_double(knots[-1][1])} END"


def fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and sparse weights that minimize mean log loss plus an L1 penalty.

    Columns must be boolean. Uses coordinate descent with soft-thresholded Newton steps, clipped
    to [-1, 1] so that the objective decreases.
    """
    nonzero_rows = [np.arange(len(labels)), *map(np.flatnonzero, columns)]
    weights = np.zeros(len(nonzero_rows))
    weights[0] = prior_log_odds(labels)
    margins = np.full(len(labels), weights[0])
    for sweep in range(MAX_SWEEPS if columns else 0):
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for index in (
            range(len(nonzero_rows)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = nonzero_rows[index]
            threshold = penalty * len(labels) if index else 0.0
            probs = sigmoid(margins[rows])
            hessian = (probs * (1 - probs)).sum() + 1e-9
            linear_term = weights[index] * hessian + (labels[rows] - probs).sum()
            new_weight = (
                np.sign(linear_term) * max(abs(linear_term) - threshold, 0.0) / hessian
            )
            step = np.clip(new_weight - weights[index], -1, 1)
            weights[index] += step
            margins[rows] += step
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def to_sql_double(value: float) -> str:
    """Format a value as a Spark SQL double literal without losing precision."""
    return f"{float(value)!r}D"
