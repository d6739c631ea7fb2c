"""Gradient-boosted trees that compile to a SQL expression, so they can score array elements."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import tanh
from typing import NamedTuple

# L2 regularization: added to each leaf's Hessian sum to shrink its value.
_L2_PENALTY = 1.0
_MIN_GAIN = 0.05


class FeaturePattern(NamedTuple):
    """A feature vector with its counts of negative and positive examples."""

    features: Sequence[int]
    negatives: int
    positives: int


@dataclass(frozen=True)
class _Split:
    feature: int
    threshold: float
    low: "_Split | float"
    high: "_Split | float"


def _predict_tree(tree: _Split | float, features: Sequence[int]) -> float:
    while isinstance(tree, _Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _tree_to_sql(tree: _Split | float, features_expr: str) -> str:
    if not isinstance(tree, _Split):
        return f"{tree!r}D"
    branches = f"{_tree_to_sql(tree.low, features_expr)}, {_tree_to_sql(tree.high, features_expr)}"
    return f"if({features_expr}[{tree.feature}] <= {tree.threshold!r}D, {branches})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: tuple[_Split | float, ...]

    def log_odds(self, features: Sequence[int]) -> float:
        """Predict the log-odds for one feature vector."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_expr: str) -> str:
        """Build a SQL expression for the log-odds, given an expression for the feature array."""
        return (
            " + ".join(_tree_to_sql(tree, features_expr) for tree in self.trees) or "0D"
        )


def _fit_tree(
    rows: list[tuple[Sequence[int], float, float]], depth: int, rate: float
) -> _Split | float:
    """Fit one Newton boosting tree to ``(features, residual, hessian)`` rows."""
    total = sum(row[1] for row in rows)
    weight = sum(row[2] for row in rows) + _L2_PENALTY
    best_gain = total**2 / weight + _MIN_GAIN
    best_split = None
    for feature in range(len(rows[0][0]) if depth and rows else 0):
        residuals = defaultdict(float)
        hessians = defaultdict(float)
        for features, residual, hessian in rows:
            residuals[features[feature]] += residual
            hessians[features[feature]] += hessian
        values = sorted(residuals)
        left = 0.0
        left_weight = 0.0
        for value, next_value in zip(values, values[1:]):
            left = left + residuals[value]
            left_weight = left_weight + hessians[value]
            gain = left**2 / (left_weight + _L2_PENALTY) + (total - left) ** 2 / (
                weight - left_weight
            )
            if gain > best_gain:
                best_gain = gain
                best_split = (feature, (value + next_value) / 2)
    if best_split is None:
        return rate * total / weight
    feature, threshold = best_split
    children = (
        [row for row in rows if (row[0][feature] > threshold) == side]
        for side in (0, 1)
    )
    return _Split(
        feature, threshold, *(_fit_tree(child, depth - 1, rate) for child in children)
    )


def fit_trees(
    patterns: Sequence[FeaturePattern],
    n_trees: int = 30,
    depth: int = 4,
    rate: float = 0.4,
) -> BoostedTrees:
    """Fit boosted trees to pattern counts using logistic loss. Empty input gives log-odds 0."""
    log_odds, trees = [0.0] * len(patterns), []
    for _ in range(n_trees):
        rows = []
        for (features, negatives, positives), logit in zip(patterns, log_odds):
            predicted = 0.5 + 0.5 * tanh(logit / 2)
            count = negatives + positives
            expected = count * predicted
            rows.append((features, positives - expected, expected * (1 - predicted)))
        trees.append(_fit_tree(rows, depth, rate))
        log_odds = [
            logit + _predict_tree(trees[-1], p.features)
            for logit, p in zip(log_odds, patterns)
        ]
    return BoostedTrees(tuple(trees))
