"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker 2013).

The log-odds are a sum of lookup tables, each indexed by one or two binned features. Cyclic
boosting adds a shallow tree to each table in turn. Interaction pairs are selected by the gain of
such a tree on the residuals of the main effects.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization: added to each leaf's Hessian sum to shrink its value.
_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Term:
    """A lookup table over binned features. ``edges`` holds the bin edges of each feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables that can be inspected or plotted directly."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's log-odds: the intercept plus one entry from every table."""
        contributions = (term.table.take(term.cells(rows)) for term in self.terms)
        return sum(contributions, np.full(len(rows), self.intercept))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute approximate quantile bin edges, placed midway between adjacent observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(
        distinct.searchsorted(quantiles).clip(max=len(distinct) - 2)
    )
    lower_indices = lower_indices[lower_indices >= 0]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bounds) + 1 for bounds in term_edges])
    )


def _fit_shallow_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree to per-cell residual and Hessian sums, and return each cell's Newton step."""
    total, weight = residual.sum(), hessian.sum()
    best_gain = total**2 / (weight + _L2_PENALTY)
    best_split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left_sum, left_weight = (
            sums.sum(other_axes).cumsum()[:-1] for sums in (residual, hessian)
        )
        gains = left_sum**2 / (left_weight + _L2_PENALTY)
        gains += (total - left_sum) ** 2 / (weight - left_weight + _L2_PENALTY)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residual.shape, total / (weight + _L2_PENALTY))
    children = zip(np.split(residual, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_shallow_tree(*c, depth - 1) for c in children], best_split[1]
    )


def _cell_sums(
    term: Term, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> list:
    row_stats = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(cells, v, term.table.size).reshape(term.table.shape)
        for v in row_stats
    ]


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 64,
    n_pair_bins: int = 12,
    n_pairs: int = 8,
    n_rounds: int = 60,
    rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to a finite feature matrix and 0/1 ``labels``. Empty input gives log-odds 0."""
    if not len(rows):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(rows), intercept)

    def boost(terms: list[Term]) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in term_cells * n_rounds:
            step = rate * _fit_shallow_tree(
                *_cell_sums(term, cells, labels, sigmoid(log_odds))
            )
            term.table[...] += step
            log_odds[...] += step.take(cells)

    def estimate_gain(term: Term) -> float:
        residual, hessian = _cell_sums(
            term, term.cells(rows), labels, sigmoid(log_odds)
        )
        return (residual * _fit_shallow_tree(residual, hessian)).sum()

    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(col, n) for col in rows.T] for n in (n_bins, n_pair_bins)
    )
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    boost(main_effects)
    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[:n_pairs]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))
