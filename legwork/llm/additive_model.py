"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

Features are binned, and the log-odds are a sum of lookup table entries: one table per feature and one
per selected feature pair. Cyclic boosting updates each table in turn with a shallow tree fitted to
the current gradient histogram. Scoring takes one lookup and one addition per table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Leaf values are ``gradient / (hessian + smoothing)``."""

    n_bins: int = 64
    n_cycles: int = 60
    n_pairs: int = 8
    n_pair_bins: int = 16
    n_pair_cycles: int = 20
    tree_depth: int = 2
    learning_rate: float = 0.04
    smoothing: float = 2.0
    # Minimum reduction in deviance (twice the log loss) for a split. Label noise rarely reaches it.
    min_gain: float = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. ``edges`` holds the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with a zero-initialized table."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature ``values``."""
        bins = [
            bin_edges.searchsorted(values[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are ``intercept`` plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature ``values``."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to finite feature ``values`` and ``labels`` in [0, 1]. Training is deterministic."""
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    log_odds = np.full(len(labels), intercept)

    edges = [_compute_bin_edges(column, params.n_bins) for column in values.T]
    main_effects = [Term.blank((feature,), edges) for feature in range(len(edges))]
    log_odds = _boost(main_effects, values, labels, log_odds, params.n_cycles, params)

    interactions = _select_top_interactions(values, labels, log_odds, params)
    _boost(interactions, values, labels, log_odds, params.n_pair_cycles, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints of adjacent values at the quantiles and at the widest gaps, where classes tend to separate."""
    distinct, counts = np.unique(column, return_counts=True)
    n_gaps = n_bins // 4
    quantile_indices = counts.cumsum().searchsorted(
        np.linspace(0, len(column), n_bins - n_gaps + 1)[1:-1]
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
    params: BoostingParams,
) -> np.ndarray:
    """Add one tree per cycle to each term's table in place, and return the updated log-odds."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_histogram(
                cells, term.table.shape, _compute_derivatives(labels, log_odds)
            )
            step = params.learning_rate * _fit_tree(histogram, params)
            term.table[...] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _select_top_interactions(
    values: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, params: BoostingParams
) -> list[Term]:
    """Select the feature pairs whose best quadrant split has the highest gain on the main-effect residuals."""
    edges = [_compute_bin_edges(column, params.n_pair_bins) for column in values.T]
    bins = [
        bin_edges.searchsorted(column) for bin_edges, column in zip(edges, values.T)
    ]
    derivatives = _compute_derivatives(labels, log_odds)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _compute_quadrant_gains(
            _build_histogram(cells, term.table.shape, derivatives), params
        ).max()

    splittable_features = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    candidates = [
        Term.blank(pair, edges) for pair in combinations(splittable_features, 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: params.n_pairs]


def _fit_tree(histogram: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Fit a shallow tree and return its prediction for each cell.

    For a feature pair, both splits are chosen jointly because neither may reduce the loss on its own.
    """
    if histogram.ndim == 2:
        return _fit_1d_tree(histogram, params.tree_depth, params)
    gains = _compute_quadrant_gains(histogram, params)
    values = np.zeros(histogram.shape[1:])
    if gains.max() >= 3 * params.min_gain:
        row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
        for rows in (slice(row), slice(row, None)):
            for columns in (slice(column), slice(column, None)):
                values[rows, columns] = _leaf_value(
                    histogram[:, rows, columns].sum(axis=(1, 2)), params
                )
    return values


def _fit_1d_tree(
    histogram: np.ndarray, depth: int, params: BoostingParams
) -> np.ndarray:
    total = histogram.sum(axis=1, keepdims=True)
    left = histogram.cumsum(axis=1)[:, :-1]
    gains = (
        _leaf_gain(left, params)
        + _leaf_gain(total - left, params)
        - _leaf_gain(total, params)
    )
    if not depth or not gains.size or gains.max() < params.min_gain:
        return np.full(histogram.shape[1], _leaf_value(total, params))
    return np.concatenate(
        [
            _fit_1d_tree(child, depth - 1, params)
            for child in np.hsplit(histogram, [gains.argmax() + 1])
        ]
    )


def _compute_quadrant_gains(
    histogram: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Compute the gain of splitting an interaction table after each (row, column) position."""
    sums = histogram.cumsum(axis=1).cumsum(axis=2)
    top_left = sums[:, :-1, :-1]
    top = sums[:, :-1, -1:]
    left = sums[:, -1:, :-1]
    total = sums[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    return sum(_leaf_gain(quadrant, params) for quadrant in quadrants) - _leaf_gain(
        total, params
    )


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[0] / (sums[1] + params.smoothing)


def _leaf_gain(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[0] * _leaf_value(sums, params)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
