"""Generalised additive model with pairwise interactions for binary classification (Lou et al., 2013).

The log-odds are a sum of lookup tables, each indexed by one or two binned features. Cyclic boosting adds
a tree with at most four leaves to each table in turn. Feature pairs are then ranked by how much of the
residual error a single split on each axis explains, and the top pairs are boosted the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian to shrink the values of leaves with few or confidently fitted examples.
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """Log-odds lookup table with one axis per feature in ``features``, binned by the corresponding ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus the contribution of every term."""
        contributions = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return sum(contributions, np.full(len(values), self.intercept))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        return _logistic(self.log_odds(values))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting an ``AdditiveModel``."""

    rounds: int = 60
    learning_rate: float = 0.05
    n_bins: int = 256
    n_pairs: int = 10
    n_pair_bins: int = 32

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to the feature matrix ``values`` and 0/1 ``labels``. With no rows, the model predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return AdditiveModel(intercept, ())
        features = range(values.shape[1])
        main_effects = [
            _init_term(values, (feature,), self.n_bins) for feature in features
        ]
        log_odds = self._boost(
            main_effects, values, labels, np.full(len(labels), intercept)
        )
        pairs = [
            _init_term(values, pair, self.n_pair_bins)
            for pair in combinations(features, 2)
        ]
        pairs.sort(
            key=lambda term: -_interaction_gain(
                _build_histograms(term, term.cells(values), labels, log_odds)
            )
        )
        self._boost(pairs[: self.n_pairs], values, labels, log_odds)
        return AdditiveModel(intercept, (*main_effects, *pairs[: self.n_pairs]))

    def _boost(
        self,
        terms: list[Term],
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        """Fit the tables of ``terms`` in place and return ``log_odds`` plus their contributions."""
        term_cells = [(term, term.cells(values)) for term in terms]
        for _ in range(self.rounds):
            for term, cells in term_cells:
                step = self.learning_rate * _fit_tree(
                    _build_histograms(term, cells, labels, log_odds), depth=2
                )
                term.table[...] += step
                log_odds = log_odds + step.ravel()[cells]
        return log_odds


def _init_term(values: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
    edges = tuple(
        _compute_bin_edges(values[:, feature], n_bins) for feature in features
    )
    return Term(features, edges, np.zeros([len(axis) + 1 for axis in edges]))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles of ``column``, each midway between two observed values."""
    uniques, counts = np.unique(column, return_counts=True)
    lower_idx = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(column) / n_bins)
    )
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(uniques) - 2))
        if len(uniques) > 1
        else lower_idx[:0]
    )
    return (uniques[lower_idx] + uniques[lower_idx + 1]) / 2


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of log-loss residuals and Hessians, stacked along axis 0."""
    probs = _logistic(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree no deeper than ``depth`` and return the Newton step for each cell."""
    totals = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(totals), None
    for axis in range(1, histograms.ndim if depth else 1):
        marginals = (
            histograms.swapaxes(1, axis)
            .reshape(2, histograms.shape[axis], -1)
            .sum(axis=2)
        )
        left_sums = marginals.cumsum(axis=1)[:, :-1]
        gains = _gain(left_sums) + _gain(totals[:, None] - left_sums)
        if gains.max(initial=0) > best_gain:
            best_gain, best_split = gains.max(), ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(histograms.shape[1:], totals[0] / (totals[1] + LEAF_L2_PENALTY))
    return np.concatenate(
        [_fit_tree(side, depth - 1) for side in np.split(histograms, *best_split)],
        best_split[1] - 1,
    )


def _interaction_gain(histograms: np.ndarray) -> float:
    """Return the maximum gain from splitting a feature pair's table into four quadrants."""
    cumsum = histograms.cumsum(axis=1).cumsum(axis=2)
    rows = cumsum[:, :, -1:]
    columns = cumsum[:, -1:, :]
    totals = cumsum[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (cumsum, rows - cumsum, columns - cumsum, totals - rows - columns + cumsum),
        )
    ).max()


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_L2_PENALTY)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
