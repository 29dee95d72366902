"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups: one table per feature, and one per selected feature pair.
Training uses cyclic gradient boosting, adding a four-leaf tree to each table in turn.
"""

import math
from dataclasses import dataclass
from itertools import combinations, product
from typing import Self

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples.
_L2_PENALTY = 1.0
# Number of adjacent feature bins merged into one bin of an interaction table.
_PAIR_BIN_WIDTH = 4


@dataclass(frozen=True)
class BoostingParams:
    bins: int = 64
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a main effect or pairwise interaction."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def zero(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Self:
        shape = [
            len(edges[feature]) // _bin_width(features) + 1 for feature in features
        ]
        return cls(features, np.zeros(shape))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        term_bins = bins[list(self.features)] // _bin_width(self.features)
        return np.ravel_multi_index(tuple(term_bins), self.table.shape)

    def histogram(self, cells: np.ndarray, *weights: np.ndarray) -> np.ndarray:
        """Sum each weight array by table cell."""
        sums = [np.bincount(cells, weight, self.table.size) for weight in weights]
        return np.reshape(sums, (len(weights), *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        If either class is missing, return a constant model that predicts the smoothed positive rate.
        """
        n_positives = int(labels.sum())
        intercept = math.log((n_positives + 1) / (len(labels) - n_positives + 1))
        if n_positives in (0, len(labels)):
            return cls(intercept, [np.empty(0)] * features.shape[1], [])

        edges = [_compute_bin_edges(column, params.bins) for column in features.T]
        bins = _assign_bins(features, edges)
        log_odds = np.full(len(labels), intercept)
        main_effects = [Term.zero((feature,), edges) for feature in range(len(edges))]
        _boost(main_effects, bins, labels, log_odds, params)

        derivatives = _compute_gradients_and_hessians(labels, log_odds)
        pairs = [Term.zero(pair, edges) for pair in combinations(range(len(edges)), 2)]
        pairs.sort(
            key=lambda pair: -_find_best_split(
                pair.histogram(pair.cells(bins), *derivatives)
            )[0]
        )
        _boost(pairs[: params.pairs], bins, labels, log_odds, params)
        return cls(intercept, edges, main_effects + pairs[: params.pairs])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _assign_bins(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(bins)]
        return _sigmoid(log_odds)

    def to_json(self) -> dict:
        return {
            "intercept": self.intercept,
            "edges": [edges.tolist() for edges in self.edges],
            "terms": [[term.features, term.table.tolist()] for term in self.terms],
        }

    @classmethod
    def from_json(cls, data: dict) -> Self:
        terms = [
            Term(tuple(features), np.array(table)) for features, table in data["terms"]
        ]
        return cls(
            data["intercept"], [np.array(edges) for edges in data["edges"]], terms
        )


def _bin_width(features: tuple[int, ...]) -> int:
    return 1 if len(features) == 1 else _PAIR_BIN_WIDTH


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each midway between two adjacent distinct values."""
    values = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(values[:-2], quantiles))[
        : len(values) - 1
    ]
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _assign_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _boost(terms: list[Term], bins, labels, log_odds, params: BoostingParams) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(bins) for term in terms]
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = term.histogram(
                cells, *_compute_gradients_and_hessians(labels, log_odds)
            )
            step = params.learning_rate * _fit_tree(
                histogram, cuts=2 // len(term.features)
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _fit_tree(histogram: np.ndarray, cuts: int) -> np.ndarray:
    """Return per-cell Newton steps from a tree of depth `cuts` that splits all axes at each node."""
    gradient, hessian = histogram
    if cuts == 0 or gradient.size <= 1:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    steps = np.empty(gradient.shape)
    for region in product(
        *(
            (slice(split), slice(split, None))
            for split in _find_best_split(histogram)[1]
        )
    ):
        steps[region] = _fit_tree(histogram[:, *region], cuts - 1)
    return steps


def _find_best_split(histogram: np.ndarray) -> tuple[float, list[int]]:
    """Return the best gain from splitting each axis once, and the first bin after each split."""
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [region.cumsum(axis) for region in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    gains = sum(
        gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in region_sums
    )
    return gains.max(), [
        last_bin + 1 for last_bin in np.unravel_index(gains.argmax(), gains.shape)
    ]
