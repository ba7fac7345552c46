"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables over binned features: one table per feature, and one for each of the
feature pairs that best explain the residuals. Cyclic boosting adds one shallow tree to each table in turn,
with a low learning rate, so that the effect is shared among correlated features.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

BINS = 64
# L2 regularisation added to each leaf's Hessian sum. Shrinks leaves with few examples towards zero.
_L2_PENALTY = 1.0

Term = tuple[int, ...]


class AdditiveModel(NamedTuple):
    """A fitted model: bin ``edges`` per feature, and ``tables`` of log-odds by bin for each feature or pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map ``features`` of shape (row, feature) to bin indices of shape (feature, row)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[_cell_indices(bins, term)]
        return _logistic(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_pairs: int,
    n_rounds: int,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the model to weighted binary labels. With no training examples, it always predicts 0.5."""
    intercept = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values) for values in features.T], intercept, {}
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_histogram(term: Term) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the loss in each cell of the term's table."""
        shape = (BINS,) * len(term)
        predicted = _logistic(logits)
        cells = np.ravel_multi_index(_cell_indices(bins, term), shape)
        stats = labels - predicted, predicted * (1 - predicted)
        return np.array(
            [
                np.bincount(cells, weights * stat, BINS ** len(term)).reshape(shape)
                for stat in stats
            ]
        )

    def boost(terms: Sequence[Term]) -> None:
        for term in list(terms) * n_rounds:
            tree = (
                _fit_main_effect_tree(build_histogram(term))
                if len(term) == 1
                else _fit_interaction_tree(build_histogram(term))[0]
            )
            model.tables[term] = model.tables.get(term, 0) + learning_rate * tree
            logits[:] += learning_rate * tree[_cell_indices(bins, term)]

    boost(list(combinations(range(len(bins)), 1)))
    boost(
        sorted(
            combinations(range(len(bins)), 2),
            key=lambda pair: -_fit_interaction_tree(build_histogram(pair))[1],
        )[:n_pairs]
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between adjacent values: three quarters at quantiles, the rest in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: BINS // 4]
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), BINS - BINS // 4 + 1)[1:-1]
    )
    lower_indices = np.union1d(
        gap_indices, quantile_indices[quantile_indices < len(distinct) - 1]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_main_effect_tree(histogram: np.ndarray, max_leaves: int = 3) -> np.ndarray:
    """Grow a single-feature tree best-first and return its value for each bin."""
    cumulative = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    splits, candidates = [0, BINS], np.arange(1, BINS)
    for _ in range(max_leaves - 1):
        leaf = np.searchsorted(splits, candidates, "right")
        start, end = (
            cumulative[:, np.take(splits, leaf - 1)],
            cumulative[:, np.take(splits, leaf)],
        )
        gains = (
            _gain(cumulative[:, candidates] - start)
            + _gain(end - cumulative[:, candidates])
            - _gain(end - start)
        )
        splits = sorted({*splits, int(candidates[gains.argmax()])})
    return np.repeat(
        [
            _leaf_value(cumulative[:, end] - cumulative[:, start])
            for start, end in pairwise(splits)
        ],
        np.diff(splits),
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the best tree with one split on each of two features, and its gain over the best single split."""
    cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = cumulative[:, :, -1:]
    left = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        upper - cumulative,
        left - cumulative,
        total - upper - left + cumulative,
    )
    gains = sum(map(_gain, quadrants))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column]) for quadrant in quadrants]
    )
    table = leaf_values[
        2 * (np.arange(BINS)[:, None] > row) + (np.arange(BINS) > column)
    ]
    return table, gains.max() - max(gains[-1].max(), gains[:, -1].max())


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _cell_indices(bins: np.ndarray, term: Term) -> tuple[np.ndarray, ...]:
    return tuple(bins[feature] for feature in term)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
