"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature and one per selected feature pair, indexed
by bin. Training uses cyclic gradient boosting, where each step adds one shallow tree to one table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
# Interaction tables use coarser bins because each cell has fewer samples.
BINS_PER_CELL = 4
CELLS = BINS // BINS_PER_CELL
TREE_DEPTH = 2
LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum, which shrinks leaves with few samples towards 0.
L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature, and log-odds `tables` keyed by one or two feature indices."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: Mapping[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_flat_indices(bins, term))
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int, pairs: int
) -> AdditiveModel:
    """Fit the main effects by boosting, then the top `pairs` interactions ranked by gain on the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def build_histogram(indices: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss per table entry, stacked on the last axis."""
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.stack(sums, axis=-1).reshape(*shape, 2)

    def boost_terms(
        terms: Sequence[Term], shape: tuple[int, ...], fit_tree: Callable
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(shape) for term in terms}
        indices = {term: _flat_indices(bins, term) for term in terms}
        for term in list(terms) * rounds:
            step = LEARNING_RATE * fit_tree(build_histogram(indices[term], shape))
            tables[term] += step
            log_odds[:] += step.take(indices[term])
        return tables

    main_effects = boost_terms(
        [(feature,) for feature in range(len(edges))], (BINS,), _fit_feature_tree
    )
    candidates = combinations(range(len(edges)), 2)
    pair_gains = {
        pair: _interaction_gain(
            build_histogram(_flat_indices(bins, pair), (CELLS, CELLS))
        )
        for pair in candidates
    }
    top_pairs = sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs]
    return AdditiveModel(
        edges,
        intercept,
        main_effects | boost_terms(top_pairs, (CELLS, CELLS), _fit_pair_tree),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, BINS) * len(values) / BINS)
    )
    lower_indices = (
        np.unique(np.minimum(lower_indices, len(distinct) - 2))
        if len(distinct) > 1
        else lower_indices[:0]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, features.T, strict=True)
    ]


def _flat_indices(bins: Sequence[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return bins[term[0]] // BINS_PER_CELL * CELLS + bins[term[1]] // BINS_PER_CELL


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's regularised Newton step from its gradient and Hessian `sums`."""
    return sums[..., 0] / (sums[..., 1] + L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _leaf_value(sums)


def _fit_feature_tree(histogram: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=0)
    left = histogram.cumsum(axis=0)[:-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if depth == 0 or not (gains > 0).any():
        return np.full(len(histogram), _leaf_value(total))
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1)
            for child in np.split(histogram, [gains.argmax() + 1])
        ]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Compute the four quadrant sums for every pair of split points. The first two axes index the quadrant."""
    cumulative = histogram.cumsum(axis=0).cumsum(axis=1)
    row_cumsum = cumulative[:, -1:]
    col_cumsum = cumulative[-1:, :]
    total = cumulative[-1:, -1:]
    return np.array(
        [
            [cumulative, row_cumsum - cumulative],
            [col_cumsum - cumulative, total - row_cumsum - col_cumsum + cumulative],
        ]
    )


def _interaction_gain(histogram: np.ndarray) -> float:
    return float(_gain(_quadrant_sums(histogram)).sum(axis=(0, 1)).max())


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each feature of a pair and return the leaf value for each cell."""
    quadrants = _quadrant_sums(histogram)
    row_split, col_split = np.unravel_index(
        _gain(quadrants).sum(axis=(0, 1)).argmax(), (CELLS, CELLS)
    )
    quadrant_indices = [
        (np.arange(CELLS) > split).astype(int) for split in (row_split, col_split)
    ]
    return _leaf_value(quadrants[:, :, row_split, col_split])[np.ix_(*quadrant_indices)]
