"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins.

Both are fitted on a dense feature matrix of bounded size and applied to batches inside tasks.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_LEAF_PENALTY = 1.0
_SPLIT_PENALTY = 1.0

# Weight of the raw score, blended in to preserve ranking where the calibration curve is flat.
_TIE_BREAK = 1e-3


class Tree(NamedTuple):
    """A full binary tree in level order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_indices, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


class BoostedTrees(NamedTuple):
    """A tree ensemble that predicts log-odds as a base margin plus each tree's leaf value."""

    base: float
    trees: list[Tree]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.base)
        )


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        calibrated = np.interp(margins, self.margins, self.rates)
        return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * _sigmoid(margins)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    rising: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, splitting on quantile-bin histograms.

    ``rising`` marks features with a monotonicity constraint: their splits must favour higher
    values. Each tree uses a seeded random half of the features so no single feature dominates.
    """
    base_margin = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base_margin, [])
    bin_edges = np.array([_compute_bin_thresholds(values) for values in rows.T])
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]
    )
    rng = np.random.default_rng(0)
    trees = []
    margins = np.full(len(rows), base_margin)
    for _ in range(count):
        probs = _sigmoid(margins)
        sampled = rng.permutation(rows.shape[1])[: -(-rows.shape[1] // 2)]
        features, split_bins, leaves = _grow_tree(
            bins[:, sampled],
            rising[sampled],
            labels - probs,
            probs * (1 - probs),
            depth,
        )
        trees.append(
            Tree(
                sampled[features],
                bin_edges[sampled[features], split_bins],
                learning_rate * leaves,
            )
        )
        margins += trees[-1].predict(rows)
    return BoostedTrees(base_margin, trees)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input gives a zero curve."""
    if not len(margins):
        return Calibration(np.zeros(1), np.zeros(1))
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for value, positives, count in zip(values, np.bincount(inverse, labels), counts):
        lower_bound = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            lower_bound, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((lower_bound, value, positives, count))
    pool_stats = np.array(pools)
    return Calibration(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
    )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return thresholds midway between distinct values; the last one sends every row left."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    rising: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left bin, and each leaf's Newton step."""
    hist_size = bins.shape[1] * _NUM_BINS
    flat_bins = bins + np.arange(bins.shape[1]) * _NUM_BINS
    node, row_indices = np.zeros(len(bins), np.int64), np.arange(len(bins))
    splits = []
    for level in range(depth):
        hist_indices = (flat_bins + node[:, None] * hist_size).ravel()
        left_residual, left_hessian = (
            np.bincount(
                hist_indices, np.repeat(values, bins.shape[1]), hist_size << level
            )
            .reshape(1 << level, -1, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        left_step = left_residual / (left_hessian + _LEAF_PENALTY)
        right_step = right_residual / (
            left_hessian[..., -1:] - left_hessian + _LEAF_PENALTY
        )
        gains = left_residual * left_step + right_residual * right_step
        # The last bin sends every row left (no split), so it is always allowed and not penalized.
        is_decreasing = rising[:, None] & (right_step < left_step)
        gains[..., :-1] -= np.where(is_decreasing, np.inf, _SPLIT_PENALTY)[..., :-1]
        splits.append(gains.reshape(1 << level, -1).argmax(axis=1))
        feature, split_bin = np.divmod(splits[-1][node], _NUM_BINS)
        node = 2 * node + (bins[row_indices, feature] > split_bin)
    leaf_residual, leaf_hessian = (
        np.bincount(node, values, 1 << depth) for values in (residuals, hessians)
    )
    return *np.divmod(np.concatenate(splits), _NUM_BINS), leaf_residual / (
        leaf_hessian + _LEAF_PENALTY
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
