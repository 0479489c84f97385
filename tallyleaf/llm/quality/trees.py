"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for ensemble size, tree depth and regularisation."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row.

    At node n, values above the threshold go to the right child, 2n + 2.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, settings: TreeSettings
    ) -> "FlatTrees":
        """Minimise logistic loss with Newton steps, using feature quantiles as split candidates."""
        quantiles = np.arange(1, settings.bins) / settings.bins
        bin_edges = np.full((rows.shape[1], settings.bins), np.inf)
        if len(rows):
            bin_edges[:, :-1] = np.quantile(
                rows, quantiles, axis=0, method="midpoint"
            ).T
        binned = np.column_stack(list(map(np.searchsorted, bin_edges, rows.T)))
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), bias)
        trees = []
        for _ in range(settings.trees):
            probs = _sigmoid(margins)
            features, bins, leaves, leaf_indices = _grow_tree(
                binned, labels - probs, probs * (1 - probs), settings
            )
            margins += leaves[leaf_indices]
            trees.append((features, bin_edges[features, bins], leaves))
        return cls(bias, *map(np.array, zip(*trees, strict=True)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorising each level over all rows and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split features, split bins, leaf values and per-row leaf indices.

    If no split improves a node, it splits above the last bin so that all rows go left.
    """
    n_rows, n_features = binned.shape
    bin_offsets = binned + np.arange(n_features) * settings.bins
    weights = [np.repeat(residuals, n_features), np.repeat(hessians, n_features), None]
    node = np.zeros(n_rows, np.int64)
    splits = []
    for level in range(settings.depth):
        shape = (1 << level, n_features, settings.bins)
        index = (bin_offsets + node[:, None] * n_features * settings.bins).ravel()
        left = np.cumsum(
            [np.bincount(index, w, np.prod(shape)).reshape(shape) for w in weights], 3
        )
        right = left[..., -1:] - left
        gain = sum(side[0] ** 2 / (side[1] + settings.ridge) for side in (left, right))
        too_small = np.minimum(left[2], right[2]) < settings.min_leaf_rows
        gain[..., :-1][too_small[..., :-1]] = -1
        feature, split_bin = np.divmod(
            gain.reshape(shape[0], -1).argmax(axis=1), settings.bins
        )
        node = 2 * node + (binned[np.arange(n_rows), feature[node]] > split_bin[node])
        splits.append([feature, split_bin])
    resid_sum, hess_sum = (
        np.bincount(node, w, 1 << settings.depth) for w in (residuals, hessians)
    )
    leaves = settings.learning_rate * resid_sum / (hess_sum + settings.ridge)
    return *np.concatenate(splits, axis=1), leaves, node
