"""Gradient-boosted trees for small nonnegative integer features (Friedman, 2001).

The trees are stored as plain arrays because the training set is a bounded sample and scoring runs
inside Python tasks, where a fitted MLlib model can't be called.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n has children 2n and 2n + 1; the root is 1."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each feature row."""
        binned = np.minimum(features, _BINS - 1)
        n_leaves = self.leaves.shape[1]
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(features))[:, None]
        nodes = np.ones((len(features), len(trees)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = binned[rows, self.split_features[trees, nodes]]
            nodes = 2 * nodes + (feature_values > self.split_values[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss, using Newton steps and histogram-based splits."""
    binned = np.minimum(features, _BINS - 1)
    n_rows, n_features = binned.shape
    feature_bins = binned + _BINS * np.arange(n_features)
    n_leaves = 1 << depth
    model = BoostedTrees(
        *np.zeros((2, n_trees, n_leaves), np.int64), np.zeros((n_trees, n_leaves))
    )
    margins = np.zeros(n_rows)
    for tree in range(n_trees):
        probs = sigmoid(margins)
        derivatives = labels - probs, probs * (1 - probs)
        hist_weights = [np.repeat(values, n_features) for values in derivatives]
        nodes = np.ones(n_rows, np.int64)
        for level_start in (1 << level for level in range(depth)):
            hist_indices = (
                feature_bins + (nodes - level_start)[:, None] * n_features * _BINS
            ).ravel()
            grad, hess = (
                np.bincount(hist_indices, values, level_start * n_features * _BINS)
                .reshape(level_start, n_features, _BINS)
                .cumsum(axis=2)
                for values in hist_weights
            )
            right_grad = grad[..., -1:] - grad
            right_hess = hess[..., -1:] - hess
            gains = grad**2 / (hess + 1) + right_grad**2 / (right_hess + 1)
            best_splits = np.divmod(
                gains.reshape(level_start, -1).argmax(axis=1), _BINS
            )
            level = slice(level_start, 2 * level_start)
            model.split_features[tree, level], model.split_values[tree, level] = (
                best_splits
            )
            feature_values = binned[
                np.arange(n_rows), model.split_features[tree, nodes]
            ]
            nodes = 2 * nodes + (feature_values > model.split_values[tree, nodes])
        grad, hess = (
            np.bincount(nodes - n_leaves, values, n_leaves) for values in derivatives
        )
        model.leaves[tree] = learning_rate * grad / (hess + 1)
        margins += model.leaves[tree, nodes - n_leaves]
    return model
