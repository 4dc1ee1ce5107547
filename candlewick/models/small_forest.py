"""A random forest for a single ticker's few hundred rows, trained inside one Spark task.

MLlib runs several distributed jobs per forest, which suits one large model but is too expensive for
one model per ticker. Here all trees are grown together, level by level, from histograms.
"""

import math

import numpy as np
import pyarrow as pa

_BINS = 32


def score_later_rows(
    inputs: list[str], trees: int, depth: int, seed: int, history: pa.Table
) -> pa.Table:
    """Fit on a ticker's first ``train_rows`` rows and return the rest with a ``probability``."""
    history = history.sort_by("trade_date")
    train_rows = history["train_rows"][0].as_py()
    values = np.column_stack([history[name].to_numpy() for name in inputs])
    labels = history["target"].to_numpy()[:train_rows]
    probabilities = predict_up_probabilities(values, labels, trees, depth, seed)[
        train_rows:
    ]
    return (
        history.slice(train_rows)
        .drop_columns(inputs)
        .append_column("probability", [probabilities])
    )


def predict_up_probabilities(
    values: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> np.ndarray:
    """Fit a forest on the first ``len(labels)`` rows and return P(label = 1) for every row."""
    rng = np.random.default_rng(seed)
    (num_rows, num_features), train_rows = values.shape, len(labels)
    edges = np.quantile(
        values[:train_rows], np.arange(1, _BINS) / _BINS, axis=0, method="lower"
    )
    bins = np.column_stack(
        [np.searchsorted(*column) for column in zip(edges.T, values.T)]
    )
    row_offsets = np.arange(num_rows) * num_features
    bootstrap_counts = rng.multinomial(
        train_rows, np.full(train_rows, 1 / train_rows), size=trees
    )

    # Nodes are numbered across all trees; node k's children are 2k and 2k + 1 of the next level.
    node = np.repeat(np.arange(trees)[:, None], num_rows, axis=1)
    sample_trees, sample_rows = np.nonzero(bootstrap_counts)
    weights = bootstrap_counts[sample_trees, sample_rows]
    up_weights = weights * labels[sample_rows]
    for level in range(depth):
        shuffled_features = rng.random((trees << level, num_features)).argsort(axis=1)
        candidates = shuffled_features[:, : math.isqrt(num_features)]
        sample_nodes = node[sample_trees, sample_rows]
        candidate_bins = bins.take(
            row_offsets[sample_rows, None] + candidates.take(sample_nodes, axis=0)
        )
        feature, split_bin = _find_best_splits(
            candidates, sample_nodes, candidate_bins, weights, up_weights
        )
        node = 2 * node + (
            bins.take(row_offsets + feature.take(node)) > split_bin.take(node)
        )

    leaf = node[sample_trees, sample_rows]
    return (
        np.bincount(leaf, up_weights)[node] / np.bincount(leaf, weights)[node]
    ).mean(axis=0)


def _find_best_splits(
    candidates: np.ndarray,
    node: np.ndarray,
    candidate_bins: np.ndarray,
    weights: np.ndarray,
    up_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate feature and split bin that minimise Gini impurity for each node.

    For each sampled row, ``node`` holds its node and ``candidate_bins`` its bins for that node's
    ``candidates``. Bins up to and including the split bin go left. A node that can't be split
    sends all rows left.
    """
    num_nodes, num_candidates = candidates.shape
    flat_idx = (
        (node * num_candidates + np.arange(num_candidates)[:, None]) * _BINS
        + candidate_bins.T
    ).ravel()

    def sum_by_side(row_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histogram = np.bincount(
            flat_idx,
            np.tile(row_weights, num_candidates),
            num_nodes * num_candidates * _BINS,
        )
        cumulative = histogram.reshape(num_nodes, num_candidates, _BINS).cumsum(axis=2)
        return cumulative, cumulative[:, :, -1:] - cumulative

    (left, right), (left_ups, right_ups) = sum_by_side(weights), sum_by_side(up_weights)
    purity = left_ups**2 / np.maximum(left, 1) + right_ups**2 / np.maximum(right, 1)
    purity = np.where((left > 0) & (right > 0), purity, -1).reshape(num_nodes, -1)
    best_idx, split_bin = np.divmod(purity.argmax(axis=1), _BINS)
    return candidates[np.arange(num_nodes), best_idx], np.where(
        purity.max(axis=1) < 0, _BINS, split_bin
    )
