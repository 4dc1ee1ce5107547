"""Task-side random forest routines: level-wise histogram building, split selection and scoring.

A tree is a table with ``TREE_SCHEMA`` in which row n is node n. Bins up to ``last_left`` go to
node ``left``, and the rest go to node ``left + 1``. A leaf points to itself.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

BINS = 32
TREE_SCHEMA = (
    "tree long, node long, depth long, downs double, ups double, feature long, last_left long, "
    "left long, gain double, is_open boolean"
)
# Levels with more nodes take several passes, which bounds the size of a task's histograms.
_NODES_A_PASS = 512
# Number of levels that take one pass each. They are identical regardless of the final tree depth.
SINGLE_PASS_LEVELS = _NODES_A_PASS.bit_length()
# Up to this depth, a path fits in one byte and per-node row bitmaps are cheaper than lookups.
_TOP_LEVELS = 8


class TreeLayout(NamedTuple):
    """Array layout of a tree for vectorized traversal of ``depth`` levels.

    ``children`` holds each node's left and right child. For each top level, ``questions`` holds
    its nodes' indices into ``_build_split_bitmaps``. ``ends`` maps each path to its end node.
    """

    feature: np.ndarray
    last_left: np.ndarray
    children: np.ndarray
    depth: int
    questions: list[np.ndarray]
    ends: np.ndarray


def build_tree_layout(
    feature: np.ndarray, last_left: np.ndarray, children: np.ndarray, depth: int
) -> TreeLayout:
    """Build a tree's ``TreeLayout``. Bit n of a path is set if it branches right at level n."""
    level_nodes = np.zeros(1, np.intp)
    bitmap_indices = []
    for _ in range(min(depth, _TOP_LEVELS)):
        bitmap_indices.append(
            feature[level_nodes] * (BINS + 1) + last_left[level_nodes]
        )
        level_nodes = children[level_nodes].T.ravel()
    return TreeLayout(
        feature,
        last_left.astype(np.uint8),
        children,
        depth,
        bitmap_indices,
        level_nodes,
    )


def leaves(
    tree: int, first_node_id: int, depth: np.ndarray, class_weights: np.ndarray
) -> pd.DataFrame:
    """Create open leaves with the given ``class_weights``, numbered from ``first_node_id``."""
    node_ids = first_node_id + np.arange(len(depth))
    position_cols = {"tree": tree, "node": node_ids, "depth": depth}
    weight_cols = {"downs": class_weights[:, 0], "ups": class_weights[:, 1]}
    leaf_defaults = {
        "feature": 0,
        "last_left": BINS,
        "left": node_ids,
        "gain": 0.0,
        "is_open": True,
    }
    return pd.DataFrame(position_cols | weight_cols | leaf_defaults)


def with_draws(trees: int, seed: int, blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each block's ``rows`` with ``draws``: Poisson bootstrap weights per tree and cell."""
    packed_weights = []
    for block_id, row_counts in zip(blocks["block"].to_pylist(), blocks["rows"]):
        counts = row_counts.values.to_numpy()
        rngs = (
            np.random.default_rng([seed % 2**64, 0, tree_id, block_id])
            for tree_id in range(trees)
        )
        weights = (rng.poisson(counts) for rng in rngs)
        packed_weights.append(
            [w.astype(np.min_scalar_type(w.max())).tobytes() for w in weights]
        )
    return pa.record_batch({"cells": blocks["cells"], "draws": packed_weights})


def histograms(
    trees: dict[int, pd.DataFrame],
    inputs: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a task's bootstrap weights per tree by candidate feature, open node, bin and class.

    Blocks without precomputed weights from ``with_draws`` are sampled for this pass only.
    """
    pass_states = {
        tree_id: _prepare_next_pass(tree, inputs, seed)
        for tree_id, tree in trees.items()
    }
    for batch in batches:
        sampled = (
            batch
            if "draws" in batch.schema.names
            else with_draws(max(trees) + 1, seed, batch)
        )
        for cells, draws in zip(sampled["cells"], sampled["draws"]):
            bins = np.frombuffer(cells.as_buffer(), np.uint8).reshape(-1, inputs + 1)
            split_bitmaps = _build_split_bitmaps(bins)
            row_offsets = np.arange(0, bins.size, inputs + 1)
            bin_and_class = 2 * bins + bins[:, -1:]
            for tree_id, (
                layout,
                node_offsets,
                candidates,
                tree_histograms,
            ) in pass_states.items():
                packed_weights = draws[tree_id].as_buffer()
                weights = np.frombuffer(
                    packed_weights, f"u{packed_weights.size // len(bins)}"
                ).astype(float)
                node_ids = _traverse_tree(layout, bins, row_offsets, split_bitmaps)
                slot_offsets = node_offsets.take(node_ids)
                for histogram, candidate in zip(tree_histograms, candidates):
                    bin_offsets = bin_and_class.take(
                        row_offsets + candidate.take(node_ids)
                    )
                    np.add.at(histogram, slot_offsets + bin_offsets, weights)
    for tree_id, (*_, tree_histograms) in pass_states.items():
        yield pa.record_batch(
            {
                "tree": [tree_id],
                "histogram": [tree_histograms[:, : -2 * BINS].tobytes()],
            }
        )


def split_open_nodes(
    trees: dict[int, pd.DataFrame],
    inputs: int,
    seed: int,
    max_depth: int,
    parts: pa.Table,
) -> pa.Table:
    """Merge one tree's partial ``histograms`` and split each node on its highest Gini gain."""
    tree_id = parts["tree"][0].as_py()
    tree = trees[tree_id].copy()
    nodes, candidates = _sample_candidate_features(tree, inputs, seed)
    histogram = sum(np.frombuffer(part.as_buffer()) for part in parts["histogram"])
    cumulative = histogram.reshape(-1, len(nodes), BINS, 2).cumsum(axis=2)
    left_counts = np.concatenate(cumulative, axis=1)
    node_counts = cumulative[0, :, -1]
    child_counts = np.stack([left_counts, node_counts[:, None] - left_counts], axis=2)
    weights = child_counts.sum(axis=3)
    up_fractions = child_counts[..., 1] / np.maximum(weights, 1)
    balance = weights.prod(axis=2) / np.maximum(weights.sum(axis=2), 1) ** 2
    gains = 2 * balance * (up_fractions[..., 0] - up_fractions[..., 1]) ** 2

    depth = tree["depth"].to_numpy()[nodes]
    to_split = np.flatnonzero((gains.max(axis=1) > 0) & (depth < max_depth))
    best = gains[to_split].argmax(axis=1)
    tree.loc[nodes, ["downs", "ups"]] = node_counts
    tree.loc[nodes, "is_open"] = False
    tree.loc[nodes[to_split], "feature"] = candidates[best // BINS, to_split]
    tree.loc[nodes[to_split], "last_left"] = best % BINS
    tree.loc[nodes[to_split], "left"] = len(tree) + 2 * np.arange(len(to_split))
    tree.loc[nodes[to_split], "gain"] = gains[to_split, best]
    children = leaves(
        tree_id,
        len(tree),
        depth[to_split].repeat(2) + 1,
        child_counts[to_split, best].reshape(-1, 2),
    )
    children["is_open"] = (
        (children["depth"] < max_depth)
        & (children["downs"] > 0)
        & (children["ups"] > 0)
    )
    return pa.Table.from_pandas(pd.concat([tree, children]), preserve_index=False)


def mean_up_share(
    trees: Sequence[tuple[TreeLayout, np.ndarray]],
    edges: Sequence[np.ndarray],
    columns: Sequence[pa.Array],
) -> pa.Array:
    """Return each row's mean up probability. Each tree is a (layout, node probabilities) pair."""
    binned = [
        bin_edges.searchsorted(column.to_numpy())
        for bin_edges, column in zip(edges, columns)
    ]
    bins = np.column_stack(binned).astype(np.uint8)
    split_bitmaps = _build_split_bitmaps(bins)
    row_offsets = np.arange(0, bins.size, len(columns))
    total = np.zeros(len(bins))
    for layout, up_probabilities in trees:
        total += up_probabilities.take(
            _traverse_tree(layout, bins, row_offsets, split_bitmaps)
        )
    return pa.array(total / len(trees))


def _sample_candidate_features(
    tree: pd.DataFrame, inputs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return this pass's open nodes and their sampled candidate features, one column per node."""
    nodes = np.flatnonzero(tree["is_open"])[:_NODES_A_PASS]
    rng = np.random.default_rng([seed % 2**64, 1, tree["tree"][0], nodes[0]])
    return nodes, rng.random((inputs, len(nodes))).argsort(axis=0)[: math.isqrt(inputs)]


def _prepare_next_pass(tree: pd.DataFrame, inputs: int, seed: int) -> tuple:
    """Return the layout, per-node histogram offsets and candidate features, and empty histograms."""
    nodes, candidates = _sample_candidate_features(tree, inputs, seed)
    left = tree["left"].to_numpy()
    children = np.column_stack([left, left + (left != np.arange(len(tree)))])
    splits = (tree[name].to_numpy() for name in ("feature", "last_left"))
    layout = build_tree_layout(*splits, children, tree["depth"][nodes[-1]])

    # Cells that reach none of this pass's nodes go to an extra slot, which is discarded later.
    slots = np.full(len(tree), len(nodes))
    slots[nodes] = np.arange(len(nodes))
    tree_histograms = np.zeros((len(candidates), (len(nodes) + 1) * BINS * 2))
    return (
        layout,
        slots * BINS * 2,
        candidates.take(slots, axis=1, mode="clip"),
        tree_histograms,
    )


def _build_split_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Build one bitmap per feature and ``last_left`` threshold, marking the rows that go right."""
    last_left = np.arange(BINS + 1, dtype=np.uint8)[:, None]
    return np.concatenate(
        [np.packbits(column > last_left, axis=1) for column in bins.T.copy()]
    )


def _traverse_tree(
    layout: TreeLayout, bins: np.ndarray, start: np.ndarray, split_bitmaps: np.ndarray
) -> np.ndarray:
    """Return the node that each row of ``bins`` reaches. ``start`` holds the flat row offsets."""
    path = np.zeros(len(bins), np.uint8)
    path_bitmaps = np.empty((len(layout.ends), split_bitmaps.shape[1]), np.uint8)
    path_bitmaps[0] = 255
    for indices in layout.questions:
        left = path_bitmaps[: len(indices)]
        right = path_bitmaps[len(indices) : 2 * len(indices)]
        split_bitmaps.take(indices, axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        path += np.unpackbits(np.bitwise_or.reduce(right), count=len(bins)) * np.uint8(
            len(indices)
        )
    node_ids = layout.ends.take(path)
    for _ in range(layout.depth - len(layout.questions)):
        goes_right = bins.take(
            start + layout.feature.take(node_ids)
        ) > layout.last_left.take(node_ids)
        node_ids = layout.children.take(2 * node_ids + goes_right)
    return node_ids
