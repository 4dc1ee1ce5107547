"""A random forest for large datasets, trained on aggregated counts of binned rows.

Trees depend only on binned feature values, so Spark first counts the rows in each cell: a distinct
combination of feature bins and label. Bagging samples each row Poisson(1) times, so a cell of n
rows is sampled Poisson(n) times. This is equivalent to sampling rows individually, but each tree
level costs just one pass over the cells. Bootstrap weights are sampled once and cached, usually as
one byte per cell and tree.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.models import tree_levels
from candlewick.models.inputs import encoded
from candlewick.models.tree_levels import (
    BINS,
    SINGLE_PASS_LEVELS,
    TREE_SCHEMA,
    TreeLayout,
    histograms,
    leaves,
    mean_up_share,
    build_tree_layout,
    split_open_nodes,
    with_draws,
)
from candlewick.runtime import run_concurrently, materialized, new_scratch_folder
from candlewick.schemas import BAR_KEY

cloudpickle.register_pickle_by_value(tree_levels)

# As in MLlib, bin edges are estimated from a sample. All rows are then binned and counted.
_BIN_EDGE_SAMPLE_ROWS = 50_000
# Bootstrap sampling is seeded per block, so it depends on this value and not on the cluster.
_CELLS_A_BLOCK = 20_000
_MAX_BLOCKS_PER_TASK = 64
_BITS_PER_BIN = (BINS - 1).bit_length()
_BINS_PER_WORD = 63 // _BITS_PER_BIN
_BOOTSTRAP_SCHEMA = "cells binary, draws array<binary>"


@dataclass(frozen=True)
class BinnedRows:
    """Training data aggregated into ``blocks`` of cell counts, with each feature's bin ``edges``."""

    blocks: DataFrame
    edges: list[np.ndarray]

    def grow(self, configs: Sequence[tuple[int, int, int]]) -> list[pd.DataFrame]:
        """Train a forest for each (tree count, max depth, seed) config and return the node tables.

        For a given seed, a smaller forest equals the first trees of a larger one, truncated in
        depth. Shared trees are therefore trained once and truncated to each forest's size.
        """
        group_keys = [
            (seed, max(depth, SINGLE_PASS_LEVELS)) for _, depth, seed in configs
        ]
        depths = {key: {} for key in group_keys}
        for key, (num_trees, depth, _) in zip(group_keys, configs):
            depths[key] |= {
                n: max(depth, depths[key].get(n, 0)) for n in range(num_trees)
            }
        fit_jobs = [
            partial(self._grown, tree_depths, seed)
            for (seed, _), tree_depths in depths.items()
        ]
        nodes = dict(zip(depths, run_concurrently(self.blocks.sparkSession, fit_jobs)))
        return [
            _truncate_forest(nodes[key], *size)
            for key, (*size, _) in zip(group_keys, configs)
        ]

    def store(self, nodes: pd.DataFrame) -> str:
        """Save a forest trained on these rows as an MLlib model and return its folder."""
        edges = np.array(
            [
                np.pad(bin_edges, (0, BINS + 1 - len(bin_edges)))
                for bin_edges in self.edges
            ]
        )
        nodes = nodes.assign(threshold=edges[nodes["feature"], nodes["last_left"]])
        table = pa.Table.from_pandas(nodes, preserve_index=False)
        nodes_df = self.blocks.sparkSession.createDataFrame(table)
        return _stored(nodes_df, nodes["tree"].nunique(), len(edges))

    def _grown(self, depths: dict[int, int], seed: int) -> pd.DataFrame:
        """Grow all trees together, level by level, each to its own maximum depth."""
        forest = {n: leaves(n, 0, np.zeros(1, int), np.zeros((1, 2))) for n in depths}
        bootstrap = partial(with_draws, len(depths), seed)
        bagged_df = self.blocks.mapInArrow(
            lambda batches: map(bootstrap, batches), _BOOTSTRAP_SCHEMA
        ).persist()
        try:
            while active_trees := {
                n: tree for n, tree in forest.items() if tree["is_open"].any()
            }:
                forest |= self._deepened(bagged_df, active_trees, depths, seed)
        finally:
            bagged_df.unpersist()
        return pd.concat(forest.values(), ignore_index=True)

    def _deepened(
        self,
        bagged_df: DataFrame,
        trees: dict[int, pd.DataFrame],
        depths: dict[int, int],
        seed: int,
    ) -> dict[int, pd.DataFrame]:
        num_features = len(self.edges)

        def split_nodes(group: pa.Table) -> pa.Table:
            return split_open_nodes(
                trees, num_features, seed, depths[group["tree"][0].as_py()], group
            )

        build_histograms = partial(histograms, trees, num_features, seed)
        partial_histograms = bagged_df.mapInArrow(
            build_histograms, "tree long, histogram binary"
        )
        # Repartition explicitly, or Spark would coalesce the small histograms into a single task.
        num_partitions = min(
            len(trees), bagged_df.sparkSession.sparkContext.defaultParallelism
        )
        nodes = (
            partial_histograms.repartition(num_partitions, "tree")
            .groupBy("tree")
            .applyInArrow(split_nodes, TREE_SCHEMA)
        )
        nodes_by_tree = nodes.toArrow().sort_by("node").to_pandas().groupby("tree")
        return {tree_id: tree.reset_index(drop=True) for tree_id, tree in nodes_by_tree}


def bin_training_rows(
    features: DataFrame, inputs: Sequence[str], rows: int
) -> BinnedRows:
    """Bin ``features`` and count the rows per cell. ``rows`` is the total input row count."""
    names = [f"input_{i}" for i in range(len(inputs))]
    encoded_cols = [encoded(column).alias(name) for column, name in zip(inputs, names)]
    is_sampled = F.xxhash64(*BAR_KEY) % math.ceil(rows / _BIN_EDGE_SAMPLE_ROWS) == 0
    sample = features.where(is_sampled).select(encoded_cols).toArrow()
    edges = [_compute_bin_edges(column.to_numpy()) for column in sample.columns]

    # Bucketizer's upper bounds are exclusive, but a value equal to a split threshold must go left.
    splits = [
        [-math.inf, *np.nextafter(bin_edges, math.inf).tolist(), math.inf]
        for bin_edges in edges
    ]
    bin_cols = [f"{name}_bin" for name in names]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=names, outputCols=bin_cols)
    binned = bucketizer.transform(features.select(*encoded_cols, "target"))
    cells = materialized(
        _count_cells(binned, [*map(F.col, bin_cols), _validated_label()])
    )
    return BinnedRows(_in_blocks(cells), edges)


def predict_up_probability(nodes: pd.DataFrame, inputs: Sequence[str]) -> Column:
    """Predict the probability of a rise from a model's exported nodes.

    NumPy traverses full trees faster than the MLlib model does.
    """
    edges = []
    binned = nodes.assign(input_no=0, last_left=BINS)
    for feature_idx, name in enumerate(inputs):
        splits_on_feature = nodes["feature"] == name
        thresholds = nodes.loc[splits_on_feature, "threshold"].to_numpy(float)
        edges.append(np.unique(thresholds))
        binned.loc[splits_on_feature, "input_no"] = feature_idx
        binned.loc[splits_on_feature, "last_left"] = edges[-1].searchsorted(thresholds)
    trees = [
        _prepare_scoring_tree(tree.sort_values("node_no"))
        for _, tree in binned.groupby("tree_no")
    ]

    @F.arrow_udf("double")
    def predict_udf(*columns: pa.Array) -> pa.Array:
        return mean_up_share(trees, edges, columns)

    return predict_udf(*map(encoded, inputs))


def _prepare_scoring_tree(tree: pd.DataFrame) -> tuple[TreeLayout, np.ndarray]:
    child_cols = [
        tree[side].fillna(tree["node_no"]) for side in ("left_node", "right_node")
    ]
    children = np.column_stack(child_cols).astype(np.intp)
    depth, frontier = 0, np.zeros(1, np.intp)
    while (internal_nodes := frontier[children[frontier, 0] != frontier]).size:
        depth = depth + 1
        frontier = children[internal_nodes].ravel()
    splits = (tree[name].to_numpy(np.intp) for name in ("input_no", "last_left"))
    return build_tree_layout(*splits, children, depth), tree["up_share"].to_numpy(float)


def _truncate_forest(nodes: pd.DataFrame, trees: int, max_depth: int) -> pd.DataFrame:
    """Keep the first ``trees`` trees down to ``max_depth``, making nodes at that depth leaves."""
    subset = nodes[(nodes["tree"] < trees) & (nodes["depth"] <= max_depth)]
    return subset.assign(
        left=subset["left"].where(subset["depth"] < max_depth, subset["node"])
    )


def _validated_label() -> Column:
    valid_label = F.when(F.col("target").isin(0, 1), F.col("target").cast("long"))
    return valid_label.otherwise(F.raise_error("every target must be 0 or 1"))


def _count_cells(rows: DataFrame, bin_cols: Sequence[Column]) -> DataFrame:
    """Count rows per ``cell``, a string key with one character for each of ``bin_cols``.

    Rows are grouped on bit-packed integers, so the string is built only once per cell.
    """
    words, characters = {}, []
    for i, bin_col in enumerate(bin_cols):
        word, shift = f"word_{i // _BINS_PER_WORD}", i % _BINS_PER_WORD * _BITS_PER_BIN
        words[word] = words.get(word, 0) + F.shiftleft(bin_col.cast("long"), shift)
        characters.append(F.char(F.shiftright(word, shift) % 2**_BITS_PER_BIN))
    counts = rows.groupBy(
        *[packed.alias(word) for word, packed in words.items()]
    ).count()
    return counts.select(F.concat(*characters).alias("cell"), "count")


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return at least one edge, using midpoints between values for roughly equal-frequency bins."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(edges) >= BINS:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
        )
        edges = edges.take(quantile_indices, mode="clip")
    return np.unique(edges) if len(edges) else np.zeros(1)


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Return one row per ``block``: sorted ``cells`` (one byte per bin) and counts in ``rows``."""
    num_blocks = math.ceil(cells.count() / _CELLS_A_BLOCK)
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, num_cores * math.ceil(num_blocks / num_cores / _MAX_BLOCKS_PER_TASK)
    )
    return (
        cells.withColumn(
            "block", F.pmod(F.xxhash64("cell"), F.lit(num_blocks)).cast("int")
        )
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "count"))).alias("counted"))
        .select(
            "block",
            F.array_join("counted.cell", "").cast("binary").alias("cells"),
            F.col("counted.count").alias("rows"),
        )
    )


def _stored(nodes: DataFrame, trees: int, inputs: int) -> str:
    """Write the nodes to a new folder in MLlib's random forest format and return its path."""
    spark = nodes.sparkSession
    folder = new_scratch_folder(spark, "grown-forest")
    downs = F.col("downs")
    ups = F.col("ups")
    left = F.col("left").cast("int")

    def when_internal(value: Column, leaf_value: object = -1) -> Column:
        return F.when(left != F.col("node"), value).otherwise(leaf_value)

    def build_metadata(class_name: str, **params: int) -> Column:
        identifiers = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": class_name,
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        param_maps = {"paramMap": {"impurity": "gini", **params}, "defaultParamMap": {}}
        dimensions = {"numFeatures": inputs, "numClasses": 2, **params}
        return F.lit(
            json.dumps(identifiers | provenance | param_maps | dimensions)
        ).alias("metadata")

    split = F.struct(
        when_internal(F.col("feature").cast("int")).alias("featureIndex"),
        when_internal(F.array("threshold"), F.array()).alias(
            "leftCategoriesOrThreshold"
        ),
        F.lit(-1).alias("numCategories"),
    )
    node_data = F.struct(
        F.col("node").cast("int").alias("id"),
        (ups > downs).cast("double").alias("prediction"),
        (2 * downs * ups / F.greatest(downs + ups, F.lit(1)) ** 2).alias("impurity"),
        F.array(downs, ups).alias("impurityStats"),
        (downs + ups).cast("long").alias("rawCount"),
        when_internal(F.col("gain")).alias("gain"),
        when_internal(left).alias("leftChild"),
        when_internal(left + 1).alias("rightChild"),
        split.alias("split"),
    )
    tree_id = F.col("tree").cast("int").alias("treeID")
    nodes.select(tree_id, node_data.alias("nodeData")).write.parquet(f"{folder}/data")
    trees_df = spark.range(trees, numPartitions=1).toDF("tree")
    tree_cols = [
        tree_id,
        build_metadata("DecisionTreeClassificationModel"),
        F.lit(1.0).alias("weights"),
    ]
    trees_df.select(tree_cols).write.parquet(f"{folder}/treesMetadata")
    forest_metadata = build_metadata("RandomForestClassificationModel", numTrees=trees)
    trees_df.limit(1).select(forest_metadata).write.text(f"{folder}/metadata")
    return folder
