"""Test that training on aggregated row counts yields a forest the raw rows could also produce."""

import subprocess
import sys
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from candlewick.jobs import validation
from candlewick.models import counted_forest, tree_levels
from candlewick.models.forest import DirectionForest, ForestSettings, load_saved_nodes
from candlewick.operators import metrics
from tests.comparison import assert_same_rows, pairwise_auc

COUNTED_FOREST_SETTINGS = ForestSettings(trees=12, max_depth=4, most_single_rows=0)
FEATURE_COLUMNS = ["a", "b", "noise", "gappy"]


def make_training_df(spark, num_rows: int):
    """Generate rows labeled positive when ``a`` and ``b`` both exceed 0.4, with 10% label noise."""

    def hash_uniform(salt: str):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000

    label = ((hash_uniform("a") > 0.4) & (hash_uniform("b") > 0.4)) != (
        hash_uniform("flip") < 0.1
    )
    return spark.range(num_rows).select(
        F.col("id").cast("string").alias("ticker"),
        F.lit("2024-01-01").cast("date").alias("trade_date"),
        *[hash_uniform(name).alias(name) for name in FEATURE_COLUMNS[:3]],
        F.when(hash_uniform("gappy") < 0.5, 1).alias("gappy"),
        label.cast("int").alias("target"),
    )


def test_large_input_is_fully_bootstrapped_without_per_row_sampling(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    forest = DirectionForest.fit(
        make_training_df(spark, 600_000), ForestSettings(3, 1), FEATURE_COLUMNS
    )
    forest.save(spark, str(tmp_path))
    root_weights = [
        row.weight
        for row in load_saved_nodes(spark, str(tmp_path)).where("node_no = 0").collect()
    ]
    assert (
        root_weights == pytest.approx([600_000] * 3, abs=4 * 600_000**0.5)
        and len(set(root_weights)) == 3
    )


def test_counted_forest_matches_row_level_auc_and_is_partition_invariant(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counted_forest, "_CELLS_A_BLOCK", 200)
    train_df = make_training_df(spark, 3000)
    counted_model = DirectionForest.fit(
        train_df, COUNTED_FOREST_SETTINGS, FEATURE_COLUMNS
    )
    row_level_model = DirectionForest.fit(
        train_df,
        replace(COUNTED_FOREST_SETTINGS, most_single_rows=3000),
        FEATURE_COLUMNS,
    )
    predictions = [
        forest.score(train_df).toPandas() for forest in (counted_model, row_level_model)
    ]
    counted_auc, row_level_auc = (
        pairwise_auc(pdf["target"], pdf["probability"]) for pdf in predictions
    )
    assert counted_auc > max(0.85, row_level_auc - 0.01)
    assert {row.feature for row in counted_model.importances(spark).take(2)} == {
        "a",
        "b",
    }
    mllib_scores_df = replace(counted_model, nodes=None).score(train_df)
    assert_same_rows(mllib_scores_df, counted_model.score(train_df))

    DirectionForest.fit(
        train_df.repartition(5), COUNTED_FOREST_SETTINGS, FEATURE_COLUMNS
    ).save(spark, str(tmp_path))
    assert_same_rows(
        DirectionForest.load(spark, str(tmp_path)).score(train_df),
        counted_model.score(train_df),
    )


def test_constant_features_produce_single_node_trees(spark):
    train_df = make_training_df(spark, 50).withColumns(
        {"a": F.lit(None), "b": F.lit(2)}
    )
    forest = DirectionForest.fit(train_df, COUNTED_FOREST_SETTINGS, ["a", "b"])
    assert forest.model.totalNumNodes == COUNTED_FOREST_SETTINGS.trees
    assert forest.score(train_df).select("probability").distinct().count() == 1


@pytest.mark.parametrize("nodes_a_pass", [3, 512])
def test_each_split_maximizes_gain_for_its_feature(monkeypatch, nodes_a_pass):
    monkeypatch.setattr(tree_levels, "_NODES_A_PASS", nodes_a_pass)
    rng = np.random.default_rng(1)
    cells = rng.integers([32, 32, 32, 32, 2], size=(900, 5)).astype(np.uint8)
    counts = rng.integers(1, 5, 900)
    block = pa.record_batch(
        {"block": [0], "cells": [cells.tobytes()], "rows": [counts]}
    )
    tree = tree_levels.leaves(0, 0, np.zeros(1, int), np.zeros((1, 2)))
    while tree["is_open"].any():
        partial_histograms = pa.Table.from_batches(
            tree_levels.histograms({0: tree}, 4, 7, [block])
        )
        tree = tree_levels.split_open_nodes(
            {0: tree}, 4, 7, 5, partial_histograms
        ).to_pandas()

    def weighted_gini(rows: np.ndarray) -> float:
        return 2 * len(rows) * rows[:, -1].var() if len(rows) else 0.0

    rows_by_node = {
        0: cells.repeat(np.random.default_rng([7, 0, 0, 0]).poisson(counts), axis=0)
    }
    for node in tree.itertuples():
        rows = rows_by_node[node.node]
        assert [node.downs, node.ups] == list(np.bincount(rows[:, -1], minlength=2))
        if node.left != node.node:
            values = rows[:, node.feature]
            splits = [
                (rows[values <= threshold], rows[values > threshold])
                for threshold in range(32)
            ]
            gains = [
                (weighted_gini(rows) - sum(map(weighted_gini, split))) / len(rows)
                for split in splits
            ]
            assert [node.gain, gains[node.last_left]] == pytest.approx([max(gains)] * 2)
            rows_by_node[node.left], rows_by_node[node.left + 1] = splits[
                node.last_left
            ]
    assert tree["depth"].max() == 5 and len(tree) > 20


@pytest.mark.parametrize("task", [tree_levels.histograms, tree_levels.split_open_nodes])
def test_tasks_unpickle_without_package_installed(task):
    unpickle_script = "import pickle, sys; sys.modules['candlewick'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task),
        check=True,
    )


def test_candidates_share_one_aggregation_and_respect_size_settings(spark, monkeypatch):
    calls = []
    original_in_blocks = counted_forest._in_blocks
    monkeypatch.setattr(
        counted_forest,
        "_in_blocks",
        lambda df: calls.append(df) or original_in_blocks(df),
    )
    candidates = [
        replace(COUNTED_FOREST_SETTINGS, trees=2, max_depth=1),
        replace(COUNTED_FOREST_SETTINGS, trees=3, max_depth=2),
    ]
    forests = DirectionForest.fit_each(
        make_training_df(spark, 2000), candidates, FEATURE_COLUMNS
    )
    assert [forest.model.totalNumNodes for forest in forests] == [2 * 3, 3 * 7]
    assert len(calls) == 1


def test_histograms_reuse_bootstrap_weights_for_any_cell_count(monkeypatch):
    cells = np.uint8([[3, 0], [3, 1], [9, 1]])
    counts = [1, 300, 5_000_000_000]
    block = pa.record_batch(
        {"block": [4], "cells": [cells.tobytes()], "rows": [counts]}
    )
    weighted_block = tree_levels.with_draws(2, 7, block)
    monkeypatch.setattr(tree_levels, "with_draws", None)
    root = tree_levels.leaves(1, 0, np.zeros(1, int), np.zeros((1, 2)))
    (batch,) = tree_levels.histograms({1: root}, 1, 7, [weighted_block])
    expected = np.zeros((tree_levels.BINS, 2))
    expected[tuple(cells.T)] = np.random.default_rng([7, 0, 1, 4]).poisson(counts)
    assert batch["histogram"][0].as_py() == expected.tobytes()


def test_deep_tree_scores_match_mllib_for_threshold_and_non_finite_values(spark):
    train_df = make_training_df(spark, 1001)
    forest = DirectionForest.fit(
        train_df,
        replace(COUNTED_FOREST_SETTINGS, trees=2, max_depth=10),
        FEATURE_COLUMNS,
    )
    assert max(tree.depth for tree in forest.model.trees) == 10
    thresholds = (
        forest.nodes.loc[forest.nodes["feature"] == "a", "threshold"].unique().tolist()
    )
    edge_case_df = train_df.withColumn(
        "a", F.explode(F.lit([*thresholds, np.nan, np.inf, -np.inf]))
    )
    mllib_scores_df = (
        replace(forest, nodes=None)
        .score(edge_case_df)
        .select(*FEATURE_COLUMNS, "probability")
    )
    scored_df = forest.score(
        mllib_scores_df.withColumnRenamed("probability", "expected")
    )
    assert (
        scored_df.agg(F.max(F.abs(F.col("probability") - F.col("expected")))).first()[0]
        < 1e-12
    )


def test_candidates_train_shared_trees_once(spark, monkeypatch):
    passes = []
    original_deepened = counted_forest.BinnedRows._deepened
    monkeypatch.setattr(
        counted_forest.BinnedRows,
        "_deepened",
        lambda *args: passes.append(1) or original_deepened(*args),
    )
    train_df = make_training_df(spark, 2000)
    candidates = [
        replace(COUNTED_FOREST_SETTINGS, trees=2, max_depth=3),
        replace(COUNTED_FOREST_SETTINGS, trees=3, max_depth=1),
    ]
    forests = DirectionForest.fit_each(
        train_df, [*candidates, replace(candidates[1], seed=5)], FEATURE_COLUMNS
    )
    assert len(passes) == 3 + 1

    def get_sorted_nodes(forest: DirectionForest):
        return forest.nodes.sort_values(["tree_no", "node_no"], ignore_index=True)

    for forest, settings in zip(forests, candidates):
        assert get_sorted_nodes(forest).equals(
            get_sorted_nodes(DirectionForest.fit(train_df, settings, FEATURE_COLUMNS))
        )
    assert not get_sorted_nodes(forests[1]).equals(get_sorted_nodes(forests[2]))


def test_candidates_are_validated_against_one_baseline(spark, monkeypatch):
    summary_inputs = []
    original_summary = metrics.summary
    monkeypatch.setattr(
        metrics,
        "summary",
        lambda df, *args: summary_inputs.append(df) or original_summary(df, *args),
    )
    train_df = make_training_df(spark, 500).withColumn("risk_score", F.col("a"))
    candidates = [
        replace(COUNTED_FOREST_SETTINGS, trees=2, max_depth=depth) for depth in (1, 2)
    ]
    forests = DirectionForest.fit_each(train_df, candidates, FEATURE_COLUMNS)
    unfitted = DirectionForest(FEATURE_COLUMNS, 0, None)
    unfitted_result, *results = validation.evaluate_forests(
        [unfitted, *forests], train_df
    )
    assert [df.count() for df in summary_inputs] == [3 * 500] and unfitted_result == (
        None,
        None,
    )
    for forest, result in zip(forests, results, strict=True):
        scored_pdf = forest.score(train_df).toPandas()
        expected_aucs = [
            pairwise_auc(scored_pdf["target"], scored_pdf[column])
            for column in ("risk_score", "probability")
        ]
        assert list(result) == pytest.approx(expected_aucs)


@pytest.mark.parametrize("width", [1, 12, 13, 25])
def test_cells_of_any_width_are_grouped_by_integer_keys(spark, capsys, width):
    cells = [
        *np.random.default_rng(3).integers(32, size=(20, width)).tolist(),
        [31] * width,
    ]
    cells += cells[::3]
    cells_df = spark.createDataFrame(cells)
    counts_df = counted_forest._count_cells(
        cells_df, [F.col(name) for name in cells_df.columns]
    )
    counts_df.explain()
    assert "concat" not in capsys.readouterr().out.partition("Exchange")[2]
    assert {cell.encode(): n for cell, n in counts_df.collect()} == Counter(
        map(bytes, cells)
    )
