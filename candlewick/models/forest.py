"""A market-wide random forest that predicts whether the next close will be higher."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import pandas as pd
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.indicators import predicted_class
from candlewick.models.counted_forest import bin_training_rows, predict_up_probability
from candlewick.models.inputs import (
    ROWS_PER_TASK,
    available_inputs,
    encoded,
    repartition_deterministically,
)
from candlewick.runtime import run_concurrently, create_literal_df
from candlewick.schemas import BAR_KEY, MODEL_INPUTS
from candlewick.sources.markers import MarkerLog

NODES_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_node int, right_node int, "
    "weight double, up_share double"
)
# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and seed.

    Up to ``most_single_rows`` training rows are fitted directly with MLlib, using one task per
    ``rows_per_task`` rows. Larger inputs are binned and aggregated first; see ``counted_forest``.
    Random sampling also depends on both values, but not on the cluster.
    """

    trees: int = 50
    max_depth: int = 10
    seed: int = 42
    rows_per_task: int = ROWS_PER_TASK
    most_single_rows: int = 500_000


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class DirectionForest:
    """A fitted forest and its input columns. ``model`` is None if the training set was empty.

    A forest trained on aggregated counts has unpruned trees and scores using its ``nodes`` table.
    """

    inputs: list[str]
    train_rows: int
    model: RandomForestClassificationModel | None
    nodes: pd.DataFrame | None = field(default=None, compare=False, repr=False)

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        settings: ForestSettings = DEFAULT_SETTINGS,
        columns: Sequence[str] = MODEL_INPUTS,
    ) -> Self:
        """Fit a forest to ``target``. ``features`` is read twice, so it should be materialized."""
        return cls.fit_each(features, [settings], columns)[0]

    @classmethod
    def fit_each(
        cls,
        features: DataFrame,
        configs: Sequence[ForestSettings],
        columns: Sequence[str] = MODEL_INPUTS,
    ) -> list[Self]:
        """Fit one forest per config concurrently, sharing one cached copy of the training data."""
        inputs = available_inputs(features, columns)
        train_rows = features.count()
        if not train_rows:
            return [cls(inputs, 0, None) for _ in configs]
        if train_rows > min(config.most_single_rows for config in configs):
            binned = bin_training_rows(features, inputs, train_rows)

            def save_and_load(nodes: pd.DataFrame) -> Self:
                return cls._grown(
                    features.sparkSession, binned.store(nodes), inputs, train_rows
                )

            node_tables = binned.grow(
                [(config.trees, config.max_depth, config.seed) for config in configs]
            )
            return run_concurrently(
                features.sparkSession,
                [partial(save_and_load, nodes) for nodes in node_tables],
            )
        # Sorting by a feature makes adjacent rows follow similar tree paths, which is faster.
        sort_cols = [inputs[-1], *BAR_KEY]
        rows_per_task = min(config.rows_per_task for config in configs)
        train_df = repartition_deterministically(
            features, sort_cols, train_rows, rows_per_task
        ).select(
            _input_vector(inputs).alias("input_vector"),
            F.col("target")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        fit_jobs = [
            partial(_build_classifier(config, inputs).fit, train_df)
            for config in configs
        ]
        train_df.persist()
        try:
            models = run_concurrently(features.sparkSession, fit_jobs)
        finally:
            train_df.unpersist()
        # Copying drops the training summary, which would otherwise be serialized with every task.
        return [cls(inputs, train_rows, model.copy()) for model in models]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and the ``probability`` of a rise; both are null without a model."""
        if self.model is None:
            scored_df = df
            probability = F.lit(None).cast("double")
        elif self.nodes is not None:
            scored_df = df
            probability = predict_up_probability(self.nodes, self.inputs)
        else:
            assembled_df = df.withColumn("input_vector", _input_vector(self.inputs))
            scored_df = self.model.transform(assembled_df)
            probability = vector_to_array(F.col("class_probabilities"))[1]
        return (
            scored_df.withColumn("probability", probability)
            .withColumn("prediction", predicted_class(F.col("probability")))
            .select(*df.columns, "prediction", "probability")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` with its normalised Gini importance and its rank (``place``)."""
        scores = (
            self.model.featureImportances.toArray()
            if self.model
            else [0] * len(self.inputs)
        )
        ranked = sorted(zip(self.inputs, scores), key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (name, float(importance), rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]
        return create_literal_df(
            spark, rows, "feature string, importance double, place int"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the forest to ``folder``. The previous version stays current until this commits."""
        model_dir = f"trees-{uuid.uuid4().hex}" if self.model else None
        if self.model:
            self.model.save(f"{folder}/{model_dir}")
        record = {
            "trees": model_dir,
            "inputs": self.inputs,
            "train_rows": self.train_rows,
        }
        _save_log(spark, folder).append(record | {"counted": self.nodes is not None})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest forest in ``folder``. Raises ``FileNotFoundError`` if there is none."""
        record = _latest_save_record(spark, folder)
        model_dir = record["trees"]
        if record.get("counted"):
            return cls._grown(
                spark, f"{folder}/{model_dir}", record["inputs"], record["train_rows"]
            )
        model = (
            RandomForestClassificationModel.load(f"{folder}/{model_dir}")
            if model_dir
            else None
        )
        return cls(record["inputs"], record["train_rows"], model)

    @classmethod
    def _grown(
        cls, spark: SparkSession, folder: str, inputs: list[str], train_rows: int
    ) -> Self:
        model = _set_model_columns(RandomForestClassificationModel.load(folder))
        return cls(
            inputs,
            train_rows,
            model,
            _read_nodes(spark, folder, inputs).toArrow().to_pandas(),
        )


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully saved forest."""
    return _save_log(spark, folder).length > 0


def load_saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved model's Parquet data into a DataFrame with ``NODES_SCHEMA``.

    Rows whose ``feature`` is at most ``threshold`` go to ``left_node``. ``weight`` counts the
    training rows that reach a node, including bootstrap repeats; ``up_share`` is their mean label.
    """
    record = _latest_save_record(spark, folder)
    if not record["trees"]:
        return create_literal_df(spark, [], NODES_SCHEMA)
    return _read_nodes(spark, f"{folder}/{record['trees']}", record["inputs"])


def _read_nodes(spark: SparkSession, model_folder: str, inputs: list[str]) -> DataFrame:
    node = F.col("nodeData")
    downs = node["impurityStats"][0]
    ups = node["impurityStats"][1]
    split_cols = {
        "feature": F.get(F.lit(inputs), node["split"]["featureIndex"]),
        "threshold": F.get(node["split"]["leftCategoriesOrThreshold"], 0),
        "left_node": node["leftChild"],
        "right_node": node["rightChild"],
    }
    return spark.read.parquet(f"{model_folder}/data").select(
        F.col("treeID").alias("tree_no"),
        node["id"].alias("node_no"),
        *[
            F.when(node["leftChild"] >= 0, value).alias(name)
            for name, value in split_cols.items()
        ],
        (downs + ups).alias("weight"),
        F.coalesce(F.try_divide(ups, downs + ups), F.lit(0.0)).alias("up_share"),
    )


def _save_log(spark: SparkSession, folder: str) -> MarkerLog:
    return MarkerLog(spark, f"{folder}/_saves")


def _latest_save_record(spark: SparkSession, folder: str) -> dict:
    record = _save_log(spark, folder).last()
    if record is None:
        raise FileNotFoundError(f"no forest is saved in {folder}")
    return record


def _input_vector(inputs: Sequence[str]) -> Column:
    return array_to_vector(F.array([encoded(name) for name in inputs]))


def _set_model_columns(
    model: RandomForestClassificationModel,
) -> RandomForestClassificationModel:
    configured = model.setFeaturesCol("input_vector").setProbabilityCol(
        "class_probabilities"
    )
    return configured.setPredictionCol("").setRawPredictionCol("")


def _build_classifier(
    settings: ForestSettings, inputs: Sequence[str]
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="input_vector",
        probabilityCol="class_probabilities",
        predictionCol="",
        rawPredictionCol="",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        # Consider sqrt(n) of the n features per split, rounded down rather than up.
        featureSubsetStrategy=str(math.isqrt(len(inputs))),
    )
