"""Out-of-time validation: fit forests on earlier data and evaluate them on later data."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.indicators import predicted_class
from candlewick.jobs.training import FALLBACK_PREDICTION, build_training_rows
from candlewick.models.forest import DEFAULT_SETTINGS, DirectionForest, ForestSettings
from candlewick.operators import metrics
from candlewick.operators.splits import is_test, is_train, time_split
from candlewick.runtime import run_concurrently, create_literal_df, materialized
from candlewick.schemas import BAR_KEY, MODEL_INPUTS, PREDICTION_COLUMNS
from candlewick.sources.tables import replace_table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """ROC AUC of the risk score baseline and of a forest; None without a model or test rows."""

    baseline_auc: float | None = None
    roc_auc: float | None = None


def compare_with_baseline(predictions: Sequence[DataFrame]) -> DataFrame:
    """Compute ``accuracy``, ``roc_auc`` and ``baseline_auc`` per prediction set (``set_no``).

    The baseline ranks the same rows by risk score alone. Sets with no predictions are omitted.
    """
    indexed_dfs = [
        df.withColumn("set_no", F.lit(i)) for i, df in enumerate(predictions)
    ]
    long_scores = (
        reduce(DataFrame.unionByName, indexed_dfs)
        .filter(F.col("prediction").isNotNull())
        .unpivot(
            ["set_no", "prediction", "target"],
            ["probability", "risk_score"],
            "by",
            "score",
        )
    )
    is_model_score = F.col("by") == "probability"
    return (
        metrics.summary(long_scores, ["set_no", "by"], "score")
        .groupBy("set_no")
        .agg(
            F.max(F.when(~is_model_score, F.col("roc_auc"))).alias("baseline_auc"),
            F.max("accuracy").alias("accuracy"),
            F.max(F.when(is_model_score, F.col("roc_auc"))).alias("roc_auc"),
        )
    )


def evaluate_forests(
    forests: Sequence[DirectionForest], test_df: DataFrame
) -> list[ValidationResult]:
    """Score the test set with all forests in one pass and evaluate them against a shared baseline."""
    names = [f"forest_{i}" for i in range(len(forests))]
    scored = test_df
    fitted = {name: forest for name, forest in zip(names, forests) if forest.model}
    for name, forest in fitted.items():
        scored = (
            forest.score(scored)
            .drop("prediction")
            .withColumnRenamed("probability", name)
        )
    score_columns = ["risk_score", *fitted]
    wide_scores = materialized(scored.select("target", *score_columns))
    long_scores = wide_scores.unpivot("target", score_columns, "by", "score")
    # ROC AUC depends only on the score ranking, so a placeholder prediction is enough.
    summary = metrics.summary(
        long_scores.withColumn("prediction", F.lit(0)), ["by"], "score"
    )
    auc = {row.by: row.roc_auc for row in summary.collect()}
    return [
        ValidationResult(auc["risk_score"], auc[n]) if n in auc else ValidationResult()
        for n in names
    ]


def walk_forward(
    bars: DataFrame,
    boundaries: Sequence[date],
    predictions_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run walk-forward validation with one fold per pair of consecutive ``boundaries``.

    Each fold trains on all earlier data and writes its predictions to a separate folder. Its
    metrics are null if the training or test set is empty.
    """
    spark = bars.sparkSession
    features = build_training_rows(bars)

    def run_fold(fold_index: int, start: date, end: date) -> tuple[tuple, DataFrame]:
        split_df = time_split(features, start)
        forest = DirectionForest.fit(split_df.filter(is_train()), settings)
        scored = forest.score(split_df.filter(is_test() & (F.col("trade_date") < end)))
        folder = f"{predictions_folder}/fold_start={start}"
        fold_predictions = replace_table(scored.select(PREDICTION_COLUMNS), folder)
        return (
            fold_index,
            start,
            forest.train_rows,
            fold_predictions.count(),
        ), fold_predictions

    fold_tasks = [
        partial(run_fold, i, *period) for i, period in enumerate(pairwise(boundaries))
    ]
    fold_stats, predictions = zip(*run_concurrently(spark, fold_tasks))
    folds = create_literal_df(
        spark,
        fold_stats,
        "set_no int, fold_start date, train_rows bigint, test_rows bigint",
    )
    return folds.join(compare_with_baseline(predictions), "set_no", "left").drop(
        "set_no"
    )


def tune(
    bars: DataFrame,
    cutoff: date,
    candidates: Sequence[ForestSettings],
    model_folder: str,
) -> DataFrame:
    """Fit each candidate on data before ``cutoff``, validate on the rest, and save the best model.

    Selects the highest ROC AUC, breaking ties by fewer trees and then by lower maximum depth.
    """
    spark = bars.sparkSession
    candidates = sorted(
        candidates, key=lambda settings: (settings.trees, settings.max_depth)
    )
    split_df = time_split(build_training_rows(bars), cutoff)
    validation_df = split_df.filter(is_test())
    forests = DirectionForest.fit_each(split_df.filter(is_train()), candidates)
    results = evaluate_forests(forests, validation_df)
    best_index = max(range(len(forests)), key=lambda i: results[i].roc_auc or 0)
    forests[best_index].save(spark, model_folder)

    row_counts = (forests[best_index].train_rows, validation_df.count())
    report_rows = [
        (settings.trees, settings.max_depth, *row_counts, *result, i == best_index)
        for i, (settings, result) in enumerate(zip(candidates, results))
    ]
    schema = (
        "trees int, max_depth int, train_rows bigint, test_rows bigint, baseline_auc double, "
        "roc_auc double, is_best boolean"
    )
    return create_literal_df(spark, report_rows, schema)


def evaluate_feature_lift(
    features: DataFrame,
    extra_inputs: Sequence[str],
    cutoff: date,
    predictions_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare forests fitted with and without ``extra_inputs`` on the same rows before ``cutoff``.

    Writes the rows on or after ``cutoff`` with ``price_probability`` and ``combined_probability``,
    and logs each forest's accuracy and ROC AUC on them.
    """
    feature_sets = {"price": MODEL_INPUTS, "combined": [*MODEL_INPUTS, *extra_inputs]}
    split_df = time_split(features, cutoff).select(
        *BAR_KEY, *feature_sets["combined"], "target", "split"
    )
    dataset = materialized(split_df)
    train_df = dataset.filter(is_train())
    scored = dataset.filter(is_test())
    fit_tasks = [
        partial(DirectionForest.fit, train_df, settings, cols)
        for cols in feature_sets.values()
    ]
    for name, forest in zip(
        feature_sets, run_concurrently(dataset.sparkSession, fit_tasks)
    ):
        scored = forest.score(scored).fillna(FALLBACK_PREDICTION).drop("prediction")
        scored = scored.withColumnRenamed("probability", f"{name}_probability")
    probability_columns = [f"{name}_probability" for name in feature_sets]
    output_df = scored.select(*BAR_KEY, "target", *extra_inputs, *probability_columns)
    predictions = replace_table(output_df, predictions_folder)

    long_scores = predictions.unpivot(
        "target", probability_columns, "forest", "probability"
    )
    long_scores = long_scores.withColumn(
        "prediction", predicted_class(F.col("probability"))
    )
    for row in metrics.summary(long_scores, ["forest"]).collect():
        log.info(
            "%s: accuracy %.4f, roc_auc %.4f", row.forest, row.accuracy, row.roc_auc
        )
    return predictions
