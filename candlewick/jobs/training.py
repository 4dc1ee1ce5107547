"""Train and evaluate the direction forest, and write predictions from it and external models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.models.forest import (
    DEFAULT_SETTINGS,
    DirectionForest,
    ForestSettings,
    is_saved,
)
from candlewick.operators import metrics, scores
from candlewick.operators.features import (
    drop_incomplete,
    feature_rows,
    is_latest_bar,
    get_latest_bar_signals,
    with_risk,
    with_signals,
)
from candlewick.operators.splits import is_test, is_train, random_split
from candlewick.runtime import run_concurrently, materialized, without_dictionaries
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS, MODEL_INPUTS
from candlewick.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

# Default prediction for a forest that had no training rows.
FALLBACK_PREDICTION = {"prediction": 0, "probability": 0.5}
_TRAINING_COLUMNS = [*BAR_KEY, "next_date", *MODEL_INPUTS, "target"]


@dataclass(frozen=True)
class TrainingRun:
    """A forest and its stored test set predictions."""

    forest: DirectionForest
    predictions: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the row counts, confusion matrix, accuracy and ROC AUC."""
        train_count = F.lit(self.forest.train_rows).cast("bigint")
        return metrics.summary(self.predictions).select(
            (train_count + F.col("outcomes")).alias("loaded_rows"),
            train_count.alias("train_rows"),
            F.col("outcomes").alias("test_rows"),
            *metrics.CONFUSION_CELLS,
            "accuracy",
            "roc_auc",
        )

    def class_report(self) -> DataFrame:
        """Return precision, recall, F1 and support per class, with their averages."""
        return metrics.classification_report(self.predictions)

    def top_features(self, count: int = 5) -> DataFrame:
        """Return the top ``count`` features by importance."""
        return self.forest.importances(self.predictions.sparkSession).filter(
            F.col("place") <= count
        )

    def log_report(self) -> None:
        """Log the summary, classification report and top features. Collects at most 11 rows."""
        reports = [self.summary(), self.class_report(), self.top_features()]
        for rows in run_concurrently(
            self.predictions.sparkSession, [df.collect for df in reports]
        ):
            for row in rows:
                log.info(
                    "%s",
                    ", ".join(_format_metric(*field) for field in row.asDict().items()),
                )


def _format_metric(name: str, value: object) -> str:
    return f"{name} {value:.4f}" if isinstance(value, float) else f"{name} {value}"


def build_training_rows(bars: DataFrame) -> DataFrame:
    """Build feature rows with their label dates from ``bars``, materialized for reuse."""
    # These columns derive from a row's own prices and are cheaper to recompute than to store.
    risk_columns = ["risk_score", "volatility"]
    with without_dictionaries(bars.sparkSession, BAR_VALUE_COLUMNS):
        features = materialized(
            feature_rows(bars).select(_TRAINING_COLUMNS).drop(*risk_columns)
        )
    return with_risk(features).select(_TRAINING_COLUMNS)


def build_training_and_latest_rows(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the training rows and each ticker's latest signals in one pass over ``bars``."""
    signals = materialized(with_signals(bars).select(_TRAINING_COLUMNS))
    return drop_incomplete(signals), signals.filter(is_latest_bar())


def fit_and_score(
    features: DataFrame,
    predictions_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    test_share: float = 0.3,
) -> TrainingRun:
    """Fit on a random training split and overwrite the prediction table with the scored test set."""
    split_df = random_split(features, test_share, settings.seed)
    forest = DirectionForest.fit(split_df.filter(is_train()), settings)
    test_df = split_df.filter(is_test()).select(*BAR_KEY, *forest.inputs, "target")
    scored = forest.score(test_df).fillna(FALLBACK_PREDICTION)
    with without_dictionaries(features.sparkSession, BAR_VALUE_COLUMNS):
        return TrainingRun(forest, replace_table(scored, predictions_folder))


def train_direction_model(
    spark: SparkSession,
    features_folder: str,
    predictions_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    test_share: float = 0.3,
) -> TrainingRun:
    """Run ``fit_and_score`` on the stored feature table and log an evaluation report.

    A missing table raises an error. A missing feature column only produces a warning.
    """
    features = read_table(spark, features_folder)
    run = fit_and_score(features, predictions_folder, settings, test_share)
    run.log_report()
    return run


def fit_and_save(
    bars: DataFrame, model_folder: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DirectionForest:
    """Fit the forest on all feature rows of ``bars`` and save it."""
    forest = DirectionForest.fit(build_training_rows(bars), settings)
    forest.save(bars.sparkSession, model_folder)
    return forest


def load_or_fit(bars: DataFrame, model_folder: str) -> DirectionForest:
    """Load the saved forest. If none exists, fit one on ``bars`` and save it first."""
    if not is_saved(bars.sparkSession, model_folder):
        fit_and_save(bars, model_folder)
    return DirectionForest.load(bars.sparkSession, model_folder)


def predict_next_day(
    forest: DirectionForest, bars: DataFrame, predictions_folder: str
) -> DataFrame:
    """Write a prediction for each ticker's latest bar, unless its risk score is null."""
    return predict_from_signals(
        forest, get_latest_bar_signals(bars), predictions_folder
    )


def predict_from_signals(
    forest: DirectionForest, signals: DataFrame, predictions_folder: str
) -> DataFrame:
    """Write a prediction for each row of ``signals`` with a non-null risk score."""
    features = signals.filter(F.col("risk_score").isNotNull()).select(
        *BAR_KEY, *MODEL_INPUTS
    )
    return replace_table(forest.score(features), predictions_folder)


def store_external_predictions(
    score_deliveries: DataFrame, features: DataFrame, predictions_folder: str
) -> DataFrame:
    """Overwrite the prediction table with the current scores from external models."""
    predictions = scores.prediction_table(
        scores.get_current_scores(score_deliveries), features
    )
    return replace_table(predictions, predictions_folder)
