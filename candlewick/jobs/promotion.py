"""Retrain as bars accumulate, and promote a new model only if it outperforms the serving model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.training import (
    predict_from_signals,
    build_training_and_latest_rows,
)
from candlewick.jobs.validation import evaluate_forests
from candlewick.models.forest import DEFAULT_SETTINGS, DirectionForest, ForestSettings
from candlewick.operators.bars import partition_by_ticker, current_bars, received_before
from candlewick.operators.splits import is_test, is_train, time_split
from candlewick.runtime import create_literal_df
from candlewick.sources.markers import MarkerLog
from candlewick.sources.tables import read_table

DECISIONS_SCHEMA = (
    "version int, as_of date, test_from date, train_rows bigint, test_rows bigint, "
    "roc_auc double, serving_auc double, promoted boolean, serving_version int"
)


class ModelRegistry:
    """Stores all model versions in one folder, with a log of promotion decisions.

    The decision is written last, atomically. It is the single commit point for the serving model
    and its predictions, so the two stay consistent even if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._decisions = MarkerLog(spark, f"{folder}/decisions")

    @property
    def serving_version(self) -> int | None:
        """The serving model version, or None if no model has been promoted."""
        return (self._decisions.last() or {}).get("serving_version")

    def serving_forest(self) -> DirectionForest:
        """Load the serving model."""
        return DirectionForest.load(
            self._spark, self._part(self.serving_version, "model")
        )

    def serving_predictions(self) -> DataFrame:
        """Read the serving model's predictions for the latest bars as of its promotion."""
        return read_table(self._spark, self._part(self.serving_version, "predictions"))

    def decisions(self) -> DataFrame:
        """Return one ``DECISIONS_SCHEMA`` row per version, with the resulting ``serving_version``."""
        if not self._decisions.length:
            return create_literal_df(self._spark, [], DECISIONS_SCHEMA)
        reader = self._spark.read.schema(DECISIONS_SCHEMA).option(
            "pathGlobFilter", "*.json"
        )
        return reader.json(f"{self._folder}/decisions", multiLine=True)

    def retrain(
        self,
        deliveries: DataFrame,
        as_of: date,
        test_days: int = 90,
        margin: float = 0.0,
        settings: ForestSettings = DEFAULT_SETTINGS,
    ) -> bool:
        """Fit a new version on data received before ``as_of``; return whether it was promoted.

        The last ``test_days`` form the test set, which neither the challenger nor the older serving
        model was trained on. The challenger must improve test ROC AUC by more than ``margin``.
        Dates on or before the last decision's date are skipped, so reruns are idempotent.
        """
        last_decision = self._decisions.last()
        if last_decision and as_of <= date.fromisoformat(last_decision["as_of"]):
            return False
        version = self._decisions.length + 1
        test_from = as_of - timedelta(days=test_days)
        bars = current_bars(
            partition_by_ticker(deliveries.filter(received_before(as_of)))
        )
        features, latest_signals = build_training_and_latest_rows(bars)
        split_df = time_split(features, test_from)
        test_df = split_df.filter(is_test())

        challenger = DirectionForest.fit(split_df.filter(is_train()), settings)
        challenger.save(self._spark, self._part(version, "model"))
        baselines = [self.serving_forest()] if self.serving_version else []
        results = evaluate_forests([challenger, *baselines], test_df)
        auc, *baseline_aucs = (result.roc_auc for result in results)
        promoted = auc is not None and all(
            auc > baseline + margin for baseline in baseline_aucs
        )
        if promoted:
            predict_from_signals(
                challenger, latest_signals, self._part(version, "predictions")
            )

        self._decisions.append(
            {
                "version": version,
                "as_of": as_of.isoformat(),
                "test_from": test_from.isoformat(),
                "train_rows": challenger.train_rows,
                "test_rows": test_df.count(),
                "roc_auc": auc,
                "serving_auc": baseline_aucs[0] if baselines else None,
                "promoted": promoted,
                "serving_version": version if promoted else self.serving_version,
            }
        )
        return promoted

    def _part(self, version: int | None, artifact_name: str) -> str:
        if version is None:
            raise FileNotFoundError(
                f"no forest in {self._folder} has been promoted yet"
            )
        return f"{self._folder}/version={version}/{artifact_name}"


def retraining_dates(deliveries: DataFrame, count: int, days_apart: int) -> list[date]:
    """Return the last ``count`` dates of a schedule ending the day after the latest delivery."""
    latest_date = deliveries.agg(F.max("received_at").cast("date")).first()[0]
    if latest_date is None:
        return []
    return [
        latest_date + timedelta(days=1 - i * days_apart) for i in reversed(range(count))
    ]
