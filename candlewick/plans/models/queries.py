"""Queries that train and evaluate models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs import promotion, training, validation
from candlewick.jobs.features import build_from_feed
from candlewick.jobs.stages import BatchPipeline
from candlewick.jobs.updating import UpdatePipeline
from candlewick.models import clusters, forest, logistic, ticker_forests
from candlewick.operators import statements
from candlewick.operators.bars import partition_by_ticker, current_bars, received_before
from candlewick.operators.features import feature_rows
from candlewick.operators.market import compute_risk_profiles
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.schemas import BAR_KEY

HALF_YEAR_BOUNDARIES = [
    date(2024, 1, 1),
    date(2024, 7, 1),
    date(2025, 1, 1),
    date(2025, 7, 1),
    date(2026, 1, 1),
]
PARAM_GRID = [
    forest.ForestSettings(num_trees, max_depth)
    for num_trees in (20, 50)
    for max_depth in (5, 10)
]


def _load_bars_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(partition_by_ticker(inputs.deliveries(spark, data_dir)))


def _run_training(spark: SparkSession, data_dir: str) -> training.TrainingRun:
    features = training.build_training_rows(_load_bars_by_ticker(spark, data_dir))
    return training.fit_and_score(features, new_scratch_folder(spark, "predictions"))


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features, train the forest on 70% of rows and write predictions for the rest."""
    folder = new_scratch_folder(spark, "training")
    build_from_feed(inputs.deliveries(spark, data_dir), f"{folder}/features")
    run = training.train_direction_model(
        spark, f"{folder}/features", f"{folder}/predictions"
    )
    return run.predictions


def evaluate_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new random forest and return the run's row counts, accuracy and ROC AUC."""
    return _run_training(spark, data_dir).summary()


def direction_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1 for a training run."""
    return _run_training(spark, data_dir).class_report()


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of a training run."""
    return _run_training(spark, data_dir).top_features()


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the direction (up or down) for each row in a training run's test set."""
    return _run_training(spark, data_dir).predictions.select(
        *BAR_KEY, "target", "prediction"
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for each row in a training run's test set."""
    return _run_training(spark, data_dir).predictions.select(
        *BAR_KEY, "target", "probability"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from workbooks and price files to stored predictions.

    Returns a summary per ticker.
    """
    folders = [
        inputs.get_table_path(data_dir, name) for name in ("workbooks", "price_files")
    ]
    return BatchPipeline(spark, *folders, new_scratch_folder(spark, "stages")).run()


def update_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with June 2025's deliveries arriving late, then refresh, backfill and retrain.

    Returns each ticker's row counts before and after the update, its risk and the retrained
    model's correct predictions.
    """
    deliveries = inputs.deliveries(spark, data_dir)
    is_late = ~received_before(date(2025, 6, 1)) & received_before(date(2025, 7, 1))
    initial_deliveries = deliveries.filter(
        received_before(date(2025, 12, 1)) & ~is_late
    )
    return UpdatePipeline(
        initial_deliveries, deliveries, 2024, new_scratch_folder(spark, "update")
    ).run()


def fundamentals_model_lift(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Score out-of-time rows using forests trained with and without net margin and sales growth."""
    ratio_columns = ["net_margin", "sales_growth"]
    annual = statements.with_ratios(
        statements.get_annual_figures(inputs.statements(spark, data_dir))
    )
    listings = inputs.table(spark, data_dir, "listings")
    features = feature_rows(_load_bars_by_ticker(spark, data_dir))
    enriched_features = statements.join_latest_period(
        features, listings, annual, ratio_columns
    )
    return validation.evaluate_feature_lift(
        enriched_features, ratio_columns, cut_off, new_scratch_folder(spark, "lift")
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest on all feature rows, save it and return one row per tree node."""
    folder = new_scratch_folder(spark, "forest")
    training.fit_and_save(_load_bars_by_ticker(spark, data_dir), folder)
    return forest.load_saved_nodes(spark, folder)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``forest_fit`` model's features by importance and flag the top five."""
    model = forest.DirectionForest.fit(
        training.build_training_rows(_load_bars_by_ticker(spark, data_dir))
    )
    return model.importances(spark).withColumn("top_five", F.col("place") <= 5)


def predict_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``forest_fit`` model's prediction for each ticker's latest bar."""
    bars = _load_bars_by_ticker(spark, data_dir)
    model = training.load_or_fit(bars, new_scratch_folder(spark, "forest"))
    return training.predict_next_day(model, bars, new_scratch_folder(spark, "next-day"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``HALF_YEAR_BOUNDARIES`` interval, evaluate a forest trained on all earlier data."""
    folder = new_scratch_folder(spark, "walk-forward")
    return validation.walk_forward(
        inputs.bars(spark, data_dir), HALF_YEAR_BOUNDARIES, folder
    )


def tune_forest(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Grid search ``PARAM_GRID`` on an out-of-time validation set and save the best model."""
    folder = new_scratch_folder(spark, "tuned-forest")
    return validation.tune(
        _load_bars_by_ticker(spark, data_dir), cut_off, PARAM_GRID, folder
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at three dates six months apart and return the promotion log.

    A new model is promoted only if it outperforms the current one.
    """
    deliveries = inputs.deliveries(spark, data_dir)
    registry = promotion.ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    for as_of in promotion.retraining_dates(deliveries, count=3, days_apart=182):
        registry.retrain(deliveries, as_of)
    return registry.decisions()


def per_ticker_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker with enough history, fit a small forest on earlier rows and score later rows."""
    return ticker_forests.score_by_ticker(inputs.features(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline on the forest's features and return its coefficients."""
    return logistic.fit_baseline(
        training.build_training_rows(inputs.bars(spark, data_dir))
    )


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five groups by their risk and direction profiles."""
    return clusters.risk_clusters(
        compute_risk_profiles(inputs.features(spark, data_dir))
    )
