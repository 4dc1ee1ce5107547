"""Queries that evaluate the scores delivered by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.values import format_decimal
from candlewick.jobs.training import store_external_predictions
from candlewick.operators import backtest, metrics, scores
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder

_MODEL_KEY = ["model_name"]


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scores to their feature rows and write the dashboard's prediction table."""
    return store_external_predictions(
        inputs.table(spark, data_dir, "model_scores"),
        inputs.features(spark, data_dir),
        new_scratch_folder(spark, "predictions"),
    )


def predictions_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction table, read it back and return confusion counts per model."""
    return metrics.confusion_counts(prediction_table(spark, data_dir), _MODEL_KEY)


def accuracy_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and exact ROC AUC as numbers and four-decimal strings."""
    metric_names = ["accuracy", "roc_auc"]
    formatted_cols = [
        format_decimal(F.col(name), 4).alias(f"{name}_text") for name in metric_names
    ]
    summary_df = metrics.summary(inputs.outcomes(spark, data_dir), _MODEL_KEY)
    return summary_df.select("model_name", "outcomes", *metric_names, *formatted_cols)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, which does not require ranking the scores."""
    return metrics.accuracy(inputs.outcomes(spark, data_dir), _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC, or 0.5 if its bars contain only one class."""
    return accuracy_and_auc(spark, data_dir).select("model_name", "roc_auc")


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and ROC AUC formatted for display."""
    return accuracy_and_auc(spark, data_dir).select(
        "model_name", "accuracy_text", "roc_auc_text"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(inputs.outcomes(spark, data_dir), _MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision curves for threshold selection."""
    return metrics.roc_curve(inputs.outcomes(spark, data_dir), _MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC per year without ranking the scores."""
    outcomes_df = inputs.outcomes(spark, data_dir).withColumn(
        "trade_year", F.year("trade_date")
    )
    return metrics.estimate_auc(outcomes_df, ["model_name", "trade_year"])


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rate of price increases."""
    return metrics.calibration(inputs.outcomes(spark, data_dir), _MODEL_KEY)


def metrics_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the majority-class baseline per ticker."""
    return metrics.summary_by_ticker(inputs.outcomes(spark, data_dir)).drop(
        *metrics.CONFUSION_CELLS
    )


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily and trailing 30-day accuracy."""
    return metrics.rolling_accuracy(inputs.outcomes(spark, data_dir), _MODEL_KEY)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the bars that both scored."""
    return metrics.compare_models(inputs.outcomes(spark, data_dir))


def top_daily_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tickers by predicted probability of rising, per model and day."""
    return scores.get_top_picks(
        inputs.scores(spark, data_dir), inputs.bars(spark, data_dir)
    )


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward returns of each model's up and down predictions, by month."""
    return scores.signal_returns(
        inputs.scores(spark, data_dir), inputs.bars(spark, data_dir)
    )


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily value and drawdown of holding the tickers each model predicts will rise."""
    return backtest.portfolio(
        inputs.scores(spark, data_dir), inputs.bars(spark, data_dir)
    )


def score_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered scores excluded from each model's metrics, by reason."""
    score_deliveries_df = inputs.table(spark, data_dir, "model_scores")
    return scores.count_dropped_scores(
        score_deliveries_df, inputs.bars(spark, data_dir)
    )
