"""Deduplicate and validate scores from external models, and join them to bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.indicators import predicted_class
from candlewick.functions.values import first_null_reason
from candlewick.operators.bars import has_key
from candlewick.operators.features import with_label, with_risk
from candlewick.operators.ordering import first_rows, get_latest_per_key
from candlewick.schemas import BAR_KEY, PREDICTION_COLUMNS, SCORE_KEY


def get_latest_deliveries(
    score_deliveries: DataFrame, key_cols: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Return the latest delivery per model and bar, even if its probability is invalid.

    ``key_cols`` identifies the model and bar. Rows are shuffled and sorted by these columns.
    """
    return get_latest_per_key(
        score_deliveries.dropna(subset=BAR_KEY), key_cols, ["scored_at", "score_id"]
    )


def with_prediction(score_deliveries: DataFrame) -> DataFrame:
    """Add the predicted class as ``prediction``, or null if the probability is not in [0, 1]."""
    probability = F.col("probability")
    prediction = F.when(probability.between(0, 1), predicted_class(probability))
    return score_deliveries.withColumn("prediction", prediction)


def get_current_scores(score_deliveries: DataFrame) -> DataFrame:
    """Return the latest score per model and bar, omitting keys whose latest score is invalid."""
    valid_scores = with_prediction(get_latest_deliveries(score_deliveries)).filter(
        F.isnotnull("prediction")
    )
    return valid_scores.select(*SCORE_KEY, "probability", "prediction")


def outcomes(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each score to its bar's ``target``, dropping scores without a label."""
    labels = with_label(bars).filter(F.isnotnull("target")).select(*BAR_KEY, "target")
    return scores.join(labels, BAR_KEY)


def count_dropped_scores(score_deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each model's ``deliveries`` by the first reason that excludes them from evaluation.

    The reasons are ``keyless``, ``replaced`` (by a later score or a duplicate), ``invalid``,
    ``no_bar`` and ``unsettled`` (the bar has no label). The rest are counted as ``outcomes``.
    """
    labels = with_label(bars).select(*BAR_KEY, "target", F.lit(True).alias("traded"))
    reason_to_column = {
        "invalid": "prediction",
        "no_bar": "traded",
        "unsettled": "target",
    }
    statuses = [*reason_to_column, "outcomes"]
    status_counts = (
        with_prediction(get_latest_deliveries(score_deliveries))
        .join(labels, BAR_KEY, "left")
        .withColumn("fate", first_null_reason(reason_to_column, "outcomes"))
        .groupBy("model_name")
        .agg(
            *[F.count_if(F.col("fate") == status).alias(status) for status in statuses]
        )
    )
    delivery_counts = score_deliveries.groupBy("model_name").agg(
        F.count("*").alias("deliveries"), F.count_if(~has_key()).alias("keyless")
    )
    replaced_count = F.col("deliveries") - sum(map(F.col, statuses), F.col("keyless"))
    return (
        delivery_counts.join(status_counts, "model_name", "left")
        .fillna(0)
        .select(
            "model_name",
            "deliveries",
            "keyless",
            replaced_count.alias("replaced"),
            *statuses
        )
    )


def prediction_table(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Join scores to their features and labels, dropping scores without a feature row."""
    return scores.join(features, BAR_KEY).select("model_name", *PREDICTION_COLUMNS)


def get_top_picks(scores: DataFrame, bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most confident up predictions per model and day, with risk scores."""
    groups = ["model_name", "trade_date"]
    up_predictions = scores.filter(F.col("prediction") == 1)
    picks = first_rows(
        up_predictions, groups, [F.desc("probability"), "ticker"], top_n, "pick_no"
    )
    return picks.join(with_risk(bars), BAR_KEY, "left").select(
        *groups, "pick_no", "ticker", "probability", "risk_score"
    )


def signal_returns(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate next-bar returns by model, month and predicted class, before transaction costs."""
    close = F.col("close")
    next_close = F.col("next_close")
    returns = (
        with_label(bars)
        .filter((close > 0) & (next_close > 0))
        .select(*BAR_KEY, (next_close / close - 1).alias("bar_return"))
    )
    return (
        scores.join(returns, BAR_KEY)
        .groupBy(
            "model_name",
            F.trunc("trade_date", "month").alias("month_start"),
            "prediction",
        )
        .agg(
            F.count("*").alias("signals"),
            F.avg("bar_return").alias("avg_return"),
            F.min("bar_return").alias("worst_return"),
            F.max("bar_return").alias("best_return"),
        )
    )
