"""Backtest the returns from trading on a model's predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.features import with_label
from candlewick.schemas import BAR_KEY

_MODEL_DAY_KEY = ["model_name", "trade_date"]


def portfolio(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each model's daily results for an equal-weight portfolio of its predicted gainers.

    Candidates are the scored bars with a positive close. A missing return counts as 0 to avoid
    look-ahead bias in the holdings. ``entries`` counts positions that weren't held on the model's
    previous day, and the benchmark holds every candidate. Transaction costs are ignored. Bars are
    aggregated by day first, so the per-model windows contain only one row per day.
    """
    close = F.col("close")
    next_close = F.col("next_close")
    is_held = F.col("prediction") == 1
    forward_return = (
        F.when(next_close > 0, next_close / close - 1).otherwise(0.0).alias("gain")
    )
    candidates = scores.join(
        with_label(bars).filter(close > 0).select(*BAR_KEY, forward_return), BAR_KEY
    )
    prediction_window = Window.partitionBy(
        "model_name", "ticker", "prediction"
    ).orderBy("trade_date")
    daily_stats = (
        candidates.withColumn(
            "last_held", F.when(is_held, F.lag("trade_date").over(prediction_window))
        )
        .groupBy(*_MODEL_DAY_KEY, "last_held")
        .agg(
            F.count("*").alias("candidates"),
            F.sum("gain").alias("gain"),
            F.count_if(is_held).alias("positions"),
            F.sum(F.when(is_held, F.col("gain"))).alias("held_gain"),
        )
        .groupBy(_MODEL_DAY_KEY)
        .agg(
            F.sum("positions").alias("positions"),
            F.max(F.struct("last_held", "positions")).alias("freshest"),
            F.zeroifnull(F.try_divide(F.sum("held_gain"), F.sum("positions"))).alias(
                "day_return"
            ),
            (F.sum("gain") / F.sum("candidates")).alias("benchmark_return"),
        )
    )
    model_window = Window.partitionBy("model_name").orderBy("trade_date")
    held_previous_day = F.col("freshest.last_held") == F.lag("trade_date").over(
        model_window
    )
    carried_over = F.when(held_previous_day, F.col("freshest.positions")).otherwise(0)
    peak_equity = F.greatest(F.max("equity").over(model_window), F.lit(1.0))
    return daily_stats.withColumn(
        "equity", F.product(1 + F.col("day_return")).over(model_window)
    ).select(
        *_MODEL_DAY_KEY,
        "positions",
        (F.col("positions") - carried_over).alias("entries"),
        "day_return",
        "equity",
        (1 - F.col("equity") / peak_equity).alias("drawdown"),
        F.product(1 + F.col("benchmark_return"))
        .over(model_window)
        .alias("benchmark_equity"),
    )
