"""Compute features from bars: moving averages, trend flag, risk score and direction label.

Input has one row per ticker and date. All windows are measured in bars, not calendar days, and
share the same partitioning and order, so the whole pipeline needs one shuffle and one sort.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions import indicators
from candlewick.schemas import AVERAGE_PERIODS, BAR_KEY


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def with_risk(bars: DataFrame) -> DataFrame:
    """Add ``volatility`` and ``risk_score``."""
    volatility = indicators.volatility(F.col("high"), F.col("low"), F.col("open"))
    return bars.withColumns(
        {"volatility": volatility, "risk_score": indicators.risk_score(volatility)}
    )


def with_label(bars: DataFrame) -> DataFrame:
    """Add the next bar's ``next_date`` and ``next_close``, and ``target`` (whether the close rose)."""
    next_bar_cols = {
        "next_date": F.lead("trade_date").over(ticker_window()),
        "next_close": F.lead("close").over(ticker_window()),
    }
    target = indicators.direction(F.col("next_close"), F.col("close"))
    return bars.withColumns(next_bar_cols).withColumn("target", target)


def with_moving_averages(
    bars: DataFrame, periods: Sequence[int] = AVERAGE_PERIODS, prefix: str = "sma"
) -> DataFrame:
    """Add ``sma_<n>``: the mean of the last n closes, or null if any of them is missing.

    Spark recomputes a sliding frame for every row, so wider sums are built from narrower ones
    where possible: a 200-bar sum is four 50-bar sums. Unlike subtracting two cumulative sums,
    this prevents an outlier from reducing the precision of later windows.
    """
    widths = sorted({*periods, math.gcd(*periods)})
    for width in widths:
        block_sizes = [
            size for size in widths if 1 < size < width and width % size == 0
        ]
        rolling_sum = (
            _rolling_sum_from_blocks(width, block_sizes[-1])
            if block_sizes
            else _rolling_close_sum(width)
        )
        bars = bars.withColumn(f"close_sum_{width}", rolling_sum)
    averages = {f"{prefix}_{n}": F.col(f"close_sum_{n}") / n for n in periods}
    return bars.withColumns(averages).drop(*[f"close_sum_{width}" for width in widths])


def _rolling_close_sum(width: int) -> Column:
    frame = ticker_window().rowsBetween(1 - width, 0)
    return F.when(F.count("close").over(frame) == width, F.sum("close").over(frame))


def _rolling_sum_from_blocks(width: int, block_size: int) -> Column:
    block_sum = F.col(f"close_sum_{block_size}")
    window = ticker_window()
    lagged_sums = [
        F.lag(block_sum, offset).over(window)
        for offset in range(block_size, width, block_size)
    ]
    return reduce(operator.add, lagged_sums, block_sum)


def with_trend(
    bars: DataFrame, fast: str = "sma_50", slow: str = "sma_200"
) -> DataFrame:
    """Add ``bullish_ma`` from two existing moving average columns."""
    return bars.withColumn("bullish_ma", indicators.bullish(F.col(fast), F.col(slow)))


def with_signals(bars: DataFrame) -> DataFrame:
    """Add moving averages, trend flag, risk and label without dropping any bars."""
    return with_risk(with_trend(with_moving_averages(with_label(bars))))


def with_revision_flags(bars: DataFrame) -> DataFrame:
    """Add ``label_revised`` and ``averages_revised``, flagging dependence on an ``is_new`` bar."""
    is_new = F.col("is_new")
    position = F.col("position")
    cumulative_window = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    bars_since_update = position - F.max(F.when(is_new, position)).over(
        cumulative_window
    )
    return (
        bars.withColumn("position", F.row_number().over(ticker_window()))
        .withColumns(
            {
                "label_revised": is_new
                | F.lead(is_new, default=False).over(ticker_window()),
                "averages_revised": (
                    bars_since_update < max(AVERAGE_PERIODS)
                ).eqNullSafe(True),
            }
        )
        .drop("position")
    )


def compute_revised_signals(bars: DataFrame) -> DataFrame:
    """Return signals only for the bars that an ``is_new`` bar may have affected."""
    signals = with_revision_flags(with_signals(bars))
    return signals.filter(F.col("label_revised") | F.col("averages_revised"))


def is_complete() -> Column:
    """Return whether a bar has a risk score and a label. A ticker's last bar never has a label."""
    return F.isnotnull("risk_score") & F.isnotnull("target")


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop bars with a null risk score or label."""
    return bars.filter(is_complete())


def feature_rows(bars: DataFrame) -> DataFrame:
    """Build training rows. Averages and labels are computed before incomplete bars are dropped."""
    return drop_incomplete(with_signals(bars))


def feature_rows_from_averages(bars: DataFrame) -> DataFrame:
    """Like ``feature_rows``, for bars with precomputed ``sma_50`` and ``sma_200``."""
    return drop_incomplete(with_risk(with_label(with_trend(bars))))


def is_latest_bar() -> Column:
    """Return whether a bar is its ticker's latest. Requires ``next_date`` from ``with_label``."""
    return F.col("next_date").isNull()


def get_latest_bar_signals(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its signals."""
    return with_signals(bars).filter(is_latest_bar())


def direction_labels(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return one row per bar and horizon, labelled against the close ``horizon`` bars ahead."""
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            "close",
            F.lead("trade_date", horizon).over(ticker_window()).alias("next_date"),
            F.lead("close", horizon).over(ticker_window()).alias("next_close"),
        )
        for horizon in horizons
    ]
    return (
        bars.select(*BAR_KEY, F.array(horizon_structs).alias("ahead"))
        .select(*BAR_KEY, F.inline("ahead"))
        .withColumn("target", indicators.direction(F.col("next_close"), F.col("close")))
    )


def trend_regimes(bars: DataFrame) -> DataFrame:
    """Group each ticker's consecutive bars with the same non-null trend flag into regimes.

    ``crossover`` indicates whether a regime directly follows one with the opposite flag.
    """
    flag = F.col("bullish_ma")
    prev_flag = F.col("earlier_flag")
    change_date = F.when(~flag.eqNullSafe(prev_flag), F.col("trade_date"))
    cumulative_window = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_trend(with_moving_averages(bars))
        .withColumn("earlier_flag", F.lag(flag).over(ticker_window()))
        .withColumn("start_date", F.max(change_date).over(cumulative_window))
        .filter(flag.isNotNull())
        .groupBy("ticker", "start_date")
        .agg(
            F.max("trade_date").alias("end_date"),
            F.max(flag).alias("bullish_ma"),
            F.count("*").alias("bars"),
            F.min_by("close", "trade_date").alias("start_close"),
            F.max_by("close", "trade_date").alias("end_close"),
            F.every(prev_flag.isNotNull()).alias("crossover"),
        )
    )
