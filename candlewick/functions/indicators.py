"""Indicators derived from a price bar. Each returns null if any input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def volatility(high: Column, low: Column, open_price: Column) -> Column:
    """Return a bar's high-low range divided by its open, or null if the open is zero."""
    return F.try_divide(high - low, open_price)


def risk_score(bar_volatility: Column) -> Column:
    """Return volatility as a percentage. The score has no upper bound."""
    return bar_volatility * 100


def direction(next_close: Column, close: Column) -> Column:
    """Return 1 if the next close is strictly higher than the current close, else 0."""
    return (next_close > close).cast("int")


def bullish(fast_average: Column, slow_average: Column) -> Column:
    """Return 1 if the fast moving average is strictly above the slow one, else 0."""
    return (fast_average > slow_average).cast("int")


def predicted_class(probability: Column) -> Column:
    """Return 1 (up) if the probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")
