"""Queries for market-wide metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import features, market
from candlewick.plans import inputs
from candlewick.schemas import MODEL_INPUTS


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar with its signals.

    These bars have no label yet, so they are not in the feature table.
    """
    return market.latest_signals(inputs.bars(spark, data_dir))


def ticker_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's risk and direction metrics, ranked by average risk."""
    return market.with_risk_rank(
        market.compute_risk_profiles(inputs.features(spark, data_dir))
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's daily average risk and fractions of bullish and advancing tickers."""
    return market.compute_market_breadth(inputs.features(spark, data_dir))


def riskiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five riskiest tickers per day, with the market average for comparison."""
    return market.get_riskiest_tickers(inputs.bars(spark, data_dir))


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's bullish and non-bullish regimes, with crossovers flagged."""
    return features.trend_regimes(inputs.bars(spark, data_dir))


def up_rate_by_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of bars followed by a higher close, per risk score decile."""
    return market.up_rate_by_risk_decile(inputs.features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's input features and the label."""
    return market.compute_correlations(
        inputs.features(spark, data_dir), [*MODEL_INPUTS, "target"]
    )


def risk_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = date(2025, 1, 1)
) -> DataFrame:
    """Measure monthly risk score drift relative to the training period."""
    return market.risk_drift(inputs.features(spark, data_dir), baseline_end)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each month's risk scores."""
    return market.estimate_risk_quantiles(inputs.features(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers traded per month, per year and overall."""
    return market.estimate_active_tickers(inputs.deliveries(spark, data_dir))
