"""Queries over the daily feed: current bars, revision history and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars, quality, revisions
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.sources.tables import replace_table
from candlewick.streaming.bars import CurrentBars


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the current bars table in micro-batches."""
    table = CurrentBars(spark, new_scratch_folder(spark, "current-bars"))
    return table.catch_up(inputs.replay_table(spark, data_dir, "daily_bars"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each bar with its validity interval (SCD Type 2)."""
    history = revisions.build_revision_history(inputs.deliveries(spark, data_dir))
    return replace_table(history, new_scratch_folder(spark, "bar-revisions"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that violate each validation rule."""
    return quality.count_rule_violations(inputs.deliveries(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, which labels and moving averages don't account for."""
    return quality.find_missing_trading_days(inputs.deliveries(spark, data_dir))


def feature_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars excluded from the feature table, by ticker and reason."""
    return quality.count_dropped_bars(inputs.bars(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one bar per ticker and month, for charting long histories."""
    return bars.monthly_bars(inputs.bars(spark, data_dir))


def ticker_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with multiple spellings and map them to a canonical spelling."""
    return quality.ticker_spellings(inputs.bars(spark, data_dir))


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels flipped, added or removed by feed corrections, per month."""
    return quality.label_revisions(inputs.deliveries(spark, data_dir))
