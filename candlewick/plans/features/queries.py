"""Queries that build the full feature table or individual features from the feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs import features as jobs
from candlewick.models.inputs import build_design_matrix
from candlewick.operators import features, splits
from candlewick.operators.bars import current_bars, received_before
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.schemas import (
    AVERAGE_COLUMNS,
    BAR_KEY,
    BASIC_FEATURE_COLUMNS,
    MODEL_INPUTS,
)
from candlewick.sources.tables import read_table

# Requested model inputs. No table has an `age` column yet, so it is skipped with a warning.
REQUESTED_FEATURES = [
    "open",
    "high",
    "low",
    "volume",
    "age",
    "risk_score",
    "bullish_ma",
    "volatility",
]


def _select_signals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.with_signals(inputs.bars(spark, data_dir)).select(
        *BAR_KEY, *columns
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bar's moving averages, trend flag, risk score and next-day label."""
    folder = new_scratch_folder(spark, "features")
    return jobs.build_from_feed(inputs.deliveries(spark, data_dir), folder)


def features_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with an explicit number of files per year, here one per core."""
    files_per_year = spark.sparkContext.defaultParallelism
    folder = new_scratch_folder(spark, "features")
    stored_features = jobs.build_from_feed(
        inputs.deliveries(spark, data_dir), folder, files_per_year
    )
    return stored_features.select(BASIC_FEATURE_COLUMNS)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and read back only the columns needed for training."""
    folder = new_scratch_folder(spark, "features")
    jobs.build_from_feed(inputs.deliveries(spark, data_dir), folder)
    return read_table(spark, folder).select(*BAR_KEY, *MODEL_INPUTS, "target")


def features_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the feature table, to reproduce a training run."""
    deliveries = inputs.deliveries(spark, data_dir).filter(received_before(as_of))
    return features.feature_rows(current_bars(deliveries)).select(BASIC_FEATURE_COLUMNS)


def refresh_features(
    spark: SparkSession, data_dir: str, last_build: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Write the feature table as of ``last_build``, refresh it and return the changed rows."""
    deliveries = inputs.deliveries(spark, data_dir)
    folder = new_scratch_folder(spark, "features")
    jobs.refresh(deliveries.filter(received_before(last_build)), folder)
    changes = jobs.refresh(deliveries, folder).filter(F.col("change") != "averages")
    return changes.select(
        *BAR_KEY, "change", "close", "risk_score", "bullish_ma", "target"
    )


def backfill_feature_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Write the feature table as of the end of ``year``, then backfill only that partition."""
    deliveries = inputs.deliveries(spark, data_dir)
    folder = new_scratch_folder(spark, "features")
    jobs.build_from_feed(
        deliveries.filter(received_before(date(year + 1, 1, 1))), folder
    )
    return jobs.backfill_year(deliveries, folder, year)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the available ``REQUESTED_FEATURES`` into one array per row."""
    return build_design_matrix(inputs.features(spark, data_dir), REQUESTED_FEATURES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 70/30 train/test split of the feature rows."""
    return splits.random_split(inputs.features(spark, data_dir)).select(
        *BAR_KEY, "target", "split"
    )


def time_split(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Split the feature rows at ``cut_off`` without leaking later data into training labels."""
    split_features = splits.time_split(inputs.features(spark, data_dir), cut_off)
    return split_features.select(
        *BAR_KEY, F.col("next_date").alias("label_date"), "target", "split"
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the direction of the close at horizons of 1, 5 and 20 bars."""
    return features.direction_labels(inputs.bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-, 50- and 200-bar moving averages of the close."""
    return _select_signals(spark, data_dir, "close", *AVERAGE_COLUMNS)


def next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and the ticker's next close."""
    return _select_signals(spark, data_dir, "close", "next_close")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the next close is strictly higher."""
    return _select_signals(spark, data_dir, "target")


def bullish_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars whose 50-bar moving average is above the 200-bar moving average."""
    return _select_signals(spark, data_dir, "sma_50", "sma_200", "bullish_ma")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's high-low range relative to its open."""
    return _select_signals(spark, data_dir, "volatility")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's volatility as a percentage."""
    return _select_signals(spark, data_dir, "risk_score")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bars with a missing close, risk score or label."""
    return features.drop_incomplete(
        _select_signals(spark, data_dir, "close", "risk_score", "target")
    )
