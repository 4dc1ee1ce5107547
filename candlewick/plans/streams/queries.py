"""Queries that replay an archived feed as a stream and return the resulting live table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.training import fit_and_save
from candlewick.operators.bars import partition_by_ticker, current_bars, received_before
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.schemas import BAR_KEY
from candlewick.streaming.bars import (
    Board,
    Features,
    FeedHealth,
    MarketRisk,
    RiskAlerts,
)
from candlewick.streaming.files import FileFeatures
from candlewick.streaming.predictions import Predictions, ScoreOutcomes


def _replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.replay_table(spark, data_dir, "daily_bars")


def stream_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the price files, processing each file once on arrival."""
    file_stream = inputs.replay_table(spark, data_dir, "price_files")
    return FileFeatures(spark, new_scratch_folder(spark, "file-features")).catch_up(
        file_stream
    )


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar and its risk score."""
    return Board(spark, new_scratch_folder(spark, "board")).catch_up(
        _replay_feed(spark, data_dir)
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally, applying late bars and corrections."""
    return Features(spark, new_scratch_folder(spark, "features")).catch_up(
        _replay_feed(spark, data_dir)
    )


def stream_market_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market risk over sliding seven-day windows."""
    return MarketRisk(spark, new_scratch_folder(spark, "market-risk")).catch_up(
        _replay_feed(spark, data_dir)
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per ticker and day on which a delivered risk score exceeded 8."""
    return RiskAlerts(spark, new_scratch_folder(spark, "alerts")).catch_up(
        _replay_feed(spark, data_dir)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's volume and its late and invalid deliveries per hour."""
    return FeedHealth(spark, new_scratch_folder(spark, "feed-health")).catch_up(
        _replay_feed(spark, data_dir)
    )


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each external model's daily confusion counts as scores and bars arrive."""
    score_stream = inputs.replay_table(spark, data_dir, "model_scores")
    combined_stream = ScoreOutcomes.both_feeds(
        _replay_feed(spark, data_dir), score_stream
    )
    return ScoreOutcomes(spark, new_scratch_folder(spark, "score-outcomes")).catch_up(
        combined_stream
    )


def stream_predictions(
    spark: SparkSession, data_dir: str, go_live: date = date(2025, 1, 1)
) -> DataFrame:
    """Fit and save a random forest on data received before ``go_live``; score bars from then on."""
    folder = new_scratch_folder(spark, "predictions")
    training_df = inputs.deliveries(spark, data_dir).filter(received_before(go_live))
    fit_and_save(current_bars(partition_by_ticker(training_df)), f"{folder}/model")
    scored_df = Predictions(spark, folder, f"{folder}/model", go_live).catch_up(
        _replay_feed(spark, data_dir)
    )
    return scored_df.select(
        *BAR_KEY, "risk_score", "bullish_ma", "prediction", "probability"
    )
