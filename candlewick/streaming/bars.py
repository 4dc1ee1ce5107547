"""Live tables maintained from the streaming bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features, market, quality
from candlewick.operators.bars import (
    ARRIVAL_ORDER,
    current_bars,
    has_key,
    clean_deliveries,
)
from candlewick.operators.joins import matching
from candlewick.operators.ordering import first_rows, get_latest_per_key
from candlewick.runtime import run_concurrently
from candlewick.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DELIVERIES_SCHEMA,
    FEATURE_COLUMNS,
    build_schema,
)
from candlewick.sources.bar_history import BarHistory
from candlewick.streaming.live_table import LiveTable, with_ticker_bucket


class CurrentBars(LiveTable):
    """Upsert the latest delivery of each bar and quarantine rows missing a ticker or date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table("bars", DELIVERIES_SCHEMA, BAR_KEY, current_bars)
        self.quarantine = self._table("quarantine", DELIVERIES_SCHEMA, ["row_id"])

    def update(self, batch: DataFrame) -> None:
        missing_key_rows = batch.filter(~has_key()).distinct()
        merges = [
            lambda: self.result.merge(batch),
            lambda: self.quarantine.merge(missing_key_rows),
        ]
        run_concurrently(self.spark, merges)

    def read(self) -> DataFrame:
        return super().read().select(*BAR_KEY, "row_id", *BAR_VALUE_COLUMNS)


class Board(LiveTable):
    """Track each ticker's latest bar and risk score, ignoring late arrivals for older dates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table(
            "board",
            build_schema([*BAR_KEY, *ARRIVAL_ORDER, *BAR_VALUE_COLUMNS, "risk_score"]),
            ["ticker"],
            lambda df: get_latest_per_key(
                df, ["ticker"], ["trade_date", *ARRIVAL_ORDER]
            ),
        )

    def update(self, batch: DataFrame) -> None:
        self.result.merge(features.with_risk(clean_deliveries(batch)))

    def read(self) -> DataFrame:
        return super().read().drop("received_at")


class RiskAlerts(LiveTable):
    """Record one alert per bar, from the first delivery whose risk score exceeds ``threshold``.

    Provisional deliveries also trigger alerts, and later corrections don't retract them.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 8.0):
        super().__init__(spark, folder)
        self._threshold = threshold
        self.result = self._table(
            "alerts",
            build_schema([*BAR_KEY, "row_id", "risk_score", "received_at"]),
            BAR_KEY,
            lambda df: first_rows(df, BAR_KEY, ARRIVAL_ORDER, 1, "place"),
        )

    def update(self, batch: DataFrame) -> None:
        scored = features.with_risk(clean_deliveries(batch))
        self.result.merge(scored.filter(F.col("risk_score") > self._threshold))

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("received_at", "alerted_at")


class FeedHealth(LiveTable):
    """Count total, late and invalid deliveries per arrival hour.

    A replayed delivery keeps its original arrival time, so deduplication is scoped to that hour.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        checks_schema = (
            "hour_start timestamp_ntz, row_id bigint, keyless boolean, unpriced boolean, "
            "delay_days int"
        )
        hourly_schema = (
            "hour_start timestamp_ntz, deliveries bigint, keyless bigint, late bigint, "
            "unpriced bigint, max_delay_days int"
        )
        self._checks = self._table("checks", checks_schema, ["hour_start", "row_id"])
        self.result = self._table("hours", hourly_schema, ["hour_start"])

    def update(self, batch: DataFrame) -> None:
        checks = quality.check_deliveries(batch)
        self._checks.merge(checks.distinct())
        affected_hours = matching(checks, "hour_start")
        self.result.merge(
            quality.aggregate_hourly_health(self._checks.read(affected_hours))
        )


class MarketRisk(LiveTable):
    """Track mean and maximum market risk over seven-day sliding windows.

    A correction can lower a maximum, so each affected bucket (``cell``) is recomputed from its
    bars. Buckets roll up into one row per day, and days roll up into windows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        daily_schema = (
            "trade_date date, bars bigint, total_risk double, max_risk double"
        )
        window_schema = (
            "window_start date, bars bigint, avg_risk double, max_risk double"
        )
        bars_schema = f"cell bigint, {DELIVERIES_SCHEMA}"
        self._bars = self._table("bars", bars_schema, ["cell", "ticker"], current_bars)
        self._cells = self._table(
            "cells", f"cell bigint, {daily_schema}", ["trade_date", "cell"]
        )
        self._days = self._table("days", daily_schema, ["trade_date"])
        self.result = self._table("windows", window_schema, ["window_start"])

    def update(self, batch: DataFrame) -> None:
        self._bars.merge(with_ticker_bucket(batch))
        affected_buckets = matching(self._bars.last_merged(), "cell")
        self._cells.merge(
            market.aggregate_daily_risk(
                self._bars.read(affected_buckets), within=["cell"]
            )
        )
        affected_dates = matching(self._cells.last_merged(), "trade_date")
        self._days.merge(
            market.merge_partial_daily_risk(self._cells.read(affected_dates))
        )
        self.result.replace(
            market.aggregate_sliding_risk(self._days.read()).filter(F.col("bars") > 0)
        )


class Features(LiveTable):
    """Maintain the feature table incrementally.

    Each incoming bar updates the preceding bar's label and the subsequent moving averages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = BarHistory(spark, folder, looked_back_at=["close"])
        self.result = self._table(
            "features", build_schema(FEATURE_COLUMNS), BAR_KEY, grouped_by="ticker"
        )

    def update(self, batch: DataFrame) -> None:
        with self._history.taking_in(batch) as bars:
            self.result.merge(
                features.compute_revised_signals(bars), delete=~features.is_complete()
            )
