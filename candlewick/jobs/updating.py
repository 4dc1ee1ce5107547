"""Build, refresh and backfill a feature table, then retrain the forest on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.jobs import features, training
from candlewick.jobs.stages import count_correct_by_ticker, run_pending_stages
from candlewick.models.forest import DEFAULT_SETTINGS, ForestSettings
from candlewick.sources.tables import read_table, replace_table


@dataclass(frozen=True)
class UpdatePipeline:
    """Build from ``first_deliveries``, refresh with all ``deliveries``, backfill ``year``, retrain.

    ``output_folder`` identifies the run and holds the ``features`` and ``predictions`` subfolders.
    """

    first_deliveries: DataFrame
    deliveries: DataFrame
    year: int
    output_folder: str
    settings: ForestSettings = DEFAULT_SETTINGS

    def run(self) -> DataFrame:
        """Run the pending stages and return a per-ticker summary of the output tables."""
        stages = [self.build, self.refresh, self.backfill, self.train]
        run_pending_stages(self.deliveries.sparkSession, self.output_folder, stages)
        features_by_ticker = self._read("features").groupBy("ticker")
        feature_stats = features_by_ticker.agg(
            F.count("*").alias("feature_rows"),
            F.count_if(F.col("target") == 1).alias("up_rows"),
            F.count_if(F.col("bullish_ma") == 1).alias("bullish_rows"),
            F.avg("risk_score").alias("avg_risk"),
        )
        ticker_stats = self._read("built").join(feature_stats, "ticker", "full")
        report = ticker_stats.join(
            count_correct_by_ticker(self._read("predictions")), "ticker", "left"
        )
        return report.fillna(
            0, [name for name in report.columns if name.endswith("_rows")]
        )

    def build(self) -> None:
        """Write the initial feature table and its row count per ticker."""
        initial_features = features.build_from_feed(
            self.first_deliveries, self._at("features")
        )
        row_counts = initial_features.groupBy("ticker").agg(
            F.count("*").alias("built_rows")
        )
        replace_table(row_counts, self._at("built"))

    def refresh(self) -> None:
        """Update the feature table with deliveries not included in the initial build."""
        features.refresh(self.deliveries, self._at("features"))

    def backfill(self) -> None:
        """Rebuild the features for the configured year."""
        features.backfill_year(self.deliveries, self._at("features"), self.year)

    def train(self) -> None:
        """Train the forest on the feature table and write its test set predictions."""
        spark = self.deliveries.sparkSession
        folders = map(self._at, ["features", "predictions"])
        training.train_direction_model(spark, *folders, self.settings)

    def _at(self, name: str) -> str:
        return f"{self.output_folder}/{name}"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.deliveries.sparkSession, self._at(name))
