"""Dashboard views over the stored feature and prediction tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import dashboard
from candlewick.operators.joins import salted_join
from candlewick.runtime import materialized
from candlewick.schemas import (
    BAR_KEY,
    FEATURE_COLUMNS,
    PREDICTION_COLUMNS,
    build_schema,
)
from candlewick.sources.tables import read_table_or_empty

log = logging.getLogger(__name__)

# Model name shown for predictions written by the training job.
BUILTIN_MODEL_NAME = "direction_forest"


@dataclass(frozen=True)
class Dashboard:
    """Views for a table of user selections. Missing or incomplete tables are treated as empty."""

    spark: SparkSession
    features_folder: str
    predictions_folder: str | None = None

    def features(self) -> DataFrame:
        """Read the feature table."""
        return read_table_or_empty(
            self.spark, self.features_folder, build_schema(FEATURE_COLUMNS)
        )

    def predictions(self) -> DataFrame:
        """Read the stored predictions from external models or the built-in direction model."""
        if self.predictions_folder is None:
            raise ValueError("this view needs a folder of predictions")
        df = read_table_or_empty(
            self.spark, self.predictions_folder, build_schema(PREDICTION_COLUMNS)
        )
        if "model_name" in df.columns:
            return df
        return df.withColumn("model_name", F.lit(BUILTIN_MODEL_NAME))

    def table_sizes(self) -> DataFrame:
        """Count the rows and distinct tickers in each table. Empty views aren't rendered."""
        counts = [
            F.count("*").alias("total_rows"),
            F.count_distinct("ticker").alias("tickers"),
        ]
        feature_counts = self.features().agg(
            F.lit("features").alias("table_name"), *counts
        )
        return feature_counts.union(
            self.predictions().agg(F.lit("predictions"), *counts)
        )

    def overview(self, selections: DataFrame) -> DataFrame:
        """Return the row count and average risk for each selection."""
        return dashboard.overview_per_selection(self.features(), selections)

    def preview(self, selections: DataFrame) -> DataFrame:
        """Return the first feature rows for each selection."""
        return dashboard.preview_per_selection(self.features(), selections)

    def trend(self, selections: DataFrame) -> DataFrame:
        """Return the chart series for every ticker charted by any selection.

        Moving average columns missing from the table trigger a warning and yield null series.
        """
        features = self.features()
        if missing := [
            name for name in dashboard.CHART_SERIES if name not in features.columns
        ]:
            hint = "build it with computed averages to chart them"
            log.warning(
                "%s has no %s; %s", self.features_folder, " or ".join(missing), hint
            )
            features = features.withColumns(
                dict.fromkeys(missing, F.lit(None).cast("double"))
            )
        return dashboard.price_series(
            dashboard.filter_to_chart_tickers(features, selections)
        )

    def risk_probability(self, selections: DataFrame) -> DataFrame:
        """Return scatter points for the selected tickers, or for all if none are selected."""
        tickers = dashboard.get_selected_tickers(selections)
        return dashboard.scatter_points(
            dashboard.filter_tickers(self.predictions(), tickers)
        )

    def contents(self, selections: DataFrame) -> DataFrame:
        """Return one summary row per selection, covering all four views."""
        last_preview_keys = (
            self.preview(selections)
            .groupBy("selection_id")
            .agg(*[F.max_by(name, "row_no") for name in BAR_KEY])
            .toDF("selection_id", "preview_end_ticker", "preview_end_date")
        )
        report = self.overview(selections).drop("avg_risk_text")
        for view in (
            last_preview_keys,
            self._trend_sizes(selections),
            self._scatter_sizes(selections),
        ):
            report = report.join(view, "selection_id", "left")
        return report.fillna(
            0, [name for name in report.columns if name.endswith("_points")]
        )

    def _trend_sizes(self, selections: DataFrame) -> DataFrame:
        counts = [
            F.count_if(F.col("series") == name).alias(f"{name}_points")
            for name in dashboard.CHART_SERIES
        ]
        point_counts = (
            self.trend(selections)
            .filter(F.isnotnull("value"))
            .groupBy("ticker")
            .agg(*counts)
        )
        chart_tickers = dashboard.resolve_chart_tickers(self.features(), selections)
        per_selection = salted_join(
            chart_tickers, point_counts, ["ticker"], "selection_id", "left"
        )
        return per_selection.withColumnRenamed("ticker", "chart_ticker")

    def _scatter_sizes(self, selections: DataFrame) -> DataFrame:
        is_up = F.col("prediction") == 1
        counts = [
            F.count("*").alias("scatter_points"),
            F.count_if(is_up).alias("up_points"),
        ]
        point_counts = self.predictions().groupBy("ticker").agg(*counts)
        per_ticker = dashboard.distinct_tickers(self.features()).join(
            point_counts, "ticker", "left"
        )
        return dashboard.totals_per_selection(materialized(per_ticker), selections)
