"""End-to-end batch pipeline from raw input folders to stored predictions, in resumable stages."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import csv_text
from candlewick.jobs import conversion, training
from candlewick.jobs.features import compute_bar_features
from candlewick.jobs.prices import read_price_folder
from candlewick.models.forest import DEFAULT_SETTINGS, ForestSettings
from candlewick.operators.bars import union_sources
from candlewick.operators.metrics import is_correct
from candlewick.operators.ordering import get_latest_per_key
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from candlewick.sources import price_files
from candlewick.sources.markers import exists, write_marker
from candlewick.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def run_pending_stages(
    spark: SparkSession, folder: str, stages: Iterable[Callable[[], None]]
) -> None:
    """Run the stages with no completion marker in ``folder``, in order, and mark each as finished."""
    for stage in stages:
        marker_path = f"{folder}/_finished/{stage.__name__}.json"
        if exists(spark, marker_path):
            log.info("skipping %s, which is finished", stage.__name__)
            continue
        stage()
        write_marker(
            spark, marker_path, {"application": spark.sparkContext.applicationId}
        )


def count_correct_by_ticker(predictions: DataFrame) -> DataFrame:
    """Count the test rows and correct predictions for each ticker."""
    counts = [
        F.count("*").alias("test_rows"),
        F.count_if(is_correct()).alias("correct_rows"),
    ]
    return predictions.groupBy("ticker").agg(*counts)


@dataclass(frozen=True)
class BatchPipeline:
    """A resumable batch run over a workbook folder and a price folder.

    Writes the subfolders ``converted``, ``bars``, ``features``, ``predictions`` and ``overview``
    under ``output_folder``. That folder identifies the run, so use a new one for new input.
    """

    spark: SparkSession
    workbook_folder: str
    price_folder: str
    output_folder: str
    settings: ForestSettings = DEFAULT_SETTINGS

    def run(self) -> DataFrame:
        """Run the pending stages in order and return the overview table."""
        stages = [self.convert, self.build_features, self.train, self.summarise]
        run_pending_stages(self.spark, self.output_folder, stages)
        return self._read("overview")

    def convert(self) -> None:
        """Convert the workbooks to CSV files."""
        conversion.convert_workbooks(
            self.spark, self.workbook_folder, self._at("converted")
        )

    def build_features(self) -> None:
        """Write deduplicated bars and their features. Downloads take precedence over workbooks."""
        converted = conversion.read_converted_files(self.spark, self._at("converted"))
        downloaded = read_price_folder(self.spark, self.price_folder, self._at("bars"))
        candidate_bars = union_sources(
            [
                price_files.bars(converted, csv_text.records).withColumn(
                    "trust", F.lit(0)
                ),
                price_files.bars(downloaded).withColumn("trust", F.lit(1)),
            ]
        )
        bars = get_latest_per_key(candidate_bars, BAR_KEY, ["trust"]).select(
            *BAR_KEY, *BAR_VALUE_COLUMNS
        )
        replace_table(
            compute_bar_features(replace_table(bars, self._at("bars"))),
            self._at("features"),
        )

    def train(self) -> None:
        """Train the forest and write its test set predictions."""
        training.train_direction_model(
            self.spark, self._at("features"), self._at("predictions"), self.settings
        )

    def summarise(self) -> None:
        """Write a per-ticker overview of stage row counts, average risk and correct predictions."""
        bar_counts = (
            self._read("bars").groupBy("ticker").agg(F.count("*").alias("bars"))
        )
        feature_stats = (
            self._read("features")
            .groupBy("ticker")
            .agg(
                F.count("*").alias("feature_rows"),
                F.avg("risk_score").alias("avg_risk"),
            )
        )
        test_counts = count_correct_by_ticker(self._read("predictions"))
        overview = bar_counts.join(feature_stats, "ticker", "left").join(
            test_counts, "ticker", "left"
        )
        count_columns = ["feature_rows", "test_rows", "correct_rows"]
        replace_table(overview.fillna(0, count_columns), self._at("overview"))

    def _at(self, name: str) -> str:
        return f"{self.output_folder}/{name}"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._at(name))
