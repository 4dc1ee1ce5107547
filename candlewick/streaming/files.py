"""Streaming tables built from folders of incoming price files and statement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.features import file_features
from candlewick.operators.joins import matching
from candlewick.operators.ordering import get_latest_per_key
from candlewick.operators.statements import build_restated_history
from candlewick.runtime import run_concurrently, materialized
from candlewick.schemas import (
    BAR_KEY,
    BASIC_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    build_schema,
)
from candlewick.sources import price_files, statement_files
from candlewick.streaming.live_table import LiveTable

_REJECTS_SCHEMA = "path string, reason string"
_VERSIONS_SCHEMA = (
    "path string, version struct<look_no bigint, modified_at timestamp_ntz>"
)


class FileFeatures(LiveTable):
    """Features for all ingested price files, with invalid files recorded in ``rejected``.

    Each file holds a ticker's full history, so its latest version replaces all rows for that
    ticker. Versions are ordered by scan for a ``WatchedFolder``, otherwise by modification time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compute_averages: bool = False
    ):
        super().__init__(spark, folder)
        self._compute_averages = compute_averages
        columns = FEATURE_COLUMNS if compute_averages else BASIC_FEATURE_COLUMNS
        self._versions = self._table("versions", _VERSIONS_SCHEMA, ["path"])
        self.result = self._table("features", build_schema(columns), BAR_KEY)
        self.rejected = self._table("rejected", _REJECTS_SCHEMA, ["path"])

    def update(self, batch_df: DataFrame) -> None:
        files_df = materialized(self._newest_downloads(batch_df))
        layouts_df = price_files.with_layout(files_df)
        features_df = file_features(files_df, self._compute_averages)
        if not (reloaded_df := layouts_df.filter("seen_before")).isEmpty():
            existing_keys_df = self.result.read(matching(reloaded_df, "ticker")).select(
                BAR_KEY
            )
            features_df = features_df.join(existing_keys_df, BAR_KEY, "full")
        validation_df = layouts_df.select("path", F.col("fault").alias("reason"))
        merge_tasks = [
            lambda: self.result.merge(features_df, delete=F.isnull("target")),
            lambda: self.rejected.merge(validation_df, delete=F.isnull("reason")),
        ]
        run_concurrently(self.spark, merge_tasks)
        self._versions.merge(files_df)

    def _newest_downloads(self, batch_df: DataFrame) -> DataFrame:
        scan_no = (
            F.col("look_no")
            if "look_no" in batch_df.columns
            else F.lit(0).cast("bigint")
        )
        versioned_df = batch_df.withColumn(
            "version", F.struct(scan_no.alias("look_no"), "modified_at")
        )
        stored_df = self._versions.read(matching(batch_df, "path")).withColumnRenamed(
            "version", "known"
        )
        return (
            get_latest_per_key(versioned_df, ["path"], ["version"])
            .join(stored_df, "path", "left")
            .withColumn("seen_before", F.isnotnull("known"))
            .filter(~F.col("seen_before") | (F.col("version") >= F.col("known")))
        )


class StatementHistory(LiveTable):
    """Annual figures per company across all downloads, with restatements replacing older values.

    Each download is stored as one row, so reloading a file is idempotent. Each micro-batch
    recomputes the figures for the companies it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        figures_schema = (
            "company string, line_no int, period_end date, section string, item string, "
            "amount decimal(20,2), path string, versions int, restated boolean"
        )
        download_key = ["company", "path", "modified_at"]
        self._downloads = self._table(
            "downloads", statement_files.STATEMENTS_SCHEMA, download_key
        )
        self.result = self._table(
            "figures", figures_schema, ["company", "line_no", "period_end"]
        )

    def update(self, batch_df: DataFrame) -> None:
        self._downloads.merge(statement_files.statements(batch_df))
        company_filter = matching(self._downloads.last_merged(), "company")
        # Each download explodes into hundreds of figures, so use all cores even for a few files.
        num_partitions = self.spark.sparkContext.defaultParallelism
        downloads_df = self._downloads.read(
            lambda df: company_filter(df).repartition(num_partitions, "path")
        )
        self.result.merge(build_restated_history(downloads_df))
