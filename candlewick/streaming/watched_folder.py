"""Stream new and modified files from a filesystem folder.

Spark's file source skips empty and hidden files and never reprocesses a path. To work around this,
new and modified files are staged as Parquet in a landing folder, which the stream reads instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.file_names import CSV
from candlewick.runtime import create_literal_df, materialized
from candlewick.schemas import TEXT_FILES_SCHEMA
from candlewick.sources import folders
from candlewick.sources.markers import exists
from candlewick.streaming import feeds

# `look_no` is a sequence number, incremented by each folder scan that finds changes.
_FILE_TABLE_SCHEMA = f"{TEXT_FILES_SCHEMA}, size bigint, look_no bigint"
_FILE_VERSION_KEY = ["path", "modified_at", "size"]


@dataclass(frozen=True)
class WatchedFolder:
    """A source that emits each CSV file in ``folder`` once per new modification time or size.

    File deletions are not propagated.
    """

    spark: SparkSession
    folder: str
    landing: str
    files_per_pack: int = 1000

    def stream(self, max_files_per_trigger: int = 100) -> DataFrame:
        """Scan the folder once, then return a stream of existing and future staged files."""
        self.look()
        return feeds.read_parquet_stream(
            self.spark, self.landing, _FILE_TABLE_SCHEMA, max_files_per_trigger
        )

    def keep_looking(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll the folder at the given interval to feed a long-running stream."""
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_df.writeStream.option(
            "checkpointLocation", f"{self.landing}/_clock"
        )
        return (
            writer.foreachBatch(lambda *_: self.look())
            .trigger(processingTime=interval)
            .start()
        )

    def look(self) -> None:
        """Scan the folder and stage files that are new or differ from their last staged version.

        The staged data doubles as the ingestion log, so a restart causes no loss or duplicates.
        """
        if not exists(self.spark, self.landing):
            create_literal_df(self.spark, [], _FILE_TABLE_SCHEMA).write.parquet(
                self.landing
            )
        staged_df = self.spark.read.schema(_FILE_TABLE_SCHEMA).parquet(self.landing)
        latest_df = staged_df.groupBy("path").agg(
            F.max_by(F.struct(_FILE_VERSION_KEY), "look_no").alias("last")
        )
        listing_df = folders.list_files(self.spark, self.folder, CSV)
        changed_df = materialized(
            listing_df.join(latest_df.select("last.*"), _FILE_VERSION_KEY, "left_anti")
        )
        if num_changed := changed_df.count():
            scan_no = F.zeroifnull(staged_df.agg(F.max("look_no")).scalar()) + 1
            files_df = folders.read_named_files(changed_df, self.folder).withColumn(
                "look_no", scan_no
            )
            repartitioned_df = files_df.repartition(
                -(-num_changed // self.files_per_pack)
            )
            repartitioned_df.write.parquet(self.landing, mode="append")
