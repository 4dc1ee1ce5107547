"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.sources.merged_table import MergedTable, Transform

# Persisted state depends on this value, so it must not change while a live table is in use.
_BUCKETS_PER_DAY = 64


def with_ticker_bucket(df: DataFrame) -> DataFrame:
    """Add ``cell``, a per-day ticker hash bucket, so a correction only recomputes its bucket."""
    epoch_day = F.unix_date("trade_date").cast("bigint")
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(_BUCKETS_PER_DAY))
    return df.withColumn("cell", epoch_day * _BUCKETS_PER_DAY + bucket)


class LiveTable(ABC):
    """An incrementally updated ``result``, stored in ``folder`` with its state and checkpoint."""

    result: MergedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""

    def read(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.result.read()

    def follow(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        return self._writer(stream_df).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run in micro-batches and return the result."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        self.result.compact_if_due()
        return self.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(lambda batch_df, _: self.update(batch_df))

    def _table(
        self,
        name: str,
        schema: str,
        key_columns: list[str],
        combine: Transform | None = None,
        grouped_by: str | None = None,
    ) -> MergedTable:
        """Return a table in the job's folder. The lookup column should come first in the key."""
        folder = f"{self.folder}/{name}"
        return MergedTable(
            self.spark, folder, schema, key_columns, combine, grouped_by=grouped_by
        )
