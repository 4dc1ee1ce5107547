"""Detect unprocessed deliveries without assuming that they arrive in order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.joins import matching
from candlewick.runtime import materialized
from candlewick.sources.merged_table import MergedTable

_ARRIVAL_DAYS_SCHEMA = "arrival_day date, checksum decimal(38,0), first_row bigint"
_DELIVERY_KEY = ["arrival_day", "row_id"]


@contextmanager
def unseen_deliveries(deliveries: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield the deliveries not yet recorded in ``folder``, and record them on successful exit.

    A checksum per arrival day, computed by scanning two columns, identifies the days with new rows.
    Only those days' deliveries are read and compared with the stored state.
    """
    spark = deliveries.sparkSession
    checksum_table = MergedTable(
        spark, f"{folder}/days", _ARRIVAL_DAYS_SCHEMA, ["arrival_day"]
    )
    processed_table = MergedTable(
        spark, f"{folder}/deliveries", "arrival_day date, row_id bigint", _DELIVERY_KEY
    )
    arrivals_df = deliveries.withColumn("arrival_day", F.to_date("received_at"))
    checksum = F.sum(F.xxhash64("row_id").cast("decimal(28,0)")).alias("checksum")
    checksums_df = arrivals_df.groupBy("arrival_day").agg(
        checksum, F.min("row_id").alias("first_row")
    )
    changed_days_df = materialized(checksums_df.subtract(checksum_table.read()))

    new_df = arrivals_df
    if processed_table.merges:
        filter_changed = matching(changed_days_df, "arrival_day", stored=True)
        # The row_id bound keeps all rows of the changed days, but lets the scan skip most others.
        pruned_df = arrivals_df.filter(
            F.col("row_id") >= changed_days_df.agg(F.min("first_row")).first()[0]
        )
        new_df = filter_changed(pruned_df).join(
            filter_changed(processed_table.versions()), _DELIVERY_KEY, "left_anti"
        )
        new_df = materialized(new_df)
    yield new_df.drop("arrival_day")
    processed_table.merge(new_df.select(_DELIVERY_KEY), as_given=True)
    checksum_table.merge(changed_days_df)
