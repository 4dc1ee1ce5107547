"""Read and write Parquet tables."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from candlewick.runtime import create_literal_df
from candlewick.sources.markers import list_visible_names, exists, is_partitioned
from candlewick.sources.merged_table import MergedTable

log = logging.getLogger(__name__)

_PART_FILE_PATTERN = r"part-.*\.parquet"


def replace_table(rows: DataFrame, folder: str, files: int | None = None) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return the stored table.

    Raises ``FileExistsError`` without writing if the folder has other content, such as job input.
    ``files`` sets the number of Parquet files, at the cost of an extra shuffle. If the write fails,
    the table is treated as missing until it is rewritten.
    """
    spark = rows.sparkSession
    unexpected = [
        name
        for name in list_visible_names(spark, folder)
        if not re.fullmatch(_PART_FILE_PATTERN, name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {min(unexpected)!r}, which is no part of this table"
        )
    (rows.repartition(files) if files else rows).write.parquet(folder, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(folder)


def report_rejects(rejects: DataFrame, folder: str) -> DataFrame:
    """Write a job's rejected records and log a warning if there are any."""
    stored = replace_table(rejects, folder)
    if count := stored.count():
        log.warning("%d rejected, as listed in %s", count, folder)
    return stored


def get_sibling_path(folder: str, suffix: str) -> str:
    """Return the path of a sibling table, such as ``features_rejected``."""
    return f"{folder.rstrip('/')}_{suffix}"


def read_input(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read upstream Parquet files from a folder, including its partitions or plain subfolders."""
    recursive = not is_partitioned(spark, folder)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=recursive)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plain or merged table. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    merged_table = MergedTable.open(spark, folder)
    if merged_table and merged_table.merges:
        return merged_table.read()
    if merged_table or not exists(spark, f"{folder}/_SUCCESS"):
        raise FileNotFoundError(
            f"no finished table at {folder}; run the job that stores it first"
        )
    return spark.read.parquet(folder)


def read_table_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``schema`` if it is missing or incomplete."""
    try:
        return read_table(spark, folder)
    except FileNotFoundError:
        return create_literal_df(spark, [], schema)
