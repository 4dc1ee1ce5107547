"""Read a folder as a DataFrame with one row per file: ``path``, ``modified_at`` and ``content``.

Millions of small files are slow to list and open, so a folder may also be packed into a Parquet
table with those three columns. A path ending in ``.parquet`` is treated as such a table. Every
job that reads a folder accepts both forms, and materializes a raw folder as a table first, so that
it is listed once and each file is opened once.
"""

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from candlewick.functions.file_names import is_top_level
from candlewick.runtime import create_literal_df, materialized, shuffle_partitions
from candlewick.schemas import BINARY_FILES_SCHEMA, TEXT_FILES_SCHEMA
from candlewick.sources import task_files
from candlewick.sources.markers import exists, get_qualified_uri

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(task_files)


def is_file_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of files rather than a raw folder."""
    return location.rstrip("/").endswith(".parquet")


def read_binary_files(
    spark: SparkSession, folder: str, extension: str | None = None
) -> DataFrame:
    """Read top-level files matching ``extension``, or all files recursively if it is None."""
    if is_file_table(folder):
        return _filter_by_extension(
            spark.read.schema(BINARY_FILES_SCHEMA).parquet(folder), extension
        )
    return materialized(
        _with_content(list_files(spark, folder, extension).drop("size"), folder)
    )


def read_text_files(
    spark: SparkSession, folder: str, extension: str | None = None
) -> DataFrame:
    """Like ``read_binary_files``, but decode the content as UTF-8 text."""
    if is_file_table(folder):
        return _filter_by_extension(
            spark.read.schema(TEXT_FILES_SCHEMA).parquet(folder), extension
        )
    return _decode_content(read_binary_files(spark, folder, extension))


def list_files(
    spark: SparkSession, folder: str, extension: str | None = None
) -> DataFrame:
    """List the ``path``, ``modified_at`` and ``size`` of the files ``read_binary_files`` reads.

    Spark tasks traverse the folders breadth-first, writing each level directly to a table.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    list_entries = partial(task_files.list_entries, get_qualified_uri(spark, folder))
    prefixes_df = create_literal_df(spark, [("",)], "prefix string")
    level_dfs = []
    while not level_dfs or (extension is None and not prefixes_df.isEmpty()):
        entries_df = materialized(
            prefixes_df.mapInArrow(list_entries, task_files.ENTRIES_SCHEMA)
        )
        level_dfs.append(entries_df.filter("is_file").drop("is_file"))
        subfolders_df = entries_df.filter(~F.col("is_file")).repartition(
            shuffle_partitions(spark), "path"
        )
        prefixes_df = subfolders_df.select(F.concat("path", F.lit("/")).alias("prefix"))
    return _filter_by_extension(reduce(DataFrame.union, level_dfs), extension)


def read_named_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Add the text ``content`` of each row's ``path``, without listing the folder."""
    return _decode_content(_with_content(paths_df, folder))


def _filter_by_extension(files_df: DataFrame, extension: str | None) -> DataFrame:
    return (
        files_df
        if extension is None
        else files_df.filter(is_top_level(F.col("path"), extension))
    )


def _with_content(paths_df: DataFrame, folder: str) -> DataFrame:
    spark = paths_df.sparkSession
    schema = StructType([*paths_df.schema, StructField("content", BinaryType())])
    read_contents = partial(task_files.read_contents, get_qualified_uri(spark, folder))
    return paths_df.repartition(shuffle_partitions(spark), "path").mapInArrow(
        read_contents, schema
    )


def _decode_content(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )
