"""Read folders of Parquet files as streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.markers import exists, is_partitioned, write_marker
from candlewick.sources.tables import read_input, replace_table


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", not is_partitioned(spark, folder))
        .parquet(folder)
    )


def replay(
    spark: SparkSession,
    archive_dir: str,
    schema: str,
    order_col: str,
    landing_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an archived table in at least ``num_batches`` micro-batches to rebuild a live table.

    File streams consume whole files. An archive with enough files is read in place; otherwise it is
    first range-partitioned by the non-null column ``order_col`` and written to ``landing_dir``.
    """
    archive_df = read_input(spark, archive_dir, schema)
    num_files = archive_df.select("_metadata.file_path").distinct().count()
    if num_files >= num_batches:
        return read_parquet_stream(spark, archive_dir, schema, num_files // num_batches)
    if not exists(spark, f"{landing_dir}/_landed.json"):
        _write_landing_batches(archive_df, order_col, landing_dir, num_batches)
        write_marker(spark, f"{landing_dir}/_landed.json", {"archive": archive_dir})
    return read_parquet_stream(spark, landing_dir, schema, files_per_batch=1)


def _write_landing_batches(
    df: DataFrame, order_col: str, landing_dir: str, num_batches: int
) -> None:
    """Write evenly sized range partitions, breaking ties in ``order_col`` by row hash."""
    partitioned = df.repartitionByRange(num_batches, order_col, F.xxhash64(*df.columns))
    replace_table(partitioned, landing_dir)
