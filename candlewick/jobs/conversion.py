"""Convert workbooks and export the feed to CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import csv_text
from candlewick.functions.file_names import XLSX, csv_name, fits_file_name
from candlewick.operators.bars import current_bars, has_key
from candlewick.sources import folders, price_files, workbooks
from candlewick.sources.publishing import publish
from candlewick.sources.tables import (
    get_sibling_path,
    read_table,
    replace_table,
    report_rejects,
)

log = logging.getLogger(__name__)


def convert_workbooks(
    spark: SparkSession,
    workbook_folder: str,
    csv_folder: str,
    sheet: str = workbooks.DATA_SHEET,
) -> DataFrame:
    """Write one sheet of every workbook in a folder as a CSV file of the same name.

    Returns the report saved in ``<csv_folder>_report``: each workbook's ``path``, ``csv_name``
    and ``status``, which is 'converted' or the failure reason. The files replace the previous
    conversion's output in this folder.
    """
    sheets = workbooks.sheets(
        folders.read_binary_files(spark, workbook_folder, XLSX), sheet
    )
    files = sheets.select(
        F.col("path").alias("workbook"),
        csv_name(F.col("path")).alias("path"),
        "status",
        workbooks.render_csv(F.col("rows")).alias("content"),
    ).replace("read", "converted", "status")
    write_results = publish(files, csv_folder).toDF("path", "csv_name", "status")
    report_folder = get_sibling_path(csv_folder, "report")
    report = replace_table(write_results, report_folder)
    if failed_count := report.filter(F.col("status") != "converted").count():
        log.warning(
            "%d workbooks not converted, as listed in %s", failed_count, report_folder
        )
    return report


def read_converted_files(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the latest conversion's output files as ``workbook``, ``path`` and ``content``."""
    report = read_table(spark, get_sibling_path(csv_folder, "report"))
    converted_paths = report.filter(F.col("status") == "converted").select(
        F.col("path").alias("workbook"), F.col("csv_name").alias("path")
    )
    return folders.read_named_files(converted_paths, csv_folder)


def read_converted_lines(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the latest conversion's lines, plus a row with ``line_no`` 0 per failed workbook."""
    lines = (
        read_converted_files(spark, csv_folder)
        .select(
            "*", F.posexplode(csv_text.records(F.col("content"))).alias("index", "line")
        )
        .select(
            F.col("workbook").alias("path"),
            (F.col("index") + 1).alias("line_no"),
            F.col("path").alias("csv_name"),
            F.lit("converted").alias("status"),
            "line",
        )
    )
    failed = read_table(spark, get_sibling_path(csv_folder, "report")).filter(
        F.col("status") != "converted"
    )
    return lines.unionByName(
        failed.withColumn("line_no", F.lit(0)), allowMissingColumns=True
    )


def export_price_files(
    deliveries: DataFrame, export_folder: str, symbol_suffix: str = ""
) -> DataFrame:
    """Export the feed as one price file per ticker, then read back and return the files.

    Files are written directly to ``export_folder``, where the feature job can read them, and
    replace the previous export. Tickers that aren't valid in a file name are rejected.
    """
    exportable = fits_file_name(F.col("ticker"))
    rejected_tickers = (
        deliveries.filter(has_key() & ~exportable).select("ticker").distinct()
    )
    report_rejects(rejected_tickers, get_sibling_path(export_folder, "rejected"))
    files = price_files.render_price_files(
        current_bars(deliveries.filter(exportable)), symbol_suffix
    )
    return folders.read_named_files(
        publish(files, export_folder).select("path"), export_folder
    )
