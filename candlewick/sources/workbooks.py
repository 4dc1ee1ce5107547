"""Read one named sheet from each workbook in a folder."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import csv_text
from candlewick.functions.file_names import XLSX, is_top_level
from candlewick.runtime import ensure_parallelism
from candlewick.sources import xlsx

# Serialize the parser with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Name of the data sheet in downloaded workbooks.
DATA_SHEET = "All Data"


def sheets(files: DataFrame, sheet_name: str = DATA_SHEET) -> DataFrame:
    """Return one row per top-level .xlsx file: ``path``, ``status`` and the sheet's ``rows``.

    ``status`` is 'read' on success. If it is 'unreadable', 'no_sheet' or 'empty', ``rows`` is empty.
    """
    workbooks = files.filter(is_top_level(F.col("path"), XLSX)).select(
        "path", "content"
    )
    return ensure_parallelism(workbooks, "path").mapInArrow(
        partial(xlsx.read_sheets, sheet_name),
        "path string, status string, rows array<array<string>>",
    )


def get_failed_workbooks(sheets_df: DataFrame) -> DataFrame:
    """Return the ``path`` and failure ``reason`` of each workbook that produced no rows."""
    return sheets_df.filter(F.col("status") != "read").select(
        "path", F.col("status").alias("reason")
    )


def explode_non_empty_cells(sheets_df: DataFrame) -> DataFrame:
    """Return each non-empty cell's ``path``, 1-based ``row_no`` and ``column_no``, and ``text``."""
    return (
        sheets_df.select("path", F.posexplode("rows").alias("row_no", "cells"))
        .select("path", "row_no", F.posexplode("cells").alias("column_no", "text"))
        .filter(F.col("text") != "")
        .withColumns({name: F.col(name) + 1 for name in ("row_no", "column_no")})
    )


def render_csv(rows: Column) -> Column:
    """Render a sheet as CSV text with rows padded to equal width, or null if it has no rows."""
    width = F.array_max(F.transform(rows, lambda row: F.size(row)))
    # Zip the width with the rows so it is evaluated once rather than per row.
    lines = F.zip_with(rows, F.array_repeat(width, F.size(rows)), csv_text.join_cells)
    return F.when(F.size(rows) > 0, csv_text.join_lines(lines))
