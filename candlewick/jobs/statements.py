"""Load and validate company financial statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.file_names import CSV
from candlewick.jobs.prices import read_workbook_folder
from candlewick.operators.statements import unpivot_statements
from candlewick.runtime import materialized
from candlewick.sources import folders, statement_files, workbooks
from candlewick.sources.tables import get_sibling_path, replace_table, report_rejects


def load_statements(
    spark: SparkSession, statement_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite the long-format statement table with data from a folder's valid CSV files."""
    files = folders.read_text_files(spark, statement_folder, CSV)
    validated = materialized(statement_files.validate_csv_files(files))
    is_valid = F.col("status") == "ok"
    rejected = validated.filter(~is_valid).select(
        "path", F.col("status").alias("reason")
    )
    report_rejects(rejected, get_sibling_path(table_folder, "rejected"))
    return replace_table(unpivot_statements(validated.filter(is_valid)), table_folder)


def load_workbook_statements(
    spark: SparkSession,
    workbook_folder: str,
    table_folder: str,
    sheet: str = workbooks.DATA_SHEET,
) -> DataFrame:
    """Like ``load_statements``, but read directly from a folder of statement workbooks."""
    sheets = read_workbook_folder(spark, workbook_folder, table_folder, sheet)
    return replace_table(
        unpivot_statements(statement_files.parse_sheet_statements(sheets)), table_folder
    )


def check_statement_files(
    spark: SparkSession, statement_folder: str, report_folder: str
) -> DataFrame:
    """Write a validation report on all files in a statement folder and quarantine invalid ones."""
    files = folders.read_text_files(spark, statement_folder)
    report = replace_table(statement_files.build_file_report(files), report_folder)
    rejected = report.filter(F.col("status") != "ok").select(
        "path", "status", "first_bad_line"
    )
    report_rejects(rejected, get_sibling_path(report_folder, "rejected"))
    return report
