"""Parse financial statement files: one wide CSV file or workbook per company download.

Each file becomes one statement row: ``path``, ``company``, the ten ``periods`` in its header and
``lines`` 2 to 47 as arrays of cells. Amounts remain strings until an operator needs them, so a job
that uses five lines doesn't parse the other 41. Both supported dialects yield the same values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import csv_text, values
from candlewick.functions.file_names import CSV, XLSX, company_from_path, is_top_level
from candlewick.runtime import ensure_parallelism
from candlewick.statement_layout import (
    FIRST_LINE,
    HEADER_LABEL,
    LAST_LINE,
    LINES,
    PERIOD_COUNT,
)

STATEMENTS_SCHEMA = (
    "path string, modified_at timestamp_ntz, company string, periods array<date>, "
    "lines array<array<string>>"
)


def _period_cells(row: Column) -> Column:
    """Return the ten trimmed cells that follow a row's label."""
    positions = F.sequence(F.lit(2), F.lit(PERIOD_COUNT + 1))
    return F.transform(positions, lambda position: csv_text.cell(row, position))


def _validate_layout(parsed_files: DataFrame, extension: str) -> DataFrame:
    """Validate each file's ``rows`` against the expected statement layout."""
    header = F.get("rows", 0)
    labels = F.lit([line.item for line in LINES])
    matches = F.zip_with(
        "lines", labels, lambda row, label: csv_text.cell(row, 1) == label
    )
    first_bad_line = (
        F.nullifzero(F.array_position(matches, False)).cast("int") + FIRST_LINE - 1
    )
    status = (
        F.when(~is_top_level(F.col("path"), extension), "skipped")
        .when(csv_text.cell(header, 1) != HEADER_LABEL, "bad_header")
        .when(F.col("first_bad_line").isNotNull(), "bad_layout")
        .otherwise("ok")
    )
    return (
        parsed_files.withColumn("lines", F.slice("rows", FIRST_LINE, len(LINES)))
        .withColumn("first_bad_line", csv_text.once(first_bad_line))
        .withColumns(
            {
                "status": status,
                "company": company_from_path(F.col("path"), extension),
                "periods": F.transform(_period_cells(header), values.period_end),
            }
        )
    )


def _parse_and_validate_files(files: DataFrame) -> DataFrame:
    rows = F.transform(
        F.slice(csv_text.lines(F.col("content")), 1, LAST_LINE), csv_text.cells
    )
    return _validate_layout(
        ensure_parallelism(files, "path").withColumn("rows", csv_text.once(rows)), CSV
    )


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(is_top_level(F.col("path"), CSV))


def statements(files: DataFrame) -> DataFrame:
    """Parse well-formed CSV files into statements, adding a ``text_hash`` of each file."""
    valid = _parse_and_validate_files(_filter_csv_files(files)).filter(
        F.col("status") == "ok"
    )
    text_hash = F.sha2("content", 256).alias("text_hash")
    return valid.select("path", "modified_at", "company", "periods", "lines", text_hash)


def parse_sheet_statements(sheets: DataFrame) -> DataFrame:
    """Parse statements from worksheets that match the statement layout."""
    valid = _validate_layout(sheets, XLSX).filter(F.col("status") == "ok")
    return valid.select("path", "company", "periods", "lines")


def validate_csv_files(files: DataFrame) -> DataFrame:
    """Return each top-level CSV file with its ``status``, which is 'ok' for valid statements."""
    validated = _parse_and_validate_files(_filter_csv_files(files))
    return validated.select("path", "status", "company", "periods", "lines")


def build_file_report(files: DataFrame) -> DataFrame:
    """Report each file's ``status``, with valid and invalid cell counts for well-formed files.

    The status is 'skipped' (not a top-level CSV file), 'bad_header', 'bad_layout' or 'ok'.
    """

    def when_status(status: str, metric: Column) -> Column:
        return F.when(F.col("status") == status, metric)

    non_empty_cells = F.array_remove(F.flatten(F.transform("lines", _period_cells)), "")
    amount_count = F.size(
        F.filter("filled", lambda text: values.amount(text).isNotNull())
    )
    return (
        _parse_and_validate_files(files)
        .withColumn("filled", non_empty_cells)
        .withColumn("amounts", when_status("ok", amount_count))
        .select(
            "path",
            "status",
            when_status("bad_layout", F.col("first_bad_line")).alias("first_bad_line"),
            when_status("ok", F.size(F.array_compact("periods"))).alias("periods"),
            "amounts",
            (F.size("filled") - F.col("amounts")).alias("bad_cells"),
        )
    )
