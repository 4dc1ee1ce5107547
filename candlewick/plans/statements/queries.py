"""Financial statement queries: jobs and checks, followed by the individual parsing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs import statements as jobs
from candlewick.operators import statement_copies, statements
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.statement_layout import PERIOD_COUNT
from candlewick.streaming.files import StatementHistory


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide-format statement files into one typed, long-format table."""
    statement_folder = inputs.get_table_path(data_dir, "statement_files")
    return jobs.load_statements(
        spark, statement_folder, new_scratch_folder(spark, "statements")
    )


def load_workbook_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement workbooks into a table with the same long format."""
    workbook_folder = inputs.get_table_path(data_dir, "workbooks")
    output_folder = new_scratch_folder(spark, "statements")
    return jobs.load_workbook_statements(spark, workbook_folder, output_folder)


def statement_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the statement layout and count its invalid cells."""
    statement_folder = inputs.get_table_path(data_dir, "statement_files")
    return jobs.check_statement_files(
        spark, statement_folder, new_scratch_folder(spark, "file-check")
    )


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloads, batch by batch, into one stored history per company."""
    history = StatementHistory(spark, new_scratch_folder(spark, "statement-history"))
    return history.catch_up(inputs.replay_table(spark, data_dir, "statement_files"))


def duplicate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose figures duplicate those of another file."""
    return statement_copies.find_duplicates(inputs.statements(spark, data_dir))


def linked_statement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of files connected by company name or duplicate figures."""
    return statement_copies.find_linked_groups(inputs.statements(spark, data_dir))


def statement_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find period columns whose balance sheet or cash flow totals do not reconcile."""
    return statements.find_total_mismatches(inputs.statements(spark, data_dir))


def date_quarterly_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dates for quarterly sales and profit from the four quarters of the latest year."""
    return statements.infer_quarter_ends(inputs.statements(spark, data_dir))


def annual_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and year with the key figures, margin and growth."""
    return statements.with_ratios(
        statements.get_annual_figures(inputs.statements(spark, data_dir))
    )


def bars_with_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to its company's latest annual figures before the trade date."""
    return statements.with_fundamentals(
        inputs.bars(spark, data_dir),
        inputs.table(spark, data_dir, "listings"),
        statements.get_annual_figures(inputs.statements(spark, data_dir)),
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers match a company's statements, with a reason for each unmatched one."""
    return statements.listing_coverage(
        inputs.deliveries(spark, data_dir),
        inputs.table(spark, data_dir, "listings"),
        inputs.statements(spark, data_dir),
    )


def _read_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.explode_statement_lines(inputs.statements(spark, data_dir))


def statement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's numbered lines, with their ten cells as raw strings."""
    cell_cols = [
        F.get("cells", index).alias(f"cell_{index}")
        for index in range(1, PERIOD_COUNT + 1)
    ]
    label_col = F.get("cells", 0).alias("label")
    return _read_statement_lines(spark, data_dir).select(
        "path", "company", "line_no", label_col, *cell_cols
    )


def statement_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize statement lines from both dialects to trimmed labels and typed amounts."""
    typed_df = _read_statement_lines(spark, data_dir).withColumn(
        "amounts", statements.amounts_in(F.col("cells"))
    )
    amount_cols = [
        F.get("amounts", index).alias(f"amount_{index + 1}")
        for index in range(PERIOD_COUNT)
    ]
    return typed_df.select("path", "line_no", "item", *amount_cols)


def statement_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section of each statement line, which disambiguates repeated labels."""
    return _read_statement_lines(spark, data_dir).select(
        "path", "line_no", "section", "item"
    )


def statement_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the statements to long format without writing the result."""
    return statements.unpivot_statements(inputs.statements(spark, data_dir))
