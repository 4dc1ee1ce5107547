"""Load bars from price files and workbooks, and merge all price sources into one history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.file_names import CSV, XLSX
from candlewick.operators.ordering import get_latest_per_key
from candlewick.runtime import materialized
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS, build_schema
from candlewick.sources import folders, price_file_checks, price_files, workbooks
from candlewick.sources.merged_table import MERGE_NO_COLUMN, MergedTable
from candlewick.sources.tables import get_sibling_path, replace_table, report_rejects


def read_price_folder(
    spark: SparkSession, price_folder: str, output_folder: str
) -> DataFrame:
    """Read a folder of price files, and report those with an invalid name or header."""
    files = folders.read_text_files(spark, price_folder, CSV)
    report_rejects(
        price_files.rejected(files), get_sibling_path(output_folder, "rejected")
    )
    return files


def read_workbook_folder(
    spark: SparkSession, workbook_folder: str, output_folder: str, sheet: str
) -> DataFrame:
    """Read one sheet per workbook, materialized to avoid reparsing, and report failed workbooks."""
    files = folders.read_binary_files(spark, workbook_folder, XLSX)
    sheets = materialized(workbooks.sheets(files, sheet))
    report_rejects(
        workbooks.get_failed_workbooks(sheets),
        get_sibling_path(output_folder, "rejected"),
    )
    return sheets


def load_price_files(
    spark: SparkSession, price_folder: str, bars_folder: str
) -> DataFrame:
    """Load a folder of price files into a table of typed bars with ``path`` and ``line_no``."""
    lines = price_files.split_lines(read_price_folder(spark, price_folder, bars_folder))
    bars = price_files.parse_bar_lines(lines).select(
        "path", "line_no", "ticker", *price_files.COLUMN_HEADERS
    )
    return replace_table(bars, bars_folder)


def load_workbook_bars(
    spark: SparkSession,
    workbook_folder: str,
    bars_folder: str,
    sheet: str = workbooks.DATA_SHEET,
) -> DataFrame:
    """Load a folder of price workbooks into a table of typed bars with their sheet ``row_no``."""
    sheets = read_workbook_folder(spark, workbook_folder, bars_folder, sheet)
    bars = price_files.parse_bar_lines(price_files.split_sheet_rows(sheets)).select(
        "ticker", F.col("line_no").alias("row_no"), *price_files.COLUMN_HEADERS
    )
    return replace_table(bars, bars_folder)


def quarantine_price_files(
    spark: SparkSession, price_folder: str, quarantine_folder: str
) -> DataFrame:
    """Record invalid price files and lines in a quarantine table, with their rejection reasons."""
    rejects = price_file_checks.find_rejects(
        folders.read_text_files(spark, price_folder, CSV)
    )
    return report_rejects(rejects, quarantine_folder)


class PriceHistory:
    """A consolidated price history per ticker. Sources can be merged in any order."""

    # In ascending priority. All of a bar's values come from its highest-priority source.
    SOURCES = ("workbook", "file", "feed")

    def __init__(self, spark: SparkSession, folder: str):
        # `sources` is a bitmask of the sources that supplied the bar.
        schema = (
            f"{build_schema([*BAR_KEY, *BAR_VALUE_COLUMNS])}, trust int, sources int"
        )
        self._table = MergedTable(spark, folder, schema, BAR_KEY, _deduplicate_by_trust)

    def merge(self, **sources: DataFrame) -> None:
        """Upsert bars from the named sources, replacing earlier versions from the same source."""
        for source, bars in sources.items():
            priority = self.SOURCES.index(source)
            source_cols = {"trust": F.lit(priority), "sources": F.lit(1 << priority)}
            self._table.merge(bars.withColumns(source_cols))
        self._table.compact_if_due()

    def read(self) -> DataFrame:
        """Read the bars, each with its highest-priority ``source`` and its ``source_count``."""
        return self._table.read().select(
            *BAR_KEY,
            *BAR_VALUE_COLUMNS,
            F.get(F.lit(list(self.SOURCES)), F.col("trust")).alias("source"),
            F.bit_count("sources").alias("source_count"),
        )


def _deduplicate_by_trust(offers: DataFrame) -> DataFrame:
    # Each bar has at most one row per merge, so the window partitions are small.
    source_mask = F.bit_or("sources").over(Window.partitionBy(BAR_KEY))
    return get_latest_per_key(
        offers.withColumn("sources", source_mask), BAR_KEY, ["trust", MERGE_NO_COLUMN]
    )
