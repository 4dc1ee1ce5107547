"""Queries over price files and workbooks: end-to-end jobs and individual parsing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import file_names
from candlewick.jobs import conversion, features, prices
from candlewick.operators import bars
from candlewick.plans import inputs
from candlewick.runtime import new_scratch_folder
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from candlewick.sources import price_file_checks, price_files, workbooks

_LINE_COLUMNS = ["path", "line_no", *price_files.COLUMN_HEADERS]


def _read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "price_files")


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.sheets(inputs.table(spark, data_dir, "workbooks"))


def _read_mapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_files.map_cells_to_columns(
        price_files.split_lines(_read_price_files(spark, data_dir))
    )


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook to CSV and return the written lines and any failures."""
    folder = new_scratch_folder(spark, "converted")
    conversion.convert_workbooks(
        spark, inputs.get_table_path(data_dir, "workbooks"), folder
    )
    return conversion.read_converted_lines(spark, folder)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook to CSV and return one status row per workbook."""
    folder = new_scratch_folder(spark, "converted")
    return conversion.convert_workbooks(
        spark, inputs.get_table_path(data_dir, "workbooks"), folder
    )


def feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table from the price files, defaulting absent moving averages to 0."""
    price_folder = inputs.get_table_path(data_dir, "price_files")
    return features.build_from_files(
        spark, price_folder, new_scratch_folder(spark, "features")
    )


def feature_etl_filled_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table from the price files, computing any absent moving averages."""
    price_folder = inputs.get_table_path(data_dir, "price_files")
    folder = new_scratch_folder(spark, "features")
    return features.build_from_files(spark, price_folder, folder, compute_averages=True)


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all price files and write the typed bar rows."""
    price_folder = inputs.get_table_path(data_dir, "price_files")
    return prices.load_price_files(
        spark, price_folder, new_scratch_folder(spark, "file-bars")
    )


def load_workbook_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all price workbooks and write the typed bars."""
    workbook_folder = inputs.get_table_path(data_dir, "workbooks")
    folder = new_scratch_folder(spark, "workbook-bars")
    return prices.load_workbook_bars(spark, workbook_folder, folder).drop("sma_200")


def price_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid price files and lines to a quarantine table."""
    price_folder = inputs.get_table_path(data_dir, "price_files")
    return prices.quarantine_price_files(
        spark, price_folder, new_scratch_folder(spark, "quarantine")
    )


def price_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the price files' column names, positions and contents to detect schema drift."""
    return price_file_checks.profile_columns(_read_price_files(spark, data_dir))


def supplied_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving averages in the price files that are inconsistent with their closing prices."""
    return price_file_checks.find_average_mismatches(
        price_files.bars(_read_price_files(spark, data_dir))
    )


def merge_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workbooks, price files and the feed into one price history table."""
    history = prices.PriceHistory(spark, new_scratch_folder(spark, "price-history"))
    history.merge(
        workbook=price_files.parse_sheet_bars(_read_sheets(spark, data_dir)),
        file=price_files.bars(_read_price_files(spark, data_dir)),
        feed=inputs.bars(spark, data_dir),
    )
    return history.read()


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the price files against the feed for each ticker."""
    return bars.reconcile(
        price_files.bars(_read_price_files(spark, data_dir)),
        inputs.bars(spark, data_dir),
    )


def export_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as one price file per ticker and read back the bar rows."""
    folder = new_scratch_folder(spark, "export")
    files = conversion.export_price_files(inputs.deliveries(spark, data_dir), folder)
    lines = price_files.parse_bar_lines(price_files.split_lines(files))
    return lines.select("path", "line_no", *price_files.EXPORTED_COLUMNS)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each workbook's data sheet, with row and column positions."""
    return workbooks.explode_non_empty_cells(_read_sheets(spark, data_dir))


def export_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output CSV file name for each workbook."""
    path = F.col("path")
    files = inputs.table(spark, data_dir, "workbooks")
    xlsx_files = files.filter(file_names.is_top_level(path, file_names.XLSX))
    return xlsx_files.select(path, file_names.csv_name(path).alias("csv_name"))


def ticker_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker from each file name in the price folder; empty if there is no match."""
    ticker = file_names.ticker_from_path(F.col("path"))
    return _read_price_files(spark, data_dir).select("path", ticker.alias("ticker"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price file's header-to-column mapping, e.g. ``Price`` to the date column."""
    return price_files.column_names(_read_price_files(spark, data_dir))


def source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line after the first in each price file, with its source path."""
    return price_files.split_lines(_read_price_files(spark, data_dir)).select(
        "path", "line_no", "line"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price file lines with their cells mapped to the known columns as strings."""
    return _read_mapped_lines(spark, data_dir).select(_LINE_COLUMNS)


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price file lines with prices, volume and moving averages cast to numeric types."""
    return price_files.cast_cells(_read_mapped_lines(spark, data_dir)).select(
        _LINE_COLUMNS
    )


def strip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only price file lines with a valid date, which removes all header lines."""
    return price_files.filter_dated_lines(_read_mapped_lines(spark, data_dir)).select(
        _LINE_COLUMNS
    )


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price file bars, defaulting moving average columns absent from a file to 0."""
    file_bars = price_files.fill_absent_averages(
        price_files.bars(_read_price_files(spark, data_dir))
    )
    return file_bars.select("ticker", *price_files.COLUMN_HEADERS)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union workbook and price file bars with deliveries that have a key, keeping duplicates."""
    sources = {
        "workbook": price_files.parse_bar_lines(
            price_files.split_sheet_rows(_read_sheets(spark, data_dir))
        ),
        "file": price_files.parse_bar_lines(
            price_files.split_lines(_read_price_files(spark, data_dir))
        ),
        "feed": bars.clean_deliveries(inputs.deliveries(spark, data_dir)),
    }
    tagged_sources = [
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    ]
    return bars.union_sources(tagged_sources).select(
        "source", *BAR_KEY, *BAR_VALUE_COLUMNS, "sma_20", "sma_50"
    )
