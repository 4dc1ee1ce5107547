"""Parse and render price files: one CSV file or workbook per ticker, named ``<ticker>_technicals``.

::

    Price,Close,High,Low,Open,Volume,20_SMA,50_SMA
    Ticker,AAA,AAA,AAA,AAA,AAA,,
    Date,,,,,,,
    2022-05-02,41.5,42.25,40.0,40.5,1800,,

Columns are resolved by name from each file's first line, so one scan handles all layouts. The steps
are ``with_layout``, ``split_lines``, ``map_cells_to_columns``, ``filter_dated_lines`` and
``cast_cells``. ``parse_bar_lines`` runs the last three; ``bars`` runs the full pipeline.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import csv_text, values
from candlewick.functions.file_names import (
    CSV,
    XLSX,
    is_top_level,
    price_file_name,
    ticker_from_path,
)
from candlewick.operators.features import with_moving_averages
from candlewick.runtime import ensure_parallelism
from candlewick.schemas import (
    AVERAGE_PERIODS,
    AVERAGE_COLUMNS,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
)

# Accepted source header names for each column, in order of precedence.
COLUMN_HEADERS = {
    "trade_date": ["Price", "Date"],
    "close": ["Close"],
    "high": ["High"],
    "low": ["Low"],
    "open": ["Open"],
    "volume": ["Volume"],
    "sma_20": ["20_SMA"],
    "sma_50": ["50_SMA"],
    "sma_200": ["200_SMA"],
}
# Values of the date column in the three header lines.
HEADER_WORDS = ["Price", "Ticker", "Date"]
NUMERIC_COLUMNS = [*BAR_VALUE_COLUMNS, *AVERAGE_COLUMNS]
EXPORTED_COLUMNS = ["trade_date", *BAR_VALUE_COLUMNS, "sma_20", "sma_50"]

_POSITION_COLUMNS = {name: f"{name}_at" for name in COLUMN_HEADERS}
_FILE_COLUMNS = ["path", "ticker", "header", *_POSITION_COLUMNS.values()]

LineSplitter = Callable[[Column], Column]


def has_column(name: str) -> Column:
    """Return whether the row's source file contains the column ``name``."""
    return F.isnotnull(_POSITION_COLUMNS[name])


def parse_cell(name: str, text: Column) -> Column:
    """Parse a cell as the type of column ``name``, returning null if it is invalid."""
    parsers = {"trade_date": values.iso_date, "volume": values.whole_number}
    return parsers.get(name, values.number)(text)


def _with_layout(files: DataFrame, header: Column, extension: str) -> DataFrame:
    def find_position(aliases: Sequence[str]) -> Column:
        positions = [
            F.nullifzero(F.array_position("header", alias)) for alias in aliases
        ]
        return F.coalesce(*positions).cast("int")

    has_required = reduce(
        operator.and_, map(has_column, ["trade_date", *PRICE_COLUMNS])
    )
    error = F.when(F.col("ticker") == "", "bad_name").when(~has_required, "bad_header")
    return (
        files.withColumn("ticker", ticker_from_path(F.col("path"), extension))
        .withColumn(
            "header", csv_text.once(F.transform(header, lambda name: F.trim(name)))
        )
        .withColumns(
            {
                _POSITION_COLUMNS[name]: find_position(COLUMN_HEADERS[name])
                for name in COLUMN_HEADERS
            }
        )
        .withColumn("fault", error)
    )


def with_layout(files: DataFrame) -> DataFrame:
    """Return top-level CSV files with their ``ticker``, ``header`` cells, layout and ``fault``.

    The layout is each known column's position, null if the file lacks it. ``fault`` is null for a
    well-formed file, otherwise 'bad_name' or 'bad_header' (missing the date or any price column).
    """
    header = csv_text.cells(csv_text.first_line(F.col("content")))
    return _with_layout(files.filter(is_top_level(F.col("path"), CSV)), header, CSV)


def filter_well_formed(files: DataFrame) -> DataFrame:
    """Apply ``with_layout`` and keep the files that pass validation."""
    return with_layout(files).filter(F.col("fault").isNull())


def rejected(files: DataFrame) -> DataFrame:
    """Return the ``path`` and rejection ``reason`` of each invalid top-level CSV file."""
    return with_layout(files).select("path", F.col("fault").alias("reason")).dropna()


def column_names(files: DataFrame) -> DataFrame:
    """Return the source ``column_no`` and ``heading`` of each known column per well-formed file."""
    positions = [
        F.col(pos_col).alias(name) for name, pos_col in _POSITION_COLUMNS.items()
    ]
    unpivoted = filter_well_formed(files).unpivot(
        ["path", "header"], positions, "column_name", "column_no"
    )
    heading = csv_text.cell(F.col("header"), F.col("column_no"))
    return unpivoted.dropna().select(
        "path", "column_name", "column_no", heading.alias("heading")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode well-formed files into ``line_no``, ``line`` and ``cells``.

    Line 1 and blank lines are skipped.
    """
    return _split(filter_well_formed(ensure_parallelism(files, "path")), csv_text.lines)


def split_lines_by_ticker(
    files: DataFrame, splitter: LineSplitter = csv_text.lines
) -> DataFrame:
    """Like ``split_lines``, partitioned by ticker.

    Files are shuffled before being exploded, while they are still compact text. Downstream
    aggregations and windows by ticker reuse this partitioning and avoid another shuffle.
    """
    return _split(filter_well_formed(files).repartition("ticker"), splitter)


def _split(files: DataFrame, splitter: LineSplitter) -> DataFrame:
    indexed_lines = F.posexplode(splitter(F.col("content"))).alias("index", "line")
    return (
        files.select(*_FILE_COLUMNS, indexed_lines)
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .select(*_FILE_COLUMNS, (F.col("index") + 1).alias("line_no"), "line")
        .withColumn("cells", csv_text.once(csv_text.cells(F.col("line"))))
    )


def split_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Like ``split_lines``, for worksheets that match the price file layout."""
    return (
        _with_layout(sheets, F.get("rows", 0), XLSX)
        .filter(F.col("fault").isNull())
        .select(*_FILE_COLUMNS, F.posexplode("rows").alias("index", "cells"))
        .filter(F.col("index") > 0)
        .select(*_FILE_COLUMNS, (F.col("index") + 1).alias("line_no"), "cells")
    )


def map_cells_to_columns(lines: DataFrame) -> DataFrame:
    """Extract each known column from ``cells`` as a string, empty if the file or line lacks it."""
    cells = F.col("cells")
    return lines.withColumns(
        {
            name: csv_text.cell(cells, F.col(pos_col))
            for name, pos_col in _POSITION_COLUMNS.items()
        }
    )


def cast_cells(lines: DataFrame) -> DataFrame:
    """Cast prices, volume and moving averages to numbers. Empty or invalid cells become null."""
    return lines.withColumns(
        {name: parse_cell(name, F.col(name)) for name in NUMERIC_COLUMNS}
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Parse ``trade_date`` and drop lines without a valid date, including remaining headers."""
    trade_date = csv_text.once(parse_cell("trade_date", F.col("trade_date")))
    return lines.withColumn("trade_date", trade_date).filter(
        F.col("trade_date").isNotNull()
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse split lines into typed bars without deduplicating by date."""
    return cast_cells(filter_dated_lines(map_cells_to_columns(lines)))


def is_superseded(date_column: str = "trade_date") -> Column:
    """Return whether a later line in the same file has the same date."""
    window = Window.partitionBy("ticker").orderBy(date_column, "line_no")
    return F.lead(date_column).over(window).eqNullSafe(F.col(date_column))


def _deduplicate_by_date(lines: DataFrame) -> DataFrame:
    candidates = parse_bar_lines(lines).select(
        "ticker", "line_no", *COLUMN_HEADERS, *_POSITION_COLUMNS.values()
    )
    flagged = candidates.withColumn("superseded", is_superseded())
    return flagged.filter(~F.col("superseded")).drop("superseded", "line_no")


def bars(files: DataFrame, splitter: LineSplitter = csv_text.lines) -> DataFrame:
    """Parse price files into bars, deduplicating by ticker and date and keeping the last line."""
    return _deduplicate_by_date(split_lines_by_ticker(files, splitter))


def parse_sheet_bars(sheets: DataFrame) -> DataFrame:
    """Like ``bars``, for the sheets of price workbooks."""
    return _deduplicate_by_date(split_sheet_rows(sheets))


def fill_absent_averages(file_bars: DataFrame, value: float = 0.0) -> DataFrame:
    """Fill moving average columns missing from a file with ``value``. Empty cells stay null."""
    return file_bars.withColumns(
        {
            name: F.when(has_column(name), F.col(name)).otherwise(value)
            for name in AVERAGE_COLUMNS
        }
    )


def compute_absent_averages(file_bars: DataFrame) -> DataFrame:
    """Compute moving average columns missing from a file. Empty cells stay null."""
    fill_exprs = {
        name: F.when(has_column(name), F.col(name)).otherwise(
            F.col(f"computed_{period}")
        )
        for name, period in zip(AVERAGE_COLUMNS, AVERAGE_PERIODS)
    }
    computed = with_moving_averages(file_bars, prefix="computed")
    return computed.withColumns(fill_exprs).select(file_bars.columns)


def render_price_files(ticker_bars: DataFrame, symbol_suffix: str = "") -> DataFrame:
    """Render one price file per ticker as ``ticker``, ``path`` and ``content``.

    Files include the 20- and 50-bar moving averages. ``symbol_suffix`` is the exchange suffix
    appended to the ticker in line 2. Doubles are written with enough precision to round-trip.
    """
    symbol = csv_text.quote(F.concat("ticker", F.lit(symbol_suffix)))
    header = F.array(
        F.lit(",".join(COLUMN_HEADERS[name][0] for name in EXPORTED_COLUMNS)),
        F.concat_ws(
            ",",
            F.lit("Ticker"),
            F.array_repeat(symbol, len(BAR_VALUE_COLUMNS)),
            F.lit(","),
        ),
        F.lit("Date" + "," * (len(EXPORTED_COLUMNS) - 1)),
    )
    line = F.array_join(
        F.array([F.col(n).cast("string") for n in EXPORTED_COLUMNS]), ",", ""
    )
    # Lines start with an ISO date, so a lexicographic sort is also chronological.
    content = csv_text.join_lines(F.concat(header, F.sort_array(F.collect_list(line))))
    return (
        with_moving_averages(ticker_bars, (20, 50))
        .groupBy("ticker")
        .agg(price_file_name(F.col("ticker")).alias("path"), content.alias("content"))
    )
