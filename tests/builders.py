"""Builders for small test inputs. All tickers, companies and figures are synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.statement_layout import LINES

TIMESTAMP = pa.timestamp("us")
ARROW_SCHEMAS = {
    "daily_bars": {
        "row_id": pa.int64(),
        "ticker": pa.string(),
        "trade_date": pa.date32(),
        **dict.fromkeys(["close", "high", "low", "open"], pa.float64()),
        "volume": pa.int64(),
        "received_at": TIMESTAMP,
    },
    "model_scores": {
        "score_id": pa.int64(),
        "model_name": pa.string(),
        "ticker": pa.string(),
        "trade_date": pa.date32(),
        "probability": pa.float64(),
        "scored_at": TIMESTAMP,
    },
    "selections": {
        "selection_id": pa.int64(),
        "tickers": pa.list_(pa.string()),
        "chart_ticker": pa.string(),
    },
    "listings": {"ticker": pa.string(), "company": pa.string()},
    "price_files": {
        "path": pa.string(),
        "modified_at": TIMESTAMP,
        "content": pa.string(),
    },
    "statement_files": {
        "path": pa.string(),
        "modified_at": TIMESTAMP,
        "content": pa.string(),
    },
    "workbooks": {
        "path": pa.string(),
        "modified_at": TIMESTAMP,
        "content": pa.binary(),
    },
}


class Delivery(NamedTuple):
    row_id: int
    ticker: str | None
    trade_date: date | None
    close: float | None = 11.0
    high: float | None = 12.0
    low: float | None = 9.0
    open: float | None = 10.0
    volume: int | None = 100
    received_at: datetime = datetime(2024, 6, 1)


def day(day_no: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=day_no - 1)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_rows(file_path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named market table's schema."""
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, pa.schema(ARROW_SCHEMAS[table_name])), file_path
    )


def write_market(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all market tables, leaving unspecified tables empty."""
    for name in ARROW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_file_rows(files: Mapping[str, str | bytes]) -> list[tuple]:
    """Build file table rows, with each file modified one minute after the previous one."""
    return [
        (path, datetime(2025, 1, 1) + timedelta(minutes=index), content)
        for index, (path, content) in enumerate(files.items())
    ]


def write_folder(folder: Path, files: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        file_path = folder / path
        file_path.parent.mkdir(exist_ok=True)
        file_path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def generate_random_feed(
    tickers: Sequence[str],
    trade_dates: Sequence[date],
    seed: int = 1,
    signal: float = 0.0,
) -> list[Delivery]:
    """Generate a random walk per ticker. ``signal`` makes a rise more likely after a wide bar."""
    rng = random.Random(seed)
    closes = dict.fromkeys(tickers, 500.0)
    rows = []
    for trade_date in trade_dates:
        for ticker in tickers:
            close = closes[ticker]
            is_wide = rng.random() < 0.5
            half_range = close * rng.uniform(
                *((0.03, 0.05) if is_wide else (0.005, 0.02))
            )
            prices = (
                close,
                close + half_range,
                close - half_range,
                close + rng.uniform(-1, 1),
            )
            received_at = datetime.combine(trade_date, time(18))
            volume = rng.randrange(1, 10_000)
            rows.append(
                Delivery(
                    len(rows) + 1, ticker, trade_date, *prices, volume, received_at
                )
            )
            is_up = rng.random() < 0.5 + (signal if is_wide else -signal)
            closes[ticker] += rng.randint(1, 8) / (4 if is_up else -4)
    return rows


def make_price_file(closes: Sequence[float], first_day: int = 1) -> str:
    """Build a price CSV with three header lines and no moving averages."""
    header = "Price,Close,High,Low,Open,Volume\nTicker,X,X,X,X,X\nDate,,,,,\n"
    daily_closes = enumerate(closes, first_day)
    return header + "".join(
        f"{day(n)},{c},{c + 1},{c - 1},{c},{n}\n" for n, c in daily_closes
    )


def make_statement_rows(
    base_amount: float,
    last_year: int = 2024,
    cells: Mapping[tuple[int, int], object] | None = None,
) -> list[list]:
    """Build a statement's 47 rows. ``cells`` overrides values by (line number, period index)."""
    rows = [
        [
            "Report Date",
            *[date(year, 3, 31) for year in range(last_year - 9, last_year + 1)],
        ]
    ]
    for line in LINES:
        rows.append(
            [
                line.item,
                *[base_amount + 10 * line.number + index / 4 for index in range(1, 11)],
            ]
        )
    for (line_no, index), value in (cells or {}).items():
        rows[line_no - 1][index] = value
    return rows


def make_statement_file(rows: Sequence[Sequence], padded: bool = False) -> str:
    """Build a statement CSV. The padded dialect uses month-year dates and thousands separators."""

    def format_plain(value: object) -> str:
        return f"{value} 00:00:00" if isinstance(value, date) else str(value)

    def format_padded(value: object) -> str:
        if isinstance(value, date):
            return value.strftime("%b-%y")
        return f'" {value:,.2f} "' if isinstance(value, float) else f" {value} "

    lines = [
        ",".join(map(format_padded if padded else format_plain, row)) for row in rows
    ]
    return (
        "\ufeff" + "\r\n".join([*lines, "," * 10])
        if padded
        else "\n".join(lines) + "\n"
    )


class RawCell(NamedTuple):
    """A workbook cell specified as raw XML."""

    attributes: str
    body: str = ""


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def workbook(
    rows: Sequence[Sequence], sheet: str = "All Data", properties: str = ""
) -> bytes:
    """Build an .xlsx file with ``rows`` in its second sheet, omitting None cells and empty rows."""
    shared_strings: list[str] = []

    def to_raw_cell(value: object) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return RawCell('s="1"', f"<v>{(value - date(1899, 12, 30)).days}</v>")
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        return RawCell("", f"<v>{value}</v>")

    def build_row_xml(row_no: int, row: Sequence) -> str:
        cells = [
            (chr(ord("A") + i), to_raw_cell(v))
            for i, v in enumerate(row)
            if v is not None
        ]
        body = "".join(
            f'<c r="{col}{row_no}" {c.attributes}>{c.body}</c>' for col, c in cells
        )
        return f'<row r="{row_no}">{body}</row>' if row else ""

    rows_xml = "".join(build_row_xml(row_no, row) for row_no, row in enumerate(rows, 1))
    targets = [
        ("worksheet", "worksheets/notes.xml"),
        ("worksheet", "/xl/worksheets/data.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    sheets_xml = (
        f'<sheet name="Notes" r:id="r0"/><sheet name={quoteattr(sheet)} r:id="r1"/>'
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "worksheets/notes.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row><c><v>7</v></c></row>'
        "</sheetData></worksheet>",
        "worksheets/data.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData>'
        "</worksheet>",
        "styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_price_workbook(closes: Sequence[float], first_day: int = 1) -> bytes:
    """Build a workbook with the same bars as ``make_price_file``."""
    header = [
        ["Price", "Close", "High", "Low", "Open", "Volume"],
        ["Ticker", "X"],
        ["Date"],
    ]
    daily_closes = enumerate(closes, first_day)
    return workbook(header + [[day(n), c, c + 1, c - 1, c, n] for n, c in daily_closes])
