"""Extract one sheet's cell values from .xlsx archives inside Spark tasks.

Only stored values are read. Further parsing and interpretation happen in Spark.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# IDs of the built-in date number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{0,3})[0-9]*")


def read_sheets(
    sheet: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each workbook's ``content`` into a ``status`` and the sheet's ``rows`` of cells."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            status, rows = read_sheet(content.as_py(), sheet)
            rows = pa.array([rows], pa.list_(pa.list_(pa.string())))
            yield pa.record_batch({"path": [path], "status": [status], "rows": rows})


def read_sheet(content: bytes, sheet: str) -> tuple[str, list[list[str]]]:
    """Return a status ('read', 'empty', 'no_sheet' or 'unreadable') and the cells as strings.

    Row and cell positions are preserved; trailing empty rows and cells are dropped.
    """
    try:
        workbook = _Workbook(content)
        if sheet not in workbook.sheets:
            return "no_sheet", []
        rows = workbook.rows(sheet)
    except MemoryError:
        raise
    except (
        Exception
    ):  # A corrupt archive can fail in zipfile, zlib, the parser or any lookup.
        return "unreadable", []
    return ("read" if rows else "empty"), rows


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._parse("workbook.xml")
        rels = self._parse("_rels/workbook.xml.rels")
        self._by_id = {rel.get("Id"): rel.get("Target") for rel in rels}
        targets_by_type = {
            posixpath.basename(rel.get("Type")): rel.get("Target") for rel in rels
        }
        self.sheets = {
            sheet.get("name"): sheet for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        shared_strings = self._parse(targets_by_type.get("sharedStrings"))
        self._strings = [_text(item) for item in shared_strings.iterfind("{*}si")]
        self._date_styles = _date_styles(self._parse(targets_by_type.get("styles")))
        uses_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)

    def _open(self, target: str) -> io.BufferedIOBase:
        return self._archive.open(posixpath.normpath(posixpath.join("/xl", target))[1:])

    def _parse(self, target: str | None) -> Element:
        return (
            ElementTree.parse(self._open(target)).getroot()
            if target
            else Element("absent")
        )

    def rows(self, sheet: str) -> list[list[str]]:
        rel_id = next(
            v for name, v in self.sheets[sheet].items() if name.endswith("}id")
        )
        row_cells, row_no = {}, 0
        for _, element in ElementTree.iterparse(self._open(self._by_id[rel_id])):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                if cells := self._cells(element, is_header=row_no == 1):
                    row_cells[row_no] = cells
                element.clear()
        return [
            row_cells.get(number, [])
            for number in range(1, max(row_cells, default=0) + 1)
        ]

    def _cells(self, row: Element, is_header: bool) -> list[str]:
        namespace = row.tag.removesuffix("row")
        cell_values, column_no = {}, 0
        for cell in row.findall(f"{namespace}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if value := self._value(cell, namespace):
                # Statement files format their header dates as midnight timestamps.
                as_timestamp = is_header and isinstance(value, date)
                cell_values[column_no] = (
                    f"{value} 00:00:00" if as_timestamp else str(value)
                )
        return [
            cell_values.get(number, "")
            for number in range(1, max(cell_values, default=0) + 1)
        ]

    def _value(self, cell: Element, namespace: str) -> str | date:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(_text(item) for item in cell.findall(f"{namespace}is"))
        if cell_type == "e" or not raw_value:
            return ""
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        with suppress(OverflowError, ValueError):
            if cell_type == "d":
                return date.fromisoformat(raw_value[:10])
            if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
                return self._day_zero + timedelta(days=math.floor(float(raw_value)))
        return raw_value


def _text(item: Element) -> str:
    """Return an item's plain text or its concatenated rich text runs."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number (28 for ``AB7``), or 0 if the address is empty."""
    number = 0
    for letter in _CELL_ADDRESS_PATTERN.fullmatch(address)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _date_styles(styles: Element) -> set[int]:
    """Return the indices of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            _FORMAT_LITERAL_PATTERN.sub("", num_fmt.get("formatCode", "")).lower()
        )
        has_month = "m" in letters and not letters & {"h", "s"}
        is_date_format[int(num_fmt.get("numFmtId"))] = has_month or bool(
            letters & {"y", "d"}
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
