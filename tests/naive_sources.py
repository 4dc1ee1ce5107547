"""Regex-based reference reader for the sample workbooks, independent of the library's reader."""

import csv
import html
import io
import re
import zipfile
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from candlewick.plans import inputs
from candlewick.plans.sql import duckdb_sql
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from tests.builders import make_file_rows, write_market
from tests.comparison import as_tuples, run_sql


def _cells(parts: dict[str, str]) -> dict[tuple[int, int], str]:
    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<f>.*</f>|<[^>]*>", "", xml))

    sheet_match = re.search(
        r'name="All Data"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return {}
    sheet_path = re.search(
        f'Id="{sheet_match[1]}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].split("<cellXfs")[1]
    )
    date_styles = [
        f's="{style}"'
        for style, format_id in enumerate(format_ids)
        if format_id in ("14", "164")
    ]
    sheet, cells = parts[f"xl/{sheet_path}"], {}
    for letter, row, attrs, body in re.findall(
        r'<c r="(\w)(\d+)" ?([^>/]*)>(.*?)</c>', sheet
    ):
        value = extract_text(
            shared_strings[int(extract_text(body))] if attrs == 't="s"' else body
        )
        if attrs in date_styles:
            value = str(date(1899, 12, 30) + timedelta(int(value))) + " 00:00:00" * (
                row == "1"
            )
        if value and attrs != 't="e"':
            cells[int(row) - 1, ord(letter) - ord("A")] = value
    return cells


def naive_conversions(data_dir: str) -> dict[str, str]:
    """Convert each non-empty workbook to CSV text, keyed by CSV file name."""
    files = {}
    for path, _, content in as_tuples(
        pq.read_table(inputs.get_table_path(data_dir, "workbooks"))
    ):
        if not re.fullmatch(r"[^/]*\.xlsx", path) or not zipfile.is_zipfile(
            io.BytesIO(content)
        ):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        if cells := _cells(
            {name: archive.read(name).decode() for name in archive.namelist()}
        ):
            rows, columns = (range(max(indices) + 1) for indices in zip(*cells))
            buffer = io.StringIO()
            grid = [
                [cells.get((row, column), "") for column in columns] for row in rows
            ]
            csv.writer(buffer, lineterminator="\n").writerows(grid)
            files[path.removesuffix("xlsx") + "csv"] = buffer.getvalue()
    return files


def naive_bars(data_dir: str, tmp_dir: Path) -> dict[str, dict[tuple, tuple]]:
    """Return each source's bar values keyed by ticker and date, lowest-priority source first."""
    converted_dir = write_market(
        tmp_dir, price_files=make_file_rows(naive_conversions(data_dir))
    )
    tables = {
        "workbook": run_sql(duckdb_sql("default_columns"), converted_dir),
        "file": run_sql(duckdb_sql("default_columns"), data_dir),
        "feed": run_sql(duckdb_sql("feed_bars"), data_dir),
    }
    return {
        source: {
            row[:2]: row[2:]
            for row in as_tuples(table.select([*BAR_KEY, *BAR_VALUE_COLUMNS]))
        }
        for source, table in tables.items()
    }
