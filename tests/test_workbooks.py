"""Test XLSX workbook parsing and CSV conversion. The corrupt archives are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from candlewick.jobs import conversion, prices, statements
from candlewick.plans import inputs
from candlewick.plans.prices import queries as price_queries
from candlewick.plans.statements.queries import load_workbook_statements
from candlewick.sources.xlsx import read_sheet
from tests.builders import (
    RawCell,
    day,
    make_file_rows,
    workbook,
    write_folder,
    write_market,
)
from tests.comparison import assert_same_rows
from tests.naive_sources import naive_conversions

ERROR = RawCell('t="e"', "<v>#N/A</v>")
SHEET_ROWS = [
    ["Report Date", date(2024, 3, 31)],
    [],
    [None, " a ", 'say "hi", twice', "two\nlines"],
    [RawCell("", "<v>1.50</v>"), date(2024, 3, 31)],
    [None, None, None, None, None, ERROR],
]
EXPECTED_CSV_LINES = [
    "Report Date,2024-03-31 00:00:00,,",
    ",,,",
    ', a ,"say ""hi"", twice","two\nlines"',
    "1.50,2024-03-31,,",
]
WORKBOOKS = {
    "A & B+.xlsx": workbook(SHEET_ROWS),
    "column.xlsx": workbook([[1], [], [3]]),
    "blank.xlsx": workbook([[RawCell('s="1"'), ""]]),
    "other.xlsx": workbook(SHEET_ROWS, sheet="all data"),
    "cut.xlsx": workbook(SHEET_ROWS)[:-40],
    "garbled.xlsx": workbook(SHEET_ROWS).replace(b"<sheetData>", b"<sheetDat_>"),
    "nothing.xlsx": b"",
    "upper.XLSX": workbook(SHEET_ROWS),
    "old/deep.xlsx": workbook(SHEET_ROWS),
}
EXPECTED_FAILURES = {
    "blank": "empty",
    "other": "no_sheet",
    **dict.fromkeys(["cut", "garbled", "nothing"], "unreadable"),
}
EXPECTED_CONVERSIONS = {"A & B+": EXPECTED_CSV_LINES, "column": ["1", "", "3"]}
EXPECTED_ROWS = [
    (f"{name}.xlsx", 0, f"{name}.csv", reason, None)
    for name, reason in EXPECTED_FAILURES.items()
]
EXPECTED_ROWS += [
    (f"{name}.xlsx", line_no, f"{name}.csv", "converted", line)
    for name, lines in EXPECTED_CONVERSIONS.items()
    for line_no, line in enumerate(lines, 1)
]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (RawCell('t="inlineStr"', "<is><t>plain</t></is>"), "plain"),
        (RawCell('t="inlineStr"', "<is><r><t>ri</t></r><r><t>ch</t></r></is>"), "rich"),
        (
            RawCell('t="inlineStr"', "<is><t>word</t><rPh><t>its sound</t></rPh></is>"),
            "word",
        ),
        (RawCell("", "<f>1+1</f><v>2</v>"), "2"),
        (RawCell('t="str" s="1"', '<f>"4"</f><v>4</v>'), "4"),
        (RawCell("", "<f>1+1</f>"), ""),
        (RawCell('t="b"', "<v>1</v>"), "TRUE"),
        (RawCell('t="d"', "<v>2024-05-06T07:08:09</v>"), "2024-05-06"),
        (RawCell('s="2"', "<v>45292.75</v>"), "2024-01-01"),
        (RawCell('s="3"', "<v>45292</v>"), "45292"),
        (RawCell('s="1"', "<v>1e12</v>"), "1e12"),
    ],
)
def test_read_sheet_parses_cell_types(cell, text):
    assert read_sheet(workbook([[], [cell, 0]]), "All Data") == (
        "read",
        [[], [text, "0"]],
    )


def test_read_sheet_supports_other_sheets_and_1904_date_system():
    date_cell = RawCell('s="1"', "<v>1</v>")
    content = workbook([[], [date_cell]], properties='<workbookPr date1904="1"/>')
    assert read_sheet(content, "All Data") == ("read", [[], ["1904-01-02"]])
    assert read_sheet(content, "Notes") == ("read", [["7"]])


def test_conversion_writes_one_csv_per_valid_workbook_and_is_idempotent(
    spark, tmp_path, caplog
):
    source_dir = write_folder(tmp_path / "in", WORKBOOKS)
    output_dir = tmp_path / "out"
    expected = {
        f"{name}.csv": "\n".join(lines) + "\n"
        for name, lines in EXPECTED_CONVERSIONS.items()
    }
    for _ in range(2):
        conversion.convert_workbooks(spark, source_dir, str(output_dir))
        assert {
            name: (output_dir / name).read_text() for name in os.listdir(output_dir)
        } == expected
    assert_same_rows(
        conversion.read_converted_lines(spark, str(output_dir)), EXPECTED_ROWS
    )
    assert {
        path: Path(source_dir, path).read_bytes() for path in WORKBOOKS
    } == WORKBOOKS
    assert "5 workbooks not converted" in caplog.text


def test_queries_read_workbooks_from_table(spark, tmp_path):
    data_dir = write_market(tmp_path, workbooks=make_file_rows(WORKBOOKS))
    assert_same_rows(price_queries.convert_workbooks(spark, data_dir), EXPECTED_ROWS)
    expected_statuses = {
        (path, name, status) for path, _, name, status, _ in EXPECTED_ROWS
    }
    assert_same_rows(price_queries.csv_export(spark, data_dir), expected_statuses)
    cells_df = price_queries.workbook_scan(spark, data_dir).filter(
        "path = 'column.xlsx' or row_no = 4"
    )
    expected_cells = [(1, 1, "1"), (3, 1, "3"), (4, 1, "1.50"), (4, 2, "2024-03-31")]
    assert_same_rows(cells_df.drop("path"), expected_cells)


def test_workbook_bars_preserve_row_numbers_and_column_alignment(spark, tmp_path):
    rows = [
        ["Open", " Date ", "High", "Low", "Close", "50_SMA"],
        [],
        [" 1.5 ", day(1), None, ERROR, 4, RawCell("", "<f>E3</f><v>4</v>")],
        [1, "2024-01-01", 2, 3, "x"],
        [1, 45292, 2, 3, 4],
    ]
    files = {"A_technicals.xlsx": workbook(rows), "A.xlsx": workbook(rows)}
    data_dir = write_market(tmp_path, workbooks=make_file_rows(files))
    assert_same_rows(
        price_queries.load_workbook_bars(spark, data_dir),
        [
            ("A", 3, day(1), 4.0, None, None, 1.5, None, None, 4.0),
            ("A", 4, day(1), None, 2.0, 3.0, 1.0, None, None, None),
        ],
    )


def test_sample_workbook_conversion_matches_reference_implementation(spark, market):
    expected = [
        (name, line_no, line)
        for name, text in naive_conversions(market).items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    lines_df = price_queries.convert_workbooks(spark, market).filter(
        "status = 'converted'"
    )
    assert_same_rows(lines_df.select("csv_name", "line_no", "line"), expected)


def test_loading_workbooks_matches_loading_converted_csvs(spark, market, tmp_path):
    csv_dir = str(tmp_path / "csv")
    conversion.convert_workbooks(
        spark, inputs.get_table_path(market, "workbooks"), csv_dir
    )

    csv_bars_df = prices.load_price_files(spark, csv_dir, str(tmp_path / "bars"))
    xlsx_bars_df = price_queries.load_workbook_bars(spark, market)
    assert xlsx_bars_df.count() > 1000
    assert_same_rows(
        xlsx_bars_df, csv_bars_df.select("ticker", "line_no", *xlsx_bars_df.columns[2:])
    )

    figures_df = statements.load_statements(
        spark, csv_dir, str(tmp_path / "statements")
    )
    assert figures_df.count() > 1000
    assert_same_rows(
        load_workbook_statements(spark, market).drop("path"), figures_df.drop("path")
    )
