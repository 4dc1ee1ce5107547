from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions import csv_text, file_names, values
from tests.builders import create_df

CASES = {
    values.number: {
        "12.5": 12.5,
        "-.5": -0.5,
        "+7.": 7.0,
        "1E-3": 0.001,
        **dict.fromkeys(["", ".", "NaN", "inf", "Infinity", "1e999"]),
        **dict.fromkeys(["12.3.4", "1d", "0x1p2", "1\n"]),
    },
    values.whole_number: {
        "0": 0,
        "12.0": 12,
        "-1.2e1": -12,
        "0.000": 0,
        "1200e-2": 12,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        **dict.fromkeys(
            ["", "12.5", "0.9", "9223372036854775808", "1e-999999999", "1e999999999"]
        ),
        "1." + "0" * 40 + "1": None,
    },
    values.amount: {
        "1,23,456.5": Decimal("123456.50"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "2.675": Decimal("2.68"),
        "5e-3": Decimal("0.01"),
        "1e-999999999": Decimal(0),
        "999999999999999999.99": Decimal("999999999999999999.99"),
        **dict.fromkeys(
            ["", "-", ",", "NaN", "#DIV/0!", "999999999999999999.995", "1e999999999"]
        ),
    },
    values.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-01-01 00:00:00"]
        ),
    },
    values.period_end: {
        "2016-03-15": date(2016, 3, 15),
        "2016-03-31 00:00:00": date(2016, 3, 31),
        "Feb-16": date(2016, 2, 29),
        **dict.fromkeys(["", "TTM", "feb-16", "Feb-2016", "2016-03-31 12:00:00"]),
    },
    csv_text.cells: {
        "": [""],
        "a, b,": ["a", " b", ""],
        ' "a,b" ,"say ""hi""",""': ["a,b", 'say "hi"', ""],
        'six" nail,"open,end': ['six" nail', '"open', "end"],
    },
    csv_text.lines: {"\ufeffa\r\n\nb\rc\n": ["a", "", "b\rc", ""]},
    csv_text.first_line: {"\ufeffa,b\r\nc": "a,b", "": "", "only": "only"},
    file_names.ticker_from_path: {
        "M&M +_technicals.csv": "M&M +",
        "old/A_technicals.csv": "A",
        **dict.fromkeys(
            ["_technicals.csv", "A_technicals.CSV", "A_technicals.csv\n", "A.csv"], ""
        ),
    },
    file_names.company_from_path: {
        "A (1).csv": "A",
        "A (1) (20).csv": "A (1)",
        "A(1).csv": "A(1)",
        "A (Intl)..csv": "A (Intl).",
    },
    file_names.csv_name: {"a.xlsx.xlsx": "a.xlsx.csv"},
    file_names.fits_file_name: {
        **dict.fromkeys(["A B", "..", "ö" * 100], True),
        **dict.fromkeys(["", "A/B", "A\tB", "A\x7f", "ö" * 101], False),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_text(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    text_df = create_df(
        spark, [[text] for text in CASES[function]], "text string"
    ).repartition(1)
    assert (
        dict(text_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_numbers_are_cleaned_binned_and_formatted(spark):
    numbers_df = create_df(
        spark, [[2.349], [-0.5], [1e300], [inf], [nan], [None]], "raw double"
    )
    value = values.finite_or_null(F.col("raw"))
    result_df = numbers_df.select(
        value, values.bin_index(value, 9), values.format_decimal(value, 2)
    )
    actual = [tuple(row) for row in result_df.collect()]
    assert actual[:2] == [(2.349, 2, "2.35"), (-0.5, 0, "-0.50")]
    assert actual[2][:2] == (1e300, 9)
    assert actual[3:] == [(None, None, None)] * 3


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n', max_size=5), min_size=3, max_size=3), min_size=1
    )
)
def test_csv_cells_round_trip(spark, rows):
    lines = F.transform("rows", lambda row: csv_text.join_cells(row, F.lit(3)))
    parsed_rows = F.transform(
        csv_text.records(csv_text.join_lines(lines)), csv_text.cells
    )
    assert (
        create_df(spark, [[rows]], "rows array<array<string>>")
        .select(parsed_rows)
        .first()[0]
        == rows
    )


def test_long_quoted_cells_are_parsed_in_full(spark):
    text = 'a,"" ' * 100_000
    line_df = create_df(spark, [[f'"{text}",end']], "line string")
    assert line_df.select(csv_text.cells(F.col("line"))).first()[0] == [
        text.replace('""', '"'),
        "end",
    ]
