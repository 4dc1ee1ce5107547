"""Test report queries on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from candlewick.plans.catalog import all_queries
from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    make_statement_file,
    make_statement_rows,
    write_market,
)
from tests.comparison import assert_same_rows

EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 7, 1)
_id_counter = count(1)


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query_name: str, **tables):
        return all_queries()[query_name](spark, write_market(tmp_path, **tables))

    return run_query


def bars(ticker: str, closes: list, days=None, **values) -> list[Delivery]:
    dates = days or [day(n) for n in range(1, len(closes) + 1)]
    return [
        Delivery(next(_id_counter), ticker, d, c, **values)
        for d, c in zip(dates, closes)
    ]


def scores(
    model_name: str, ticker: str, probabilities: list, days=None, at=EARLY
) -> list[tuple]:
    dates = days or [day(n) for n in range(1, len(probabilities) + 1)]
    return [
        (next(_id_counter), model_name, ticker, d, p, at)
        for d, p in zip(dates, probabilities)
    ]


def cents(amount) -> Decimal | None:
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def make_sparse_statement(cells: dict) -> str:
    """Build a 2015-2024 statement populated only with ``cells``, keyed by (line, period index)."""
    blank_cells = {(line, index): "" for line in range(2, 48) for index in range(1, 11)}
    return make_statement_file(make_statement_rows(0.0, cells=blank_cells | cells))


def test_totals_check_tolerates_differences_up_to_five_cents(report):
    cells = {
        (26, 1): 1,
        (29, 1): 2,
        (30, 1): 3.05,
        (26, 2): 1,
        (29, 2): 2,
        (30, 2): 3.06,
    }
    cells |= {
        (31, 3): 7,
        (35, 3): 7,
        (30, 3): 8,
        (42, 4): 5,
        (44, 4): -6,
        (45, 4): -1.06,
    }
    cells |= {(31, 5): 9, (1, 4): "no period"}
    files = make_file_rows({"A.csv": make_sparse_statement(cells)})
    result_df = report("statement_totals_check", statement_files=files)
    expected = [
        (2, "liabilities", "3.06", "3", "0.06"),
        (3, "balance", "7", "8", "-1"),
        (4, "cash_flow", "-1.06", "-1", "-0.06"),
    ]
    assert_same_rows(
        result_df,
        [("A.csv", n, rule, *map(cents, amounts)) for n, rule, *amounts in expected],
    )


def test_quarter_dates_are_inferred_from_last_four_quarters_matching_annual_sales(
    report,
):
    quarterly_cells = {(17, index): 10 for index in range(1, 9)} | {
        (17, 9): 11,
        (24, 9): 3,
    }
    annual_sales = {"A.csv": 40.05, "B.csv": 40.06}
    files = {
        path: make_sparse_statement(quarterly_cells | {(2, 10): annual_sales[path]})
        for path in annual_sales
    }
    result_df = report("date_quarterly_columns", statement_files=make_file_rows(files))
    assert_same_rows(
        result_df.filter("period_index IN (1, 8, 9, 10)").drop("path"),
        [
            (
                index,
                company,
                period_end if company == "A" else None,
                cents(sales),
                cents(profit),
            )
            for company in "AB"
            for index, period_end, sales, profit in [
                (1, date(2022, 6, 30), 10, None),
                (8, date(2024, 3, 31), 10, None),
                (9, date(2024, 6, 30), 11, 3),
                (10, date(2024, 9, 30), None, None),
            ]
        ],
    )


@pytest.fixture
def accounts() -> list[tuple]:
    """Return two versions of a company's financial statement.

    The newer version has zero sales in 2021 and two 2024 columns; the last takes precedence.
    """
    cells = {(1, index): "" for index in range(1, 7)} | {(1, 9): date(2024, 3, 31)}
    cells |= {(2, 7): 0, (15, 7): 5, (2, 8): 200, (15, 8): -50, (2, 9): 1, (2, 10): 250}
    cells |= {(28, 10): 7, (35, 10): 8, (42, 10): 9}
    older_statement = make_statement_file(make_statement_rows(1.0))
    return make_file_rows(
        {"Acme.csv": older_statement, "Acme (1).csv": make_sparse_statement(cells)}
    )


def test_annual_fundamentals_returns_figures_and_ratios(report, accounts):
    assert_same_rows(
        report("annual_fundamentals", statement_files=accounts),
        [
            (
                "Acme",
                date(2021, 3, 31),
                cents(0),
                cents(5),
                None,
                None,
                None,
                None,
                None,
            ),
            (
                "Acme",
                date(2022, 3, 31),
                cents(200),
                cents(-50),
                None,
                None,
                None,
                -0.25,
                None,
            ),
            (
                "Acme",
                date(2024, 3, 31),
                cents(250),
                None,
                *map(cents, (7, 8, 9)),
                None,
                0.25,
            ),
        ],
    )


def test_as_of_join_excludes_period_ending_on_trade_date(report, accounts):
    days = [date(2021, 3, 31), date(2024, 3, 31), date(2024, 4, 1)]
    feed = (
        bars("A", [1, 2, 3], days)
        + bars("UPPER", [4], days[2:])
        + bars("FREE", [5], days[2:])
    )
    tables = {
        "listings": [("A", "Acme"), ("UPPER", "ACME")],
        "statement_files": accounts,
    }
    assert_same_rows(
        report("bars_with_fundamentals", daily_bars=feed, **tables),
        [
            ("A", days[0], 1.0, "Acme", None, None, None),
            ("A", days[1], 2.0, "Acme", date(2022, 3, 31), cents(200), cents(-50)),
            ("A", days[2], 3.0, "Acme", date(2024, 3, 31), cents(250), None),
            ("UPPER", days[2], 4.0, "ACME", None, None, None),
            ("FREE", days[2], 5.0, None, None, None, None),
        ],
    )


def test_detects_duplicate_statements_across_csv_dialects(report):
    rows = make_statement_rows(1000.0)
    files = {
        "b.csv": make_statement_file(rows),
        "Z.csv": make_statement_file(rows),
        "Z (1).csv": make_statement_file(rows, padded=True),
        "one cent more.csv": make_statement_file(
            make_statement_rows(1000.0, cells={(47, 10): 1472.51})
        ),
    }
    assert_same_rows(
        report("duplicate_statements", statement_files=make_file_rows(files)),
        [
            ("Z (1).csv", "Z", "Z (1).csv", 3, 2, True),
            ("Z.csv", "Z", "Z (1).csv", 3, 2, False),
            ("b.csv", "b", "Z (1).csv", 3, 2, False),
        ],
    )


def test_listing_coverage_reports_join_status_per_ticker(report, accounts):
    feed = [bar for ticker in "ABCD" for bar in bars(ticker, [1])]
    listings = [("A", "Acme"), ("B", None), ("C", "Other"), ("E", "Acme")]
    result_df = report(
        "listing_coverage", daily_bars=feed, listings=listings, statement_files=accounts
    )
    statuses = ["linked", "no_company", "no_statement", "unlisted", "no_bars"]
    assert_same_rows(result_df.drop("company"), zip("ABCDE", statuses))


# The labels are up, down, up, down and unknown.
ZIGZAG_BARS = bars("A", [10, 20, 10, 15, 12])


def test_roc_curve_groups_tied_scores_into_one_point(report):
    score_rows = scores("m", "A", [0.9, 0.6, 0.6, 0.2, 0.7]) + scores("ups", "A", [0.3])
    assert_same_rows(
        report("roc_curve", daily_bars=ZIGZAG_BARS, model_scores=score_rows),
        [
            ("m", 0.9, 1, 0, 0.5, 0.0, 1.0),
            ("m", 0.6, 2, 1, 1.0, 0.5, 2 / 3),
            ("m", 0.2, 2, 2, 1.0, 1.0, 0.5),
            ("ups", 0.3, 1, 0, 1.0, None, 1.0),
        ],
    )


def test_models_are_compared_on_common_bars(report):
    score_rows = scores("a", "A", [0.9, 0.6, 0.6, 0.2, 0.7]) + scores(
        "B", "A", [0.8, 0.5, 0.2]
    )
    score_rows += scores("apart", "A", [0.5], [day(5)])
    result_df = report(
        "compare_models", daily_bars=ZIGZAG_BARS, model_scores=score_rows
    )
    assert_same_rows(result_df, [("B", "a", 3, 1, 1, 1, 0, 0.2)])


def test_rolling_accuracy_window_spans_thirty_calendar_days(report):
    days = [day(n) for n in (1, 30, 31, 32)]
    feed = bars("A", [1, 2, 3, 4], days) + bars("B", [1, 2], days)
    score_rows = scores("m", "A", [0.9, 0.1, 0.1], days) + scores("m", "B", [0.9])
    assert_same_rows(
        report("rolling_accuracy", daily_bars=feed, model_scores=score_rows).drop(
            "model_name"
        ),
        [
            (day(1), 2, 1.0, 2, 1.0),
            (day(30), 1, 0.0, 3, 2 / 3),
            (day(31), 1, 0.0, 2, 0.0),
        ],
    )


def test_returns_are_aggregated_by_signal(report):
    feed = ZIGZAG_BARS + bars("ZERO", [5, 0, 5])
    score_rows = scores("m", "A", [0.9, 0.6, 0.5, 0.2, 0.7]) + scores(
        "m", "ZERO", [0.9, 0.9]
    )
    assert_same_rows(
        report("signal_returns", daily_bars=feed, model_scores=score_rows),
        [("m", day(1), 1, 2, 0.25, -0.5, 1.0), ("m", day(1), 0, 2, 0.15, -0.2, 0.5)],
    )


def test_backtest_compounds_returns_and_counts_new_positions(report):
    feed = ZIGZAG_BARS + bars("B", [10, 10, 0, 10])
    score_rows = scores("m", "A", [0.9, 0.9, 0.1, 0.9]) + scores(
        "m", "B", [0.1, 0.9, 0.9, 0.1]
    )
    assert_same_rows(
        report("backtest_portfolio", daily_bars=feed, model_scores=score_rows).drop(
            "model_name"
        ),
        [
            (day(1), 1, 1, 1.0, 2.0, 0.0, 1.5),
            (day(2), 2, 1, -0.25, 1.5, 0.25, 1.125),
            (day(3), 0, 0, 0.0, 1.5, 0.25, 1.6875),
            (day(4), 1, 1, -0.2, 1.2, 0.4, 1.51875),
        ],
    )


def test_score_drop_audit_accounts_for_every_score(report):
    score_rows = scores("m", "A", [0.9, 0.6, 0.6, 0.2, 0.7, 0.7]) + scores(
        "m", None, [0.5]
    )
    score_rows += [score_rows[1], *scores("m", "A", [55.0], at=LATE)]
    (row,) = report(
        "score_drop_audit", daily_bars=ZIGZAG_BARS, model_scores=score_rows
    ).collect()
    expected_counts = {
        "keyless": 1,
        "replaced": 2,
        "invalid": 1,
        "no_bar": 1,
        "unsettled": 1,
        "outcomes": 3,
    }
    assert row.asDict() == {"model_name": "m", "deliveries": 9, **expected_counts}


def test_trend_regimes_start_once_both_moving_averages_exist(report):
    # The moving averages are equal on day 200. The fast average then stays above the slow
    # average for two days, until the price drops.
    assert_same_rows(
        report(
            "trend_regimes",
            daily_bars=bars("A", [100] * 200 + [110, 100, 50, None, 100]),
        ),
        [
            ("A", day(200), day(200), 0, 1, 100.0, 100.0, False),
            ("A", day(201), day(202), 1, 2, 110.0, 100.0, True),
            ("A", day(203), day(203), 0, 1, 50.0, 50.0, True),
        ],
    )


def test_risk_drift_compares_each_month_with_baseline(report):
    # A default bar has a risk score of 30 (last bin); a bar with high == low is in the first bin.
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
    flat_days = [date(2025, 3, 1), date(2025, 3, 2)]
    feed = bars("A", [1, 1, 1], days) + bars("FLAT", [1, 1], flat_days, high=9.0)
    expected = [(date(2025, 1, 1), 1, 0.0), (date(2025, 3, 1), 1, 2 / 11 * math.log(2))]
    assert_same_rows(report("risk_drift", daily_bars=feed), expected)


def test_quality_report_counts_violations_per_rule(report):
    days = [EARLY.date()]
    duplicate_bars = bars("TWICE", [11], days)
    feed = [
        *duplicate_bars * 2,
        *bars("TWICE", [11], days, received_at=LATE),
        *bars(None, [11], days),
        *bars("NAN", [math.nan], days, volume=-1),
        *bars("ZERO", [0], days),
        *bars("UPSIDE DOWN", [11], days, high=8.0, volume=None),
        *bars("FINE", [12], days),
    ]
    counts_by_rule = {
        "missing_key": (1, 0),
        "missing_price": (1, 1),
        "nonpositive_price": (1, 1),
        "high_below_low": (1, 1),
        "outside_range": (1, 1),
        "bad_volume": (2, 2),
        "late": (1, 1),
        "repeated": (1, 1),
        "superseded": (2, 1),
    }
    expected = [
        (rule, num_rows, num_rows / 8, num_tickers)
        for rule, (num_rows, num_tickers) in counts_by_rule.items()
    ]
    assert_same_rows(report("bar_quality_report", daily_bars=feed), expected)


def test_invalid_line_is_quarantined_with_first_matching_reason(report):
    reason_by_line = {
        "Ticker,X,X,X,X,X": None,
        "2024-02-30,1,1,1,1,1": "bad_date",
        "2024-01-01,x,,1,0,1": "superseded",
        ",,,,,": None,
        "2024-01-01,1,,1,0,1.5": "bad_number",
        " 2024-01-02 ,1,,1,0": "missing_price",
        "2024-01-03,1,1,1,0.0,1": "zero_open",
        "2024-01-04,1,1,1,1,": None,
    }
    text = "\r\n".join(["Price,Close,High,Low,Open,Volume", *reason_by_line])
    files = {
        "A_technicals.csv": text,
        "A.csv": "",
        "B_technicals.csv": "",
        "old/C.csv": "",
    }
    lines = [
        ("A_technicals.csv", n, reason, line)
        for n, (line, reason) in enumerate(reason_by_line.items(), 2)
    ]
    rejected_files = [
        ("A.csv", 0, "bad_name", None),
        ("B_technicals.csv", 0, "bad_header", None),
    ]
    result_df = report("price_file_quarantine", price_files=make_file_rows(files))
    assert_same_rows(result_df, [line for line in lines if line[2]] + rejected_files)


def test_dashboard_preview_fills_last_row_from_next_ticker(report):
    feed = bars("A", [1] * 100) + bars("B", [1, 2, 3]) + bars("a", [1, 1])
    selections = [
        (1, ["a", "B", "A", "A", None], None),
        (2, ["a", "B"], None),
        (3, ["NEW"], None),
    ]
    result_df = report("dashboard_preview", daily_bars=feed, selections=selections)
    assert_same_rows(
        result_df.select("selection_id", "row_no", "ticker", "trade_date"),
        [
            *[(1, n, "A", day(n)) for n in range(1, 100)],
            (1, 100, "B", day(1)),
            *[(2, 1, "B", day(1)), (2, 2, "B", day(2)), (2, 3, "a", day(1))],
        ],
    )
    last_row_df = result_df.filter("row_no = 100").drop("selection_id", "row_no")
    assert_same_rows(
        last_row_df, [("B", day(1), 1.0, 10.0, 12.0, 9.0, 100, 30.0, None, 1, 0.3)]
    )


def test_ticker_spelling_with_most_bars_is_canonical(report):
    bar_counts = {"ABC": 1, "abc": 2, " ABC ": 1, "XY": 1, "xy": 1, "ALONE": 3}
    feed = [
        bar
        for ticker, num_bars in bar_counts.items()
        for bar in bars(ticker, [1] * num_bars)
    ]
    result_df = report("ticker_spellings", daily_bars=feed)
    canonical_groups = [("abc", 3)] * 3 + [("XY", 2)] * 2
    assert_same_rows(
        result_df,
        [
            (*variant, *group)
            for variant, group in zip(bar_counts.items(), canonical_groups)
        ],
    )


def test_corrections_flip_add_and_remove_labels(report):
    feed = bars("FLIP", [1, 2]) + bars("GAIN", [None, 2]) + bars("LOSS", [1, 2, 3])
    feed += bars("FLIP", [3], received_at=LATE) + bars("GAIN", [1], received_at=LATE)
    feed += bars("LOSS", [None], [day(2)], received_at=LATE)
    assert_same_rows(report("label_revisions", daily_bars=feed), [(day(1), 7, 1, 1, 2)])
