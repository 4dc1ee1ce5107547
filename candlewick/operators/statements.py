"""Transformations for company financial statements.

Input has one row per statement: ``path``, ``company``, the header's ten ``periods`` and the body
``lines`` as arrays of cells, with the label first. Downloads also have a ``modified_at`` column.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import csv_text, values
from candlewick.operators.bars import has_key
from candlewick.operators.joins import salted_join
from candlewick.operators.ordering import get_latest_per_key
from candlewick.schemas import BAR_KEY
from candlewick.statement_layout import (
    FIRST_LINE,
    LINES,
    PERIOD_COUNT,
    QUARTERLY_SECTION,
    Line,
    get_section_lines,
)

KEY_FIGURES = {
    "sales": Line("annual_income", "Sales"),
    "net_profit": Line("annual_income", "Net profit"),
    "borrowings": Line("liabilities", "Borrowings"),
    "total_assets": Line("assets", "Total"),
    "operating_cash": Line("cash_flow", "Cash from Operating Activity"),
}
# Maximum difference between a total and the sum of its individually rounded components.
ROUNDING_TOLERANCE = Decimal("0.05")


def _parse_period_amount(row: Column, period_index: Column | int) -> Column:
    return values.amount(csv_text.cell(row, period_index + 1))


def _get_line_cells(line: Line) -> Column:
    return F.get("lines", line.number - FIRST_LINE)


def amounts_in(row: Column) -> Column:
    """Parse a line's cells into an array of ten amounts, with null for empty or invalid cells."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(PERIOD_COUNT)),
        lambda index: _parse_period_amount(row, index),
    )


def _explode_periods(statements: DataFrame) -> DataFrame:
    """Explode to one row per period, adding a 1-based ``period_index`` and its ``period_end``."""
    periods = statements.select(
        "*", F.posexplode("periods").alias("period_index", "period_end")
    )
    return periods.withColumn("period_index", F.col("period_index") + 1)


def _with_figures(periods: DataFrame, figures: Mapping[str, Line]) -> DataFrame:
    index = F.col("period_index")
    return periods.withColumns(
        {
            name: _parse_period_amount(_get_line_cells(line), index)
            for name, line in figures.items()
        }
    )


def _with_line_names(df: DataFrame) -> DataFrame:
    index = F.col("line_no") - FIRST_LINE
    return df.withColumns(
        {
            "section": F.get(F.lit([line.section for line in LINES]), index),
            "item": F.get(F.lit([line.item for line in LINES]), index),
        }
    )


def explode_statement_lines(statements: DataFrame) -> DataFrame:
    """Return one row per statement line, with ``line_no``, ``section``, ``item`` and ``cells``."""
    lines = statements.select("*", F.posexplode("lines").alias("line_no", "cells"))
    numbered_lines = lines.withColumn("line_no", F.col("line_no") + FIRST_LINE)
    return _with_line_names(numbered_lines).drop("lines")


def _explode_statement_cells(statements: DataFrame) -> DataFrame:
    # The header holds annual period end dates, which don't apply to quarterly lines.
    period_end = F.when(F.col("section") != QUARTERLY_SECTION, F.col("period_end"))
    amount = _parse_period_amount(F.col("cells"), F.col("period_index"))
    cells = _explode_periods(explode_statement_lines(statements))
    return cells.withColumns({"period_end": period_end, "amount": amount})


def unpivot_statements(statements: DataFrame) -> DataFrame:
    """Unpivot to one row per statement, line and period (460 per file), without a shuffle."""
    return _explode_statement_cells(statements).select(
        "path",
        "line_no",
        "period_index",
        "company",
        "section",
        "item",
        "period_end",
        "amount",
    )


def build_restated_history(downloads: DataFrame) -> DataFrame:
    """Return one amount per company, line and year, from the latest download covering that year.

    ``versions`` counts the source cells for the amount; ``restated`` is true if they differ.
    """
    latest = F.max(F.struct("modified_at", "path", "period_index", "amount"))
    return _with_line_names(
        _explode_statement_cells(downloads)
        .filter(F.col("period_end").isNotNull())
        .groupBy("company", "line_no", "period_end")
        .agg(
            latest["amount"].alias("amount"),
            latest["path"].alias("path"),
            F.count("*").cast("int").alias("versions"),
            (~F.min("amount").eqNullSafe(F.max("amount"))).alias("restated"),
        )
    )


def find_total_mismatches(statements: DataFrame) -> DataFrame:
    """Find periods where a stated total differs from the sum of its components.

    Returns one row per rule violation. Null components count as 0. A rule is skipped if its total
    or all of its components are null.
    """
    rules = {
        section: (get_section_lines(section)[-1], get_section_lines(section)[:-1])
        for section in ("liabilities", "assets", "cash_flow")
    }
    rules["balance"] = (Line("assets", "Total"), [Line("liabilities", "Total")])
    required_lines = {
        line for total, components in rules.values() for line in (total, *components)
    }

    def build_comparison(rule: str, total: Line, components: Sequence[Line]) -> Column:
        amounts = [F.col(f"line_{line.number}") for line in components]
        computed_total = reduce(
            operator.add, [F.zeroifnull(amount) for amount in amounts]
        )
        has_components = F.coalesce(*amounts).isNotNull()
        return F.struct(
            F.lit(rule).alias("rule"),
            F.col(f"line_{total.number}").alias("stated"),
            F.when(has_components, computed_total.cast("decimal(22,2)")).alias(
                "computed"
            ),
        )

    comparisons = F.array(
        [build_comparison(rule, *lines) for rule, lines in rules.items()]
    )
    return (
        _with_figures(
            _explode_periods(statements),
            {f"line_{line.number}": line for line in sorted(required_lines)},
        )
        .select("path", "period_index", F.inline(comparisons))
        .withColumn(
            "difference", (F.col("stated") - F.col("computed")).cast("decimal(22,2)")
        )
        .filter(F.abs("difference") > ROUNDING_TOLERANCE)
    )


def infer_quarter_ends(statements: DataFrame) -> DataFrame:
    """Return quarterly sales and profit, inferring the ``quarter_end`` missing from the header.

    Dates are anchored on the latest four consecutive quarters whose sales sum to the last year's
    sales: the fourth is assumed to end with that year. If none match, ``quarter_end`` is null.
    """
    figures = {
        "sales": Line(QUARTERLY_SECTION, "Sales"),
        "net_profit": Line(QUARTERLY_SECTION, "Net profit"),
    }

    def is_fiscal_year_end(index: Column) -> Column:
        four_quarter_sales = reduce(
            operator.add, [F.get("quarters", index - offset) for offset in range(1, 5)]
        )
        return F.abs(four_quarter_sales - F.col("year_sales")) <= ROUNDING_TOLERANCE

    anchor = F.array_max(
        F.filter(F.sequence(F.lit(4), F.lit(PERIOD_COUNT)), is_fiscal_year_end)
    )
    anchored = statements.withColumns(
        {
            "quarters": amounts_in(_get_line_cells(figures["sales"])),
            "year_sales": _parse_period_amount(
                _get_line_cells(KEY_FIGURES["sales"]), PERIOD_COUNT
            ),
        }
    ).withColumn("anchor", anchor)
    month_offset = 3 * (F.col("period_index") - F.col("anchor"))
    quarter_end = F.last_day(
        F.add_months(F.get("periods", PERIOD_COUNT - 1), month_offset)
    )
    return _with_figures(_explode_periods(anchored), figures).select(
        "path", "period_index", "company", quarter_end.alias("quarter_end"), *figures
    )


def get_annual_figures(downloads: DataFrame) -> DataFrame:
    """Return the key figures per company and ``period_end``, using only its latest download.

    Duplicate periods are resolved by keeping the last column.
    """
    line_columns = [
        _get_line_cells(line).alias(name) for name, line in KEY_FIGURES.items()
    ]
    projected = downloads.select(
        "company", "modified_at", "path", "periods", *line_columns
    )
    periods = _explode_periods(
        get_latest_per_key(projected, ["company"], ["modified_at", "path"])
    )
    deduplicated = get_latest_per_key(
        periods.dropna(subset="period_end"), ["company", "period_end"], ["period_index"]
    )
    amounts = [
        _parse_period_amount(F.col(name), F.col("period_index")).alias(name)
        for name in KEY_FIGURES
    ]
    return deduplicated.select("company", "period_end", *amounts)


def with_ratios(annual: DataFrame) -> DataFrame:
    """Add ``net_margin`` and each company's period-over-period ``sales_growth``."""
    sales = F.col("sales")
    prior_sales = F.lag(sales).over(Window.partitionBy("company").orderBy("period_end"))
    return annual.withColumns(
        {
            "net_margin": F.try_divide(
                F.col("net_profit").cast("double"), sales.cast("double")
            ),
            "sales_growth": F.try_divide(
                (sales - prior_sales).cast("double"), prior_sales.cast("double")
            ),
        }
    )


def join_latest_period(
    bars: DataFrame, listings: DataFrame, annual: DataFrame, figures: Sequence[str]
) -> DataFrame:
    """Add each bar's ``company`` and the figures of the latest period ending before its trade date.

    Each company's periods (at most ten) are collected into one array. This turns the as-of join
    into an equi-join on ticker, which neither drops nor duplicates bars.
    """
    period_struct = F.struct("period_end", *figures)
    company_periods = annual.groupBy("company").agg(
        F.collect_list(period_struct).alias("years")
    )
    ticker_periods = salted_join(
        listings, company_periods, ["company"], "ticker", "left"
    )
    prior_periods = F.filter(
        "years", lambda period: period["period_end"] < F.col("trade_date")
    )
    return (
        bars.join(ticker_periods, "ticker", "left")
        .withColumn("last_year", F.array_max(prior_periods))
        .select(*bars.columns, "company", "last_year.*")
    )


def with_fundamentals(
    bars: DataFrame, listings: DataFrame, annual: DataFrame
) -> DataFrame:
    """Return each bar's close with its company's sales and profit for the latest prior period."""
    closes = bars.select(*BAR_KEY, "close")
    return join_latest_period(closes, listings, annual, ["sales", "net_profit"])


def listing_coverage(
    deliveries: DataFrame, listings: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Report whether each traded or listed ticker's bars can be joined to financial statements.

    ``status`` is the first of 'unlisted', 'no_company', 'no_statement' and 'no_bars' that applies,
    otherwise 'linked'.
    """

    def with_flag(df: DataFrame, flag_name: str) -> DataFrame:
        return df.withColumn(flag_name, F.lit(True))

    traded_tickers = with_flag(
        deliveries.filter(has_key()).select("ticker").distinct(), "traded"
    )
    reporting_companies = with_flag(downloads.select("company").distinct(), "reports")
    listed_tickers = salted_join(
        with_flag(listings, "listed"),
        reporting_companies,
        ["company"],
        "ticker",
        "left",
    )
    column_by_status = {
        "unlisted": "listed",
        "no_company": "company",
        "no_statement": "reports",
        "no_bars": "traded",
    }
    status = values.first_null_reason(column_by_status, "linked")
    return listed_tickers.join(traded_tickers, "ticker", "full").select(
        "ticker", "company", status.alias("status")
    )
