"""Data quality checks for price files: invalid lines, schema drift and stale moving averages."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import csv_text, values
from candlewick.operators.features import with_moving_averages
from candlewick.schemas import AVERAGE_PERIODS, BAR_KEY, PRICE_COLUMNS
from candlewick.sources import price_files


def find_rejects(files: DataFrame) -> DataFrame:
    """Return the files and lines that fail validation, with the first failure as ``reason``.

    File-level rejects have ``line_no`` 0. Header lines and lines with only empty cells are ignored.
    """
    rejected_files = price_files.rejected(files).withColumn("line_no", F.lit(0))
    return _find_invalid_lines(files).unionByName(
        rejected_files, allowMissingColumns=True
    )


def _find_invalid_lines(files: DataFrame) -> DataFrame:
    parse_failures = [
        (F.col(name) != "") & price_files.parse_cell(name, F.col(name)).isNull()
        for name in price_files.NUMERIC_COLUMNS
    ]
    cell_error = (
        F.when(reduce(operator.or_, parse_failures), "bad_number")
        .when(
            reduce(operator.or_, [F.col(name) == "" for name in PRICE_COLUMNS]),
            "missing_price",
        )
        .when(values.number(F.col("open")) == 0, "zero_open")
    )
    reason = (
        F.when(F.col("day").isNull(), "bad_date")
        .when(price_files.is_superseded("day"), "superseded")
        .otherwise(F.col("cell_fault"))
    )
    return (
        price_files.map_cells_to_columns(price_files.split_lines_by_ticker(files))
        .filter(~F.col("trade_date").isin(price_files.HEADER_WORDS))
        .filter(F.trim(F.array_join("cells", "")) != "")
        .withColumns(
            {"day": values.iso_date(F.col("trade_date")), "cell_fault": cell_error}
        )
        .select("path", "line_no", reason.alias("reason"), "line")
        .filter(F.col("reason").isNotNull())
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Count files and bar-line cells by type for each column name and position."""
    group_keys = ["column_name", "column_no"]
    exploded_header = F.posexplode("header").alias("index", "column_name")
    column_no = F.col("index") + 1
    text = F.col("text")
    cell_type = (
        F.when(text == "", "empty")
        .when(values.number(text).isNotNull(), "number")
        .when(values.iso_date(text).isNotNull(), "date")
        .otherwise("other")
    )
    bar_lines = price_files.filter_dated_lines(
        price_files.map_cells_to_columns(price_files.split_lines(files))
    )
    data_cells = (
        bar_lines.select("cells", exploded_header)
        .withColumn("text", csv_text.cell(F.col("cells"), column_no))
        .select("column_name", column_no.alias("column_no"), cell_type.alias("kind"))
    )
    header_cells = (
        price_files.filter_well_formed(files)
        .select(exploded_header)
        .select(
            "column_name", column_no.alias("column_no"), F.lit("heading").alias("kind")
        )
    )
    n_dates = F.col("date_cells")
    n_numbers = F.col("number_cells")
    n_other = F.col("other_cells")
    inferred_type = (
        F.when(n_dates + n_numbers + n_other == 0, "empty")
        .when(n_numbers + n_other == 0, "date")
        .when(n_dates + n_other == 0, "number")
        .otherwise("string")
    )
    return (
        data_cells.unionByName(header_cells)
        .filter(F.col("column_name") != "")
        .groupBy(group_keys)
        .agg(
            F.count_if(F.col("kind") == "heading").alias("files"),
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_cells")
                for name in ("empty", "date", "number", "other")
            ],
        )
        .withColumn("inferred_type", inferred_type)
    )


def find_average_mismatches(
    file_bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count mismatches between supplied and recomputed moving averages per ticker and period."""
    checks = []
    for period in AVERAGE_PERIODS:
        supplied = F.col(f"sma_{period}")
        computed = F.col(f"computed_{period}")
        differs = F.coalesce(
            F.abs(supplied - computed) > tolerance, ~supplied.eqNullSafe(computed)
        )
        checks.append(
            F.struct(
                F.lit(period).alias("window_bars"),
                price_files.has_column(f"sma_{period}").alias("supplied"),
                differs.alias("differs"),
            )
        )
    return (
        with_moving_averages(file_bars, prefix="computed")
        .select(*BAR_KEY, F.inline(F.array(checks)))
        .filter("supplied")
        .groupBy("ticker", "window_bars")
        .agg(
            F.count("*").alias("bars"),
            F.count_if("differs").alias("mismatches"),
            F.min(F.when(F.col("differs"), F.col("trade_date"))).alias(
                "first_mismatch"
            ),
        )
    )
