"""Dashboard queries for a single user's filter or for all users' selections at once.

A selection has a ``selection_id``, a list of ``tickers`` and a ``chart_ticker``. An empty list
selects all tickers; a null list selects the default tickers. Feature rows are aggregated per
ticker before being joined to the selections. The join is salted to handle skew, because most
users pick the same few tickers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.values import bin_index, format_decimal
from candlewick.operators.features import ticker_window
from candlewick.operators.joins import salted_join
from candlewick.operators.ordering import first_rows, exclusive_running_sum
from candlewick.runtime import materialized
from candlewick.schemas import BAR_KEY, BASIC_FEATURE_COLUMNS, SCORE_KEY

DEFAULT_TICKER_COUNT = 5
PREVIEW_ROWS = 100
CHART_SERIES = ["close", "sma_50", "sma_200"]

# A filter is one entry of a selection: a named 'ticker', 'all' tickers or the 'default' tickers.
_FILTER_KEY = ["kind", "name"]


def filter_tickers(df: DataFrame, tickers: Sequence[str] | DataFrame) -> DataFrame:
    """Filter to the given tickers, or return all rows if ``tickers`` is empty."""
    if isinstance(tickers, DataFrame):
        return df if tickers.isEmpty() else df.join(tickers, "ticker", "left_semi")
    return df.filter(F.col("ticker").isin(list(tickers))) if tickers else df


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers available for selection."""
    return df.select("ticker").distinct()


def default_tickers(df: DataFrame) -> DataFrame:
    """Return the tickers selected by default: the first five in code point order."""
    return distinct_tickers(df).orderBy("ticker").limit(DEFAULT_TICKER_COUNT)


def ticker_catalog(features: DataFrame) -> DataFrame:
    """Return each ticker's feature row count, date range and whether it is selected by default."""
    ticker_stats = materialized(
        features.groupBy("ticker").agg(
            F.count("*").alias("feature_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    last_default = default_tickers(ticker_stats).agg(F.max("ticker")).scalar()
    return ticker_stats.withColumn("is_default", F.col("ticker") <= last_default)


def get_selected_tickers(selections: DataFrame) -> DataFrame:
    """Return the distinct tickers listed in any selection."""
    return selections.select(F.explode("tickers").alias("ticker")).dropna().distinct()


def resolve_chart_tickers(features: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's chart ticker, defaulting to its first, then to the first overall."""
    first_ticker = features.agg(F.min("ticker")).scalar()
    chart_ticker = F.coalesce("chart_ticker", F.get("tickers", 0), first_ticker)
    return selections.select("selection_id", chart_ticker.alias("ticker"))


def filter_to_chart_tickers(features: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter to the tickers charted by at least one selection."""
    tickers = resolve_chart_tickers(features, selections).select("ticker").distinct()
    return features.join(tickers, "ticker", "left_semi")


def _with_risk_text(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_risk_text", format_decimal(F.col("avg_risk"), 2))


def overview(features: DataFrame) -> DataFrame:
    """Compute the row count and mean risk score. Tickers with longer histories carry more weight."""
    return _with_risk_text(
        features.agg(
            F.count("*").alias("total_rows"), F.avg("risk_score").alias("avg_risk")
        )
    )


def preview(features: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ticker and date."""
    return features.orderBy(BAR_KEY).limit(num_rows).select(BASIC_FEATURE_COLUMNS)


def _explode_selection_filters(selections: DataFrame) -> DataFrame:
    tickers = F.col("tickers")
    kind = (
        F.when(tickers.isNull(), "default")
        .when(F.size(tickers) == 0, "all")
        .otherwise("ticker")
    )
    names = F.when(kind == "ticker", F.array_distinct(tickers)).otherwise(F.lit([""]))
    return selections.select(
        "selection_id", kind.alias("kind"), F.explode(names).alias("name")
    )


def _key_by_filter(per_ticker: DataFrame, market: DataFrame) -> DataFrame:
    """Key per-ticker rows by each filter they match. ``market`` supplies the rows for 'all'."""

    def with_filter_key(df: DataFrame, kind: str, name: Column) -> DataFrame:
        return df.withColumns({"kind": F.lit(kind), "name": name})

    defaults = per_ticker.orderBy("ticker").limit(DEFAULT_TICKER_COUNT)
    return (
        with_filter_key(per_ticker, "ticker", F.col("ticker"))
        .unionByName(with_filter_key(market, "all", F.lit("")))
        .unionByName(with_filter_key(defaults, "default", F.lit("")))
    )


def totals_per_selection(per_ticker: DataFrame, selections: DataFrame) -> DataFrame:
    """Sum each metric over a selection's tickers, returning null if no tickers match.

    ``per_ticker`` has one row for every ticker with feature rows.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in per_ticker.columns if name != "ticker"
    ]
    per_filter = (
        _key_by_filter(per_ticker, market=per_ticker)
        .groupBy(_FILTER_KEY)
        .agg(*sum_exprs)
    )
    joined = salted_join(
        _explode_selection_filters(selections),
        per_filter,
        _FILTER_KEY,
        "selection_id",
        "left",
    )
    return joined.groupBy("selection_id").agg(*sum_exprs)


def overview_per_selection(features: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the ``overview`` of each selection's rows."""
    per_ticker = features.groupBy("ticker").agg(
        F.count("*").alias("rows"), F.sum("risk_score").alias("risk")
    )
    return _with_risk_text(
        totals_per_selection(per_ticker, selections).select(
            "selection_id",
            F.zeroifnull("rows").alias("total_rows"),
            (F.col("risk") / F.col("rows")).alias("avg_risk"),
        )
    )


def preview_per_selection(
    features: DataFrame, selections: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``preview`` of each selection's rows, numbered by ``row_no``.

    Row counts alone determine which tickers appear in a preview, so feature rows are joined
    only to the selections that display their ticker.
    """
    counts = features.groupBy("ticker").agg(F.count("*").alias("rows"))
    # Every ticker has at least one row, so an 'all' preview needs at most `num_rows` tickers.
    per_filter = _key_by_filter(counts, market=counts.orderBy("ticker").limit(num_rows))
    row_offset = exclusive_running_sum(
        "rows", Window.partitionBy("selection_id").orderBy("ticker")
    )
    visible_tickers = materialized(
        salted_join(
            _explode_selection_filters(selections),
            per_filter,
            _FILTER_KEY,
            "selection_id",
        )
        .select("selection_id", "ticker", row_offset.alias("earlier_rows"))
        .filter(F.col("earlier_rows") < num_rows)
    )
    earliest_rows = first_rows(
        features.select(BASIC_FEATURE_COLUMNS),
        ["ticker"],
        ["trade_date"],
        num_rows,
        "place",
    )
    return (
        salted_join(visible_tickers, earliest_rows, ["ticker"], "selection_id")
        .withColumn("row_no", (F.col("earlier_rows") + F.col("place")).cast("int"))
        .filter(F.col("row_no") <= num_rows)
        .select("selection_id", "row_no", *BASIC_FEATURE_COLUMNS)
    )


def with_point_numbers(features: DataFrame) -> DataFrame:
    """Add ``point_no``, which numbers each ticker's rows by ascending date."""
    return features.withColumn("point_no", F.row_number().over(ticker_window()))


def price_series(features: DataFrame) -> DataFrame:
    """Unpivot each ticker's close and two moving averages into three series, keeping nulls."""
    points = with_point_numbers(features)
    series = points.unpivot([*BAR_KEY, "point_no"], CHART_SERIES, "series", "value")
    return series.select(*BAR_KEY, "series", "point_no", "value")


def scatter_points(predictions: DataFrame) -> DataFrame:
    """Return the points for the scatter plot of risk against predicted probability."""
    return predictions.select(*SCORE_KEY, "risk_score", "probability", "prediction")


def scatter_grid(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Count scatter points per grid cell, with bin widths 1 (risk) and 1 / ``bins`` (probability)."""
    return predictions.groupBy(
        "model_name",
        "prediction",
        bin_index(F.col("risk_score"), bins).alias("risk_bin"),
        bin_index(F.col("probability") * bins, bins - 1).alias("probability_bin"),
    ).agg(F.count("*").alias("points"), F.count_distinct("ticker").alias("tickers"))


def scatter_sample(
    predictions: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Sample scatter points uniformly per model and predicted class.

    Sampling keeps the points with the smallest seeded hashes, so it is deterministic across runs.
    """
    group_cols = ["model_name", "prediction"]
    points = scatter_points(predictions)
    sample_order = [F.xxhash64(F.lit(seed), *SCORE_KEY), *BAR_KEY]
    group_sizes = points.groupBy(group_cols).agg(F.count("*").alias("group_points"))
    sample = first_rows(points, group_cols, sample_order, size, "draw_no")
    return sample.join(group_sizes, group_cols).select(*points.columns, "group_points")
