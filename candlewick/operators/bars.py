"""Clean and deduplicate feed deliveries into bars: one row per ticker and trading day."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.values import finite_or_null
from candlewick.operators.ordering import get_latest_per_key
from candlewick.runtime import round_up_to_core_multiple, task_count
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Deduplication order: a bar keeps the delivery that sorts last by these columns.
ARRIVAL_ORDER = ["received_at", "row_id"]

# A ticker is skewed above two deliveries per day. The total threshold is clamped to these bounds.
_NEVER_BUSY, _ALWAYS_BUSY = 100, 50_000
_MOST_LISTED_TICKERS = 1000


def has_key() -> Column:
    """Return whether a row's ticker and trade date are both non-null."""
    return F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()


def received_before(cutoff: date | datetime) -> Column:
    """Return whether a delivery arrived before ``cutoff``, which is in UTC like ``received_at``."""
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null key column and replace NaN and infinite prices with null."""
    return deliveries.filter(has_key()).withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS}
    )


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar. A correction replaces all values, even with nulls."""
    return get_latest_per_key(clean_deliveries(deliveries), BAR_KEY, ARRIVAL_ORDER)


def compute_ticker_stats(deliveries: DataFrame) -> DataFrame:
    """Compute each ticker's valid ``deliveries`` count, ``first_date`` and ``busy`` skew flag."""
    span_days = F.datediff(F.max("trade_date"), F.min("trade_date")) + 1
    skew_threshold = F.greatest(
        F.lit(_NEVER_BUSY), F.least(2 * span_days, F.lit(_ALWAYS_BUSY))
    )
    return (
        deliveries.filter(has_key())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("trade_date").alias("first_date"),
            (F.count("*") > skew_threshold).alias("busy"),
        )
    )


def deduplicate_skewed_tickers(
    deliveries: DataFrame, ticker_stats: DataFrame | None = None
) -> DataFrame:
    """Clean the deliveries and deduplicate skewed tickers, leaving ``current_bars`` unchanged.

    Only skewed tickers are shuffled, unless there are too many, in which case all tickers are.
    Passing stored ``compute_ticker_stats`` output as ``ticker_stats`` avoids an extra scan.
    """
    cleaned = clean_deliveries(deliveries)
    stats = compute_ticker_stats(deliveries) if ticker_stats is None else ticker_stats
    skewed_tickers = [
        row.ticker for row in stats.filter("busy").take(_MOST_LISTED_TICKERS + 1)
    ]
    if len(skewed_tickers) > _MOST_LISTED_TICKERS:
        return current_bars(cleaned)
    is_skewed = F.col("ticker").isin(skewed_tickers)
    return (
        cleaned.filter(~is_skewed).union(current_bars(cleaned.filter(is_skewed)))
        if skewed_tickers
        else cleaned
    )


def partition_by_ticker(deliveries: DataFrame) -> DataFrame:
    """Deduplicate skewed tickers and repartition so bars and features need no further shuffle."""
    spark = deliveries.sparkSession
    num_partitions = round_up_to_core_multiple(
        spark, task_count(spark, deliveries.count())
    )
    return deduplicate_skewed_tickers(deliveries).repartition(num_partitions, "ticker")


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union the sources by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Roll bars up to one per ticker and month. Each aggregate ignores null inputs."""

    def date_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("trade_date"))

    return bars.groupBy(
        "ticker", F.trunc("trade_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("bars"),
        F.min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", date_if_not_null("close")).alias("close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
    )


def reconcile(
    file_bars: DataFrame, feed_bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count each ticker's dates that appear only in the files, only in the feed, or in both.

    A date in both matches if the volumes are equal and every price is within ``tolerance``.
    Comparisons are null-safe: null matches only null.
    """
    file, feed = F.col("file"), F.col("feed")
    is_match = file["volume"].eqNullSafe(feed["volume"])
    for name in PRICE_COLUMNS:
        within_tolerance = F.abs(file[name] - feed[name]) <= tolerance
        is_match &= F.coalesce(within_tolerance, file[name].eqNullSafe(feed[name]))
    in_both = file.isNotNull() & feed.isNotNull()
    return (
        file_bars.select(*BAR_KEY, F.struct(BAR_VALUE_COLUMNS).alias("file"))
        .join(
            feed_bars.select(*BAR_KEY, F.struct(BAR_VALUE_COLUMNS).alias("feed")),
            BAR_KEY,
            "full",
        )
        .groupBy("ticker")
        .agg(
            F.count_if(feed.isNull()).alias("file_only"),
            F.count_if(file.isNull()).alias("feed_only"),
            F.count_if(in_both & is_match).alias("matching"),
            F.count_if(in_both & ~is_match).alias("differing"),
            F.min(F.when(in_both & ~is_match, F.col("trade_date"))).alias(
                "first_difference"
            ),
        )
    )
