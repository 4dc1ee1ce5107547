"""Data quality checks: rule violations, gaps, ticker variants, dropped bars and label revisions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.indicators import direction
from candlewick.functions.values import finite_or_null, first_null_reason
from candlewick.operators.bars import ARRIVAL_ORDER, has_key, clean_deliveries
from candlewick.operators.features import ticker_window, with_label, with_risk
from candlewick.operators.joins import salted_join
from candlewick.runtime import materialized, task_count
from candlewick.schemas import BAR_KEY, PRICE_COLUMNS


def has_missing_price() -> Column:
    """Return whether any price in a delivery is null, NaN or infinite."""
    return reduce(
        operator.or_, [finite_or_null(F.col(name)).isNull() for name in PRICE_COLUMNS]
    )


def delay_days() -> Column:
    """Return the number of days from ``trade_date`` to ``received_at``."""
    return F.datediff(F.col("received_at").cast("date"), "trade_date")


def _row_level_rules() -> dict[str, Column]:
    close, high, low, open_price = (
        finite_or_null(F.col(name)) for name in PRICE_COLUMNS
    )
    in_range = open_price.between(low, high) & close.between(low, high)
    return {
        "missing_key": ~has_key(),
        "missing_price": has_missing_price(),
        "nonpositive_price": F.least(close, high, low, open_price) <= 0,
        "high_below_low": high < low,
        "outside_range": ~has_missing_price() & (low <= high) & ~in_range,
        "bad_volume": F.col("volume").isNull() | (F.col("volume") < 0),
        "late": delay_days() > 0,
    }


def count_rule_violations(deliveries: DataFrame) -> DataFrame:
    """Report the failing row count, failure rate and affected ticker count per validation rule.

    Counts are rolled up in one pass, from deliveries to bars to tickers to the whole feed.
    There is nearly one group per row, so the partition count scales with the row count. The
    first aggregations are salted to avoid skew from bars with many deliveries.
    """
    rules = _row_level_rules()
    num_partitions = task_count(deliveries.sparkSession, deliveries.count())
    copy_count = F.col("copies")
    salted_key = [*BAR_KEY, "salt"]
    per_delivery = (
        deliveries.withColumns(
            {**rules, "salt": F.pmod(F.xxhash64("row_id"), F.lit(num_partitions))}
        )
        .repartition(num_partitions, *salted_key)
        .groupBy(*salted_key, *ARRIVAL_ORDER, *rules)
        .agg(F.count("*").alias("copies"))
    )
    per_salted_key = per_delivery.groupBy(salted_key).agg(
        F.sum(copy_count).alias("rows"),
        *[
            F.sum(F.when(F.col(rule), copy_count).otherwise(0)).alias(rule)
            for rule in rules
        ],
        F.sum(copy_count - 1).alias("repeated"),
        F.max(F.struct(*ARRIVAL_ORDER, copy_count)).alias("newest"),
    )
    superseded_count = F.sum("rows") - F.max("newest")["copies"]
    per_bar = (
        per_salted_key.repartition(num_partitions, *BAR_KEY)
        .groupBy(BAR_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ["rows", *rules, "repeated"]],
            F.when(has_key(), superseded_count).otherwise(0).alias("superseded"),
        )
    )
    rule_names = [*rules, "repeated", "superseded"]
    per_ticker = per_bar.groupBy("ticker").agg(
        *[F.sum(n).alias(n) for n in ["rows", *rule_names]]
    )
    rule_stats = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(rule), F.lit(0)).alias("bad_rows"),
            F.try_divide(F.sum(rule), F.sum("rows")).alias("bad_share"),
            F.count(F.when(F.col(rule) > 0, F.col("ticker"))).alias("tickers"),
        )
        for rule in rule_names
    ]
    return per_ticker.agg(F.array(rule_stats).alias("report")).select(
        F.inline("report")
    )


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute each delivery's arrival hour, flags and delay for ``aggregate_hourly_health``."""
    hour_parts = [
        extract("received_at") for extract in (F.year, F.month, F.day, F.hour)
    ]
    return deliveries.select(
        F.make_timestamp_ntz(*hour_parts, F.lit(0), F.lit(0)).alias("hour_start"),
        "row_id",
        (~has_key()).alias("keyless"),
        has_missing_price().alias("unpriced"),
        delay_days().alias("delay_days"),
    )


def aggregate_hourly_health(checks: DataFrame) -> DataFrame:
    """Count total, late and invalid deliveries per arrival hour."""
    return checks.groupBy("hour_start").agg(
        F.count("*").alias("deliveries"),
        F.count_if("keyless").alias("keyless"),
        F.count_if(F.col("delay_days") > 0).alias("late"),
        F.count_if("unpriced").alias("unpriced"),
        F.max("delay_days").alias("max_delay_days"),
    )


def find_missing_trading_days(deliveries: DataFrame) -> DataFrame:
    """Find gaps in each ticker's history, measured in days on which any ticker traded."""
    bar_keys = deliveries.filter(has_key()).select(BAR_KEY)
    # With one row per day regardless of ticker count, the calendar is small enough to build in
    # one task and broadcast.
    trading_days = bar_keys.agg(F.sort_array(F.collect_set("trade_date")).alias("days"))
    calendar = trading_days.select(F.posexplode("days").alias("day_no", "trade_date"))
    day_no = F.col("day_no")
    return (
        bar_keys.distinct()
        .join(F.broadcast(calendar), "trade_date")
        .select(
            "ticker",
            F.lag("trade_date").over(ticker_window()).alias("last_before"),
            F.col("trade_date").alias("first_after"),
            (day_no - F.lag(day_no).over(ticker_window()) - 1)
            .cast("int")
            .alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def count_dropped_bars(bars: DataFrame) -> DataFrame:
    """Count each ticker's bars by the first reason that excludes them from the feature table."""
    reason_to_column = {
        "last_bar": "next_date",
        "no_close": "close",
        "no_next_close": "next_close",
        "no_risk": "risk_score",
    }
    return (
        with_risk(with_label(bars))
        .withColumn("fate", first_null_reason(reason_to_column, "kept"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            *[
                F.count_if(F.col("fate") == status).alias(status)
                for status in [*reason_to_column, "kept"]
            ],
        )
    )


def ticker_spellings(bars: DataFrame) -> DataFrame:
    """Find tickers that differ only in case or padding, which fragments a symbol's history.

    ``main_spelling`` is the variant with the most bars, with ties broken by code point order.
    """
    ticker_counts = materialized(
        bars.groupBy("ticker")
        .agg(F.count("*").alias("bars"))
        .withColumn("symbol", F.upper(F.trim("ticker")))
    )
    main_spelling = F.min_by("ticker", F.struct(-F.col("bars"), "ticker")).alias(
        "main_spelling"
    )
    symbols = ticker_counts.groupBy("symbol").agg(
        main_spelling, F.count("*").alias("spellings")
    )
    ambiguous_symbols = symbols.filter(F.col("spellings") > 1)
    return salted_join(ticker_counts, ambiguous_symbols, ["symbol"], "ticker").drop(
        "symbol"
    )


def label_revisions(deliveries: DataFrame) -> DataFrame:
    """Count label changes per month between the initial and final versions of the bars.

    This measures the label noise for a model trained before corrections arrive.
    """
    closes = (
        clean_deliveries(deliveries)
        .groupBy(BAR_KEY)
        .agg(
            F.min_by("close", F.struct(ARRIVAL_ORDER)).alias("first_close"),
            F.max_by("close", F.struct(ARRIVAL_ORDER)).alias("close"),
        )
    )
    first_label = direction(
        F.lead("first_close").over(ticker_window()), F.col("first_close")
    )
    first_target = F.col("first_target")
    final_target = F.col("target")
    return (
        with_label(closes.withColumn("first_target", first_label))
        .groupBy(F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(first_target != final_target).alias("flipped"),
            F.count_if(first_target.isNull() & final_target.isNotNull()).alias(
                "gained"
            ),
            F.count_if(first_target.isNotNull() & final_target.isNull()).alias("lost"),
        )
    )
