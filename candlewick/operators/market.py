"""Market-wide statistics: rankings, breadth, distributions and drift."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.values import bin_index
from candlewick.operators.bars import has_key
from candlewick.operators.features import get_latest_bar_signals, with_risk
from candlewick.operators.joins import salted_join
from candlewick.operators.ordering import first_rows, with_running_totals
from candlewick.runtime import create_literal_df, materialized
from candlewick.schemas import AVERAGE_COLUMNS, BAR_KEY


def _month_start() -> Column:
    return F.trunc("trade_date", "month").alias("month_start")


def latest_signals(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest signals and their lag in days behind the latest market date."""
    latest_bars = materialized(
        get_latest_bar_signals(bars).select(
            *BAR_KEY, "close", "risk_score", *AVERAGE_COLUMNS, "bullish_ma"
        )
    )
    market_date = latest_bars.agg(F.max("trade_date")).scalar()
    return latest_bars.withColumn("days_behind", F.datediff(market_date, "trade_date"))


def compute_risk_profiles(features: DataFrame) -> DataFrame:
    """Compute each ticker's mean, median and maximum risk score and its fraction of up labels."""
    return features.groupBy("ticker").agg(
        F.count("*").alias("feature_rows"),
        F.avg("risk_score").alias("avg_risk"),
        F.median("risk_score").alias("median_risk"),
        F.max("risk_score").alias("max_risk"),
        F.avg("target").alias("up_share"),
    )


def with_risk_rank(profiles: DataFrame) -> DataFrame:
    """Add ``risk_rank`` by descending ``avg_risk``. Values equal to six decimals share a rank."""
    rounded = materialized(profiles.withColumn("level", F.round("avg_risk", 6)))
    level_counts = rounded.groupBy("level").agg(F.count("*").alias("tickers"))
    ranks = with_running_totals(level_counts, [], F.desc("level"), ["tickers"]).select(
        "level", (F.col("tickers_before") + 1).alias("risk_rank")
    )
    return salted_join(rounded, ranks, ["level"], "ticker").drop("level")


def compute_market_breadth(features: DataFrame) -> DataFrame:
    """Compute the daily mean risk and the fractions of rising and bullish tickers."""
    return features.groupBy("trade_date").agg(
        F.count("*").alias("tickers"),
        F.avg("risk_score").alias("avg_risk"),
        F.avg("target").alias("up_share"),
        F.count("bullish_ma").alias("flagged"),
        F.avg("bullish_ma").alias("bullish_share"),
    )


def aggregate_daily_risk(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the daily count, sum and maximum of risk scores for rollup into longer periods.

    ``within`` lists additional grouping columns.
    """
    return (
        with_risk(bars)
        .groupBy("trade_date", *within)
        .agg(
            F.count("risk_score").alias("bars"),
            F.sum("risk_score").alias("total_risk"),
            F.max("risk_score").alias("max_risk"),
        )
    )


def merge_partial_daily_risk(partials: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_daily_risk`` results into one row per day."""
    sums = [F.sum(name).alias(name) for name in ("bars", "total_risk")]
    return partials.groupBy("trade_date").agg(
        *sums, F.max("max_risk").alias("max_risk")
    )


def aggregate_sliding_risk(daily_risk: DataFrame, window_days: int = 7) -> DataFrame:
    """Roll up daily risk over windows of ``window_days`` calendar days, sliding by one day."""
    exploded = daily_risk.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.groupBy(
        F.date_sub("trade_date", "offset").alias("window_start")
    ).agg(
        F.sum("bars").alias("bars"),
        F.try_divide(F.sum("total_risk"), F.sum("bars")).alias("avg_risk"),
        F.max("max_risk").alias("max_risk"),
    )


def get_riskiest_tickers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` riskiest tickers per day, along with that day's mean market risk."""
    order_by = [F.desc("risk_score"), "ticker"]
    market_risk = F.try_divide("total_risk", "bars").alias("market_risk")
    scored = with_risk(bars).filter(F.isnotnull("risk_score"))
    return (
        first_rows(scored, ["trade_date"], order_by, top_n, "place")
        .join(aggregate_daily_risk(bars), "trade_date")
        .select("trade_date", "place", "ticker", "risk_score", market_risk)
    )


def up_rate_by_risk_decile(features: DataFrame) -> DataFrame:
    """Compute the fraction of up labels per exact risk decile. Tied scores share a decile."""
    score_counts = features.groupBy("risk_score").agg(
        F.count("*").alias("bars"), F.sum("target").alias("ups")
    )
    decile = F.expr("1 + (10 * bars_before) div bars_total").cast("int")
    return (
        with_running_totals(score_counts, [], "risk_score", ["bars"])
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum("bars").alias("feature_rows"),
            F.min("risk_score").alias("min_risk"),
            F.max("risk_score").alias("max_risk"),
            (F.sum("ups") / F.sum("bars")).alias("up_share"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, dropping missing values pairwise.

    The result is null if either column is constant in the remaining rows. This is checked with
    min and max because floating-point error can leave the variance slightly above zero.
    """
    pairs = [(i, a, b) for i, (a, b) in enumerate(combinations(columns, 2))]
    stack_args = [arg for i, a, b in pairs for arg in (F.lit(i), a, b)]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = (
        df.select([F.col(name).cast("double") for name in columns])
        .select(F.stack(F.lit(len(pairs)), *stack_args).alias("pair_no", "a", "b"))
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
        )
    )
    pair_lookup = create_literal_df(
        df.sparkSession, pairs, "pair_no int, column_a string, column_b string"
    )
    return (
        pair_lookup.join(correlations, "pair_no", "left")
        .fillna({"pairs": 0})
        .drop("pair_no")
    )


def risk_drift(
    features: DataFrame, baseline_end: date, num_bins: int = 10
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of risk from ``baseline_end`` onward.

    Earlier rows form the baseline. Bins are one risk point wide and use add-one smoothing to
    avoid zero proportions.
    """
    binned = features.withColumn("bin", bin_index(F.col("risk_score"), num_bins - 1))
    proportions = F.array(
        [
            (F.count_if(F.col("bin") == i) + 1) / (F.count("*") + num_bins)
            for i in range(num_bins)
        ]
    )
    in_baseline = F.col("trade_date") < baseline_end
    actual = F.col("shares")
    expected = F.col("baseline")
    psi_terms = [
        (actual[i] - expected[i]) * F.ln(actual[i] / expected[i])
        for i in range(num_bins)
    ]
    return (
        binned.filter(~in_baseline)
        .groupBy(_month_start())
        .agg(F.count("*").alias("feature_rows"), proportions.alias("shares"))
        .withColumn("baseline", binned.filter(in_baseline).agg(proportions).scalar())
        .select("month_start", "feature_rows", sum(psi_terms, F.lit(0.0)).alias("psi"))
    )


def estimate_risk_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly risk percentiles with a rank error of at most row count / ``accuracy``."""
    estimates = F.percentile_approx(
        "risk_score", [p / 100 for p in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        features.groupBy(_month_start())
        .agg(F.count("*").alias("feature_rows"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "risk_score"))
        .select("month_start", "percentile", "feature_rows", "risk_score")
    )


def estimate_active_tickers(deliveries: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded tickers per month, per year and overall ('all').

    Monthly HyperLogLog sketches are built from the rows, then merged for the longer periods. With
    2^14 registers the standard error is below 1%.
    """
    # Tickers are hashed first because the sketch would ignore an empty string.
    monthly_sketches = (
        deliveries.filter(has_key() & (F.col("volume") > 0))
        .groupBy(_month_start())
        .agg(F.hll_sketch_agg(F.xxhash64("ticker"), 14).alias("sketch"))
    )
    # Union the sketch with itself because an unmerged sketch's estimate depends on row order.
    sketch = F.hll_union_agg("sketch")
    ticker_count = F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("tickers")
    periods = F.array(
        [F.date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy")]
    )
    per_period = (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(ticker_count)
    )
    return per_period.unionByName(
        monthly_sketches.agg(F.lit("all").alias("period"), ticker_count)
    )
