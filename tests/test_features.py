import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import dashboard, features, splits
from candlewick.operators.bars import current_bars
from candlewick.plans.features.queries import train_test_split
from candlewick.schemas import BAR_KEY, DELIVERIES_SCHEMA, FEATURE_COLUMNS
from tests.builders import day, create_df, generate_random_feed
from tests.comparison import assert_same_rows

CLOSES_SCHEMA = "ticker string, trade_date date, close double"


def test_features_match_hand_computed_values(spark):
    bars_df = create_df(
        spark,
        [
            ("AAA", day(1), 10.0, 12.0, 9.0, 11.0),
            ("AAA", day(2), 10.0, 13.0, 10.0, 12.0),
            ("AAA", day(5), 12.0, 12.0, 12.0, 12.0),
            ("AAA", day(8), 0.0, 12.0, 0.0, 9.0),
            ("AAA", day(9), 10.0, 15.0, 10.0, 15.0),
            ("AAA", day(10), 10.0, 20.0, 10.0, 18.0),
            ("BBB", day(1), 5.0, 6.0, 4.0, 5.0),
        ],
        "ticker string, trade_date date, open double, high double, low double, close double",
    )
    trend_df = features.with_trend(
        features.with_moving_averages(bars_df, (2, 3)), "sma_2", "sma_3"
    )
    complete_df = features.drop_incomplete(
        features.with_risk(features.with_label(trend_df))
    )
    assert_same_rows(
        complete_df.select(
            "trade_date", "sma_2", "sma_3", "bullish_ma", "target", "risk_score"
        ),
        [
            (day(1), None, None, None, 1, 30.0),
            (day(2), 11.5, None, None, 0, 30.0),
            (day(5), 12.0, 35 / 3, 1, 0, 0.0),
            (day(9), 12.0, 12.0, 0, 1, 50.0),
        ],
    )
    assert_same_rows(dashboard.overview(complete_df), [(4, 27.5, "27.50")])


@pytest.mark.parametrize("periods", [(20, 50, 200), (1, 7), (6, 9, 18), (5,)])
def test_moving_averages_equal_window_means(spark, periods):
    rng = random.Random(3)
    closes = [rng.uniform(1, 99) for _ in range(700)]
    closes[30], closes[300] = 1e30, None

    def window_mean(end: int, period: int) -> float | None:
        window = closes[max(0, end - period) : end]
        return (
            math.fsum(window) / period
            if len(window) == period and None not in window
            else None
        )

    bars_df = create_df(
        spark,
        [("A", day(2 * n), close) for n, close in enumerate(closes, 1)],
        CLOSES_SCHEMA,
    )
    assert_same_rows(
        features.with_moving_averages(bars_df, periods).drop("ticker", "close"),
        [
            (day(2 * n), *[window_mean(n, period) for period in periods])
            for n in range(1, 701)
        ],
    )


def test_constant_prices_are_never_bullish(spark):
    rng = random.Random(5)
    closes = [round(rng.uniform(0.01, 5000), 2) for _ in range(100)]
    bars_df = create_df(
        spark,
        [(str(c), day(n), c) for c in closes for n in range(1, 201)],
        CLOSES_SCHEMA,
    )
    flag_counts_df = (
        features.with_trend(features.with_moving_averages(bars_df))
        .groupBy("bullish_ma")
        .count()
    )
    assert_same_rows(flag_counts_df, [(None, 199 * 100), (0, 100)])


def test_correction_leaves_earlier_features_unchanged_except_previous_label(spark):
    feed = generate_random_feed(["AAA"], [day(n) for n in range(1, 261)])
    correction = feed[240]._replace(row_id=999, close=1e6)

    def compute_earlier_features(rows: list):
        features_df = features.feature_rows(
            current_bars(create_df(spark, rows, DELIVERIES_SCHEMA))
        )
        return features_df.select(FEATURE_COLUMNS).where(
            F.col("trade_date") < correction.trade_date
        )

    target = F.when(F.col("trade_date") == feed[239].trade_date, 1).otherwise(
        F.col("target")
    )
    assert_same_rows(
        compute_earlier_features([correction, *feed]),
        compute_earlier_features(feed).withColumn("target", target),
    )


def test_random_split_is_unbiased_across_tickers_dates_and_classes(spark, market):
    split_pdf = train_test_split(spark, market).toArrow().to_pandas()
    is_test = split_pdf["split"] == "test"
    assert (
        set(split_pdf["split"]) == {"train", "test"}
        and not split_pdf.duplicated(BAR_KEY).any()
    )
    assert abs(is_test.mean() - 0.3) <= 2 / math.sqrt(len(split_pdf))
    for column in [*BAR_KEY, "target"]:
        groups = is_test.groupby(split_pdf[column])
        assert ((groups.mean() - 0.3).abs() <= 3 / groups.size() ** 0.5).all()


def test_random_split_depends_on_seed_but_not_on_partitioning(spark):
    bars_df = create_df(
        spark,
        generate_random_feed(["A", ""], [day(n) for n in range(100)]),
        DELIVERIES_SCHEMA,
    )
    assert_same_rows(
        splits.random_split(bars_df.repartition(5)), splits.random_split(bars_df)
    )
    assert (
        not splits.random_split(bars_df, seed=1)
        .exceptAll(splits.random_split(bars_df))
        .isEmpty()
    )
