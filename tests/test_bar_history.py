"""Test that incremental updates use only a ticker's most recent bars (its tail) when possible."""

import random
from datetime import datetime

from candlewick.jobs.features import compute_bar_features, refresh
from candlewick.operators.bars import current_bars
from candlewick.schemas import DELIVERIES_SCHEMA
from candlewick.sources.bar_history import BarHistory
from candlewick.sources.tables import read_table
from candlewick.streaming.bars import Features
from tests.builders import Delivery, day, create_df, generate_random_feed
from tests.comparison import assert_same_rows

LATE_ARRIVAL_TIME = datetime(2030, 1, 1)


def test_reads_full_history_only_when_tail_does_not_cover_lookback(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path), lookback=5)
    feed = generate_random_feed(
        ["NEXT", "RECENT", "LATE", "QUIET", "STALE"], [day(n) for n in range(1, 41)]
    )
    history.take_in(create_df(spark, feed, DELIVERIES_SCHEMA))
    days = {"NEXT": 41, "RECENT": 31, "LATE": 30, "FIRST": 1}
    updates = [
        Delivery(-n, ticker, day(n), received_at=LATE_ARRIVAL_TIME)
        for ticker, n in days.items()
    ]
    stale_delivery = Delivery(0, "STALE", day(40), received_at=datetime(2000, 1, 1))
    bars_df = history.take_in(
        create_df(spark, [*updates, stale_delivery], DELIVERIES_SCHEMA)
    )
    assert_same_rows(
        bars_df.selectExpr("ticker", "1 AS bars", "int(is_new)")
        .groupBy("ticker")
        .sum(),
        [
            ("NEXT", 16, 1),
            ("RECENT", 15, 1),
            ("LATE", 40, 1),
            ("FIRST", 1, 1),
            ("STALE", 15, 0),
        ],
    )


def test_features_match_full_rebuild_for_updates_inside_and_outside_tail(
    spark, tmp_path
):
    ages = [0, 1, 9, 10, 11, 150, 209, 210, 211, 300]
    feed = generate_random_feed(
        [f"T{age}" for age in ages], [day(2 * n) for n in range(-420, 1)]
    )
    table = Features(spark, str(tmp_path))
    rng = random.Random(1)
    table.update(create_df(spark, feed, DELIVERIES_SCHEMA))
    correction_dates, insert_dates, append_dates = (
        {age: day(offset - 2 * age * is_backdated) for age in ages}
        for offset, is_backdated in [(0, True), (1, True), (5, False)]
    )
    for dates in (correction_dates, insert_dates, append_dates):
        updates = [
            Delivery(
                len(feed) + 1 + n,
                f"T{age}",
                trade_date,
                rng.randint(1, 900),
                received_at=LATE_ARRIVAL_TIME,
            )
            for n, (age, trade_date) in enumerate(dates.items())
        ]
        feed += updates
        table.update(create_df(spark, updates, DELIVERIES_SCHEMA))
    assert_same_rows(
        table.read(),
        compute_bar_features(current_bars(create_df(spark, feed, DELIVERIES_SCHEMA))),
    )


def test_multi_ticker_batch_preserves_all_tails_without_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("candlewick.sources.merged_table.MergedTable._compact", None)
    history = BarHistory(spark, str(tmp_path), lookback=5)
    for batch_id, tickers in enumerate(["ABC", "AB", "BC"]):
        batch = [
            Delivery(9 * batch_id + n, ticker, day(batch_id))
            for n, ticker in enumerate(tickers)
        ]
        bars_df = history.take_in(create_df(spark, batch, DELIVERIES_SCHEMA))
    assert_same_rows(bars_df.groupBy("ticker").count(), [("B", 3), ("C", 2)])


def test_history_deduplicates_bars_with_superseded_versions(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path), lookback=1)
    feed = generate_random_feed(list("ABCDE"), [day(n) for n in range(20)])
    corrections = [
        Delivery(900 + n, "A", day(n), 77.0, received_at=LATE_ARRIVAL_TIME)
        for n in (2, 3)
    ]
    for batch in (feed, corrections[:1], corrections[1:]):
        bars_df = history.take_in(create_df(spark, batch, DELIVERIES_SCHEMA))
    expected_df = current_bars(
        create_df(spark, feed + corrections, DELIVERIES_SCHEMA)
    ).filter("ticker = 'A'")
    assert_same_rows(bars_df.select(expected_df.columns), expected_df)
    assert_same_rows(bars_df.filter("is_new").select("row_id"), [(903,)])


def test_refresh_stores_only_close_prices_for_lookback_bars(spark, tmp_path):
    bar_counts = {"EDGE": 230, "BEYOND": 230, "FULL": 210, "SHORT": 209}
    full_feed = generate_random_feed(list(bar_counts), [day(n) for n in range(-229, 1)])
    feed = [row for row in full_feed if row.trade_date > day(-bar_counts[row.ticker])]
    features_path = f"{tmp_path}/features"
    refresh(create_df(spark, feed, DELIVERIES_SCHEMA), features_path)
    tails_df = read_table(spark, f"{features_path}_state/build-0/tails")
    non_null_count_exprs = [
        f"size(array_compact(tail.{field}))" for field in ("close", "open", "row_id")
    ]
    expected = [(ticker, 210, 11, 11) for ticker in ("EDGE", "BEYOND", "FULL")]
    counts_df = tails_df.selectExpr("ticker", *non_null_count_exprs).toDF(
        "ticker", "closes", "opens", "ids"
    )
    assert_same_rows(counts_df, [*expected, ("SHORT", 209, 209, 209)])

    ages = {"EDGE": 9, "BEYOND": 10, "FULL": -1, "SHORT": 205}
    feed += [
        Delivery(5000 + age, ticker, day(-age), 7.0, received_at=LATE_ARRIVAL_TIME)
        for ticker, age in ages.items()
    ]
    deliveries_df = create_df(spark, feed, DELIVERIES_SCHEMA)
    refresh(deliveries_df, features_path)
    assert_same_rows(
        read_table(spark, features_path),
        compute_bar_features(current_bars(deliveries_df)),
    )
