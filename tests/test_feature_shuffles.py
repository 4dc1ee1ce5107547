"""Test that building, refreshing and reading the feature table avoid unnecessary shuffles."""

from datetime import datetime

import pytest

from candlewick.jobs import features
from candlewick.operators import bars
from candlewick.operators.bars import (
    partition_by_ticker,
    current_bars,
    deduplicate_skewed_tickers,
)
from candlewick.schemas import DELIVERIES_SCHEMA
from candlewick.sources.tables import read_table
from tests.builders import Delivery, day, create_df, generate_random_feed
from tests.comparison import assert_same_rows

FEED = generate_random_feed(["A", "B"], [day(n) for n in range(-20, 20)])


def recompute_features(deliveries_df):
    return features.compute_bar_features(current_bars(deliveries_df))


def test_features_need_one_shuffle_when_partitioned_by_ticker(spark, capsys):
    recompute_features(
        partition_by_ticker(create_df(spark, FEED, DELIVERIES_SCHEMA))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(("most_listed", "copies"), [(1, 2), (0, 1)])
def test_skewed_tickers_are_deduplicated_before_partitioning(
    spark, monkeypatch, most_listed, copies
):
    monkeypatch.setattr(bars, "_MOST_LISTED_TICKERS", most_listed)
    hot_key_rows = [Delivery(1000 + n, "HOT", day(n % 3), float(n)) for n in range(300)]
    feed_df = create_df(
        spark, FEED * 2 + hot_key_rows + [Delivery(-1, None, day(1))], DELIVERIES_SCHEMA
    )
    deduplicated_df = deduplicate_skewed_tickers(feed_df)
    expected_counts = [("A", 40 * copies), ("B", 40 * copies), ("HOT", 3)]
    assert_same_rows(deduplicated_df.groupBy("ticker").count(), expected_counts)
    assert_same_rows(current_bars(deduplicated_df), current_bars(feed_df))


def test_read_after_large_refresh_and_backfill_needs_no_shuffle(
    spark, tmp_path, capsys
):
    features_path = f"{tmp_path}/features"
    null_close_row = FEED[4]._replace(
        row_id=999, close=None, received_at=datetime(2030, 1, 1)
    )
    feed_df = create_df(spark, [*FEED, null_close_row], DELIVERIES_SCHEMA)
    features.build_from_feed(
        create_df(spark, FEED[:50], DELIVERIES_SCHEMA), features_path
    )
    assert {
        row.change for row in features.refresh(feed_df, features_path).collect()
    } >= {"insert", "delete"}
    features.backfill_year(feed_df, features_path, 2024)
    read_table(spark, features_path).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(read_table(spark, features_path), recompute_features(feed_df))


def test_large_refresh_preserves_unaffected_rows(spark, tmp_path):
    feed_df = create_df(spark, FEED, DELIVERIES_SCHEMA)
    features_path = f"{tmp_path}/features"
    features.build_from_feed(feed_df.filter("ticker = 'A'"), features_path)
    features.refresh(feed_df.filter("ticker = 'B'"), features_path)
    assert_same_rows(read_table(spark, features_path), recompute_features(feed_df))
