"""Test that incremental updates avoid unnecessary scans and shuffles of new and stored data."""

from datetime import datetime

import pytest

from candlewick.jobs.features import compute_bar_features, refresh
from candlewick.operators.bars import current_bars
from candlewick.plans.sql import duckdb_sql
from candlewick.schemas import DELIVERIES_SCHEMA, SCORE_DELIVERIES_SCHEMA
from candlewick.sources.bar_history import BarHistory
from candlewick.sources.merged_table import MergedTable
from candlewick.sources.tables import read_table
from candlewick.streaming.bars import Features
from candlewick.streaming.predictions import ScoreOutcomes
from tests.builders import Delivery, day, create_df, generate_random_feed, write_market
from tests.comparison import assert_matches_sql, assert_same_rows

LATE_ARRIVAL_TIME = datetime(2030, 1, 1)
FEED = generate_random_feed(["A", "B"], [day(n) for n in range(30)])
HOT_KEY_DELIVERIES = [
    Delivery(1000 + n, "HOT", day(n % 3), float(n)) for n in range(300)
]
ODD = [
    Delivery(2000, None, day(3)),
    Delivery(2001, "A", None),
    Delivery(2002, "A", day(4), close=None, received_at=LATE_ARRIVAL_TIME),
    Delivery(2003, "B", day(5), close=float("nan"), received_at=LATE_ARRIVAL_TIME),
    *[Delivery(2004, "B", day(2), close=999.0, received_at=LATE_ARRIVAL_TIME)] * 2,
]
SCORES = [
    (bar.row_id, "m", bar.ticker, bar.trade_date, 0.9, bar.received_at) for bar in FEED
]


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@pytest.fixture
def written_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the latest write to each merged table, keyed by folder name."""
    plans, original_write = {}, MergedTable._write

    def explain_and_write(table, df):
        df.explain()
        plans[table._folder.rpartition("/")[2]] = capsys.readouterr().out
        return original_write(table, df)

    monkeypatch.setattr(MergedTable, "_write", explain_and_write)
    return plans


def both_feeds(spark, deliveries, scores):
    feeds = create_df(spark, deliveries, DELIVERIES_SCHEMA), create_df(
        spark, scores, SCORE_DELIVERIES_SCHEMA
    )
    return ScoreOutcomes.both_feeds(*feeds)


def test_outcomes_scan_batch_once_for_bars_and_once_for_scores(spark, tmp_path):
    batch_df, rows_read = with_read_counter(
        both_feeds(spark, FEED + HOT_KEY_DELIVERIES, SCORES)
    )
    ScoreOutcomes(spark, str(tmp_path)).update(batch_df)
    assert rows_read.value <= 2 * len(FEED + HOT_KEY_DELIVERIES + SCORES)
    assert read_table(spark, f"{tmp_path}/counts").count() == 29


def test_recount_with_edge_cases_shuffles_scores_and_labels_once_each(
    spark, tmp_path, like_a_cluster, written_plans
):
    late_scores = [
        (900, "m", None, day(1), 0.9, LATE_ARRIVAL_TIME),
        (901, "m", "A", None, 0.9, LATE_ARRIVAL_TIME),
        (902, "m", "A", day(7), None, LATE_ARRIVAL_TIME),
        *[(903, "m", "B", day(8), 0.1, LATE_ARRIVAL_TIME)] * 2,
        (904, "other", "B", day(8), 0.7, LATE_ARRIVAL_TIME),
    ]
    table = ScoreOutcomes(spark, str(tmp_path / "live"))
    for deliveries, scores in [(FEED, SCORES), ([], []), (ODD, late_scores)]:
        table.update(both_feeds(spark, deliveries, scores))
    shuffles = [
        line for line in written_plans["cells"].splitlines() if "Exchange hash" in line
    ]
    assert sum("ticker" in line for line in shuffles) == 2
    data_dir = write_market(
        tmp_path / "all", daily_bars=FEED + ODD, model_scores=SCORES + late_scores
    )
    assert_matches_sql(
        table.read().toArrow(), duckdb_sql("stream_score_outcomes"), data_dir
    )


def test_tails_track_stored_version_count_per_ticker(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path), lookback=1)
    for batch in (FEED + HOT_KEY_DELIVERIES, [*ODD, Delivery(3000, "HOT", day(9))]):
        history.take_in(create_df(spark, batch, DELIVERIES_SCHEMA))
    tails_df = read_table(spark, f"{tmp_path}/tails")
    assert_same_rows(
        tails_df.select("ticker", "versions"), [("A", 31), ("B", 32), ("HOT", 4)]
    )


def test_tails_stored_without_versions_column_are_still_supported(spark, tmp_path):
    BarHistory(spark, str(tmp_path), lookback=1).take_in(
        create_df(spark, FEED, DELIVERIES_SCHEMA)
    )
    legacy_df = read_table(spark, f"{tmp_path}/tails").drop("versions")
    MergedTable(
        spark, f"{tmp_path}/tails", legacy_df.schema.toDDL(), ["ticker"]
    ).replace(legacy_df)
    bars_df = BarHistory(spark, str(tmp_path), lookback=1).take_in(
        create_df(spark, ODD, DELIVERIES_SCHEMA)
    )
    assert_same_rows(bars_df.groupBy("ticker").count(), [("A", 30), ("B", 30)])
    tails_df = read_table(spark, f"{tmp_path}/tails")
    assert_same_rows(tails_df.select("ticker", "versions"), [("A", 30), ("B", 30)])


def test_streaming_features_with_edge_cases_are_compacted_in_one_pass(
    spark, tmp_path, written_plans
):
    table = Features(spark, str(tmp_path))
    for batch in (FEED + HOT_KEY_DELIVERIES, [], ODD):
        table.update(create_df(spark, batch, DELIVERIES_SCHEMA))
    table.result.compact_if_due()
    compaction_plan = written_plans["features"]
    assert "FileScan" in compaction_plan and "InMemoryTableScan" not in compaction_plan
    assert (
        compaction_plan.count("Exchange") == 1
        and "rangepartitioning" not in compaction_plan
    )
    expected_df = compute_bar_features(
        current_bars(
            create_df(spark, FEED + HOT_KEY_DELIVERIES + ODD, DELIVERIES_SCHEMA)
        )
    )
    assert_same_rows(table.read(), expected_df)


def test_streaming_features_scan_batch_twice_and_retain_only_closes_of_older_bars(
    spark, tmp_path
):
    feed = generate_random_feed(["A"], [day(n) for n in range(230)])
    batch_df, rows_read = with_read_counter(create_df(spark, feed, DELIVERIES_SCHEMA))
    Features(spark, str(tmp_path)).update(batch_df)
    assert rows_read.value <= 2 * len(feed)
    tails_df = read_table(spark, f"{tmp_path}/tails")
    non_null_counts = [
        f"size(array_compact(tail.{name})) AS {name}" for name in ("close", "open")
    ]
    assert_same_rows(tails_df.selectExpr(*non_null_counts), [(210, 11)])


def test_refresh_with_edge_cases_does_not_count_stored_tables(
    spark, tmp_path, monkeypatch
):
    table_dir = f"{tmp_path}/features"
    count_calls = []
    refresh(create_df(spark, FEED, DELIVERIES_SCHEMA), table_dir)
    feed_df = create_df(spark, FEED * 2 + ODD, DELIVERIES_SCHEMA)
    original_count = type(feed_df).count
    with monkeypatch.context() as patch:
        patch.setattr(
            type(feed_df),
            "count",
            lambda df: count_calls.append(df.columns) or original_count(df),
        )
        changes_df = refresh(feed_df, table_dir)
    assert not [columns for columns in count_calls if "trade_date" in columns]
    deleted_keys = [("A", day(3)), ("A", day(4)), ("B", day(4)), ("B", day(5))]
    assert_same_rows(
        changes_df.filter("change = 'delete'").select("ticker", "trade_date"),
        deleted_keys,
    )
    assert refresh(feed_df, table_dir).isEmpty()
    assert_same_rows(
        read_table(spark, table_dir), compute_bar_features(current_bars(feed_df))
    )
