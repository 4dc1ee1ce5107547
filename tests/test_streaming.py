"""Test that streaming tables recover from mid-batch failures and handle out-of-order rows."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.jobs.training import fit_and_save
from candlewick.models.forest import ForestSettings
from candlewick.operators.features import with_signals
from candlewick.plans import inputs
from candlewick.plans.sql import duckdb_sql
from candlewick.plans.streams.queries import stream_latest_bars, stream_predictions
from candlewick.schemas import (
    DELIVERIES_SCHEMA,
    SCORE_DELIVERIES_SCHEMA,
    TEXT_FILES_SCHEMA,
)
from candlewick.streaming import bars, feeds
from candlewick.streaming.files import FileFeatures, StatementHistory
from candlewick.streaming.predictions import Predictions, ScoreOutcomes
from candlewick.streaming.watched_folder import WatchedFolder
from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    create_df,
    make_price_file,
    generate_random_feed,
    make_statement_file,
    make_statement_rows,
    write_folder,
    write_market,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import stopping_before


def stream_in_two_batches(spark, data_dir: str, table_name: str, landing_dir: Path):
    """Stream a table as two micro-batches: even-indexed rows, then odd-indexed rows."""
    table = pq.read_table(inputs.get_table_path(data_dir, table_name))
    (landing_dir / table_name).mkdir()
    for batch_id in range(2):
        pq.write_table(
            table[batch_id::2], landing_dir / table_name / f"{batch_id}.parquet"
        )
    return feeds.read_parquet_stream(
        spark,
        str(landing_dir / table_name),
        inputs.TABLES[table_name],
        files_per_batch=1,
    )


@pytest.mark.parametrize(
    ("live_table", "source", "last_written", "statement"),
    [
        (bars.CurrentBars, "daily_bars", "bars", "upsert_bars"),
        (bars.Board, "daily_bars", "board", "stream_latest_bars"),
        (bars.RiskAlerts, "daily_bars", "alerts", "stream_risk_alerts"),
        (bars.FeedHealth, "daily_bars", "hours", "stream_feed_health"),
        (bars.MarketRisk, "daily_bars", "days", "stream_market_risk"),
        (bars.Features, "daily_bars", "features", "stream_features"),
        (StatementHistory, "statement_files", "figures", "upsert_statements"),
        (ScoreOutcomes, "daily_bars", "counts", "stream_score_outcomes"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_after_interruption(
    spark, awkward_market, tmp_path, live_table, source, last_written, statement
):
    stream_df = stream_in_two_batches(spark, awkward_market, source, tmp_path)
    if live_table is ScoreOutcomes:
        scores_df = stream_in_two_batches(
            spark, awkward_market, "model_scores", tmp_path
        )
        stream_df = ScoreOutcomes.both_feeds(stream_df, scores_df)

    def run_stream():
        return live_table(spark, str(tmp_path / "live")).catch_up(stream_df)

    with stopping_before(f"{last_written}/_commits/000000002"):
        run_stream()
    assert_matches_sql(run_stream().toArrow(), duckdb_sql(statement), awkward_market)


@pytest.mark.parametrize(
    ("live_table", "statement"),
    [
        (bars.Features, "stream_features"),
        (bars.MarketRisk, "stream_market_risk"),
        (ScoreOutcomes, "stream_score_outcomes"),
    ],
)
def test_corrections_propagate_to_all_dependent_rows(
    spark, tmp_path, live_table, statement
):
    history = generate_random_feed(["A", "B"], [day(10 * n) for n in range(240)])
    late_bar = history.pop(21)
    bars_to_correct = [history[10], *history[-2:]]
    corrections = [
        row._replace(row_id=-row.row_id, close=None, open=None)
        for row in bars_to_correct
    ]
    updates = [
        row._replace(received_at=datetime(2040, 1, 1))
        for row in [late_bar, *corrections]
    ]
    scores = [
        (bar.row_id, "m", *bar[1:3], 0.9, bar.received_at)
        for bar in [*history, late_bar]
    ]
    data_dir = write_market(
        tmp_path / "all", daily_bars=history + updates, model_scores=scores
    )

    table = live_table(spark, str(tmp_path / "live"))
    for deliveries, new_scores in [(history, scores), (updates, [])]:
        batch_df = create_df(spark, deliveries, DELIVERIES_SCHEMA)
        if live_table is ScoreOutcomes:
            batch_df = ScoreOutcomes.both_feeds(
                batch_df, create_df(spark, new_scores, SCORE_DELIVERIES_SCHEMA)
            )
        table.update(batch_df)
    assert_matches_sql(table.read().toArrow(), duckdb_sql(statement), data_dir)


def test_null_key_deliveries_are_quarantined_once(spark, tmp_path):
    null_key_rows = [Delivery(1, None, day(1)), Delivery(2, "A", None)]
    table = bars.CurrentBars(spark, str(tmp_path))
    for _ in range(2):
        table.update(create_df(spark, null_key_rows * 2, DELIVERIES_SCHEMA))
    assert_same_rows(table.quarantine.read(), null_key_rows)
    assert table.read().isEmpty()


def test_reloading_statement_is_idempotent(spark, tmp_path):
    files_df = create_df(
        spark,
        make_file_rows({"A.csv": make_statement_file(make_statement_rows(1.0))}),
        TEXT_FILES_SCHEMA,
    )
    history = StatementHistory(spark, str(tmp_path))
    for _ in range(2):
        history.update(files_df)
    assert_same_rows(
        history.read().groupBy("versions", "restated").count(), [(1, False, 370)]
    )


def test_watched_folder_ingests_each_price_file_once(spark, tmp_path):
    source_dir = tmp_path / "prices"
    table_dir = str(tmp_path / "live")
    file_batches = [
        {
            "A B_technicals.csv": make_price_file([1, 2]),
            "BAD_technicals.csv": "no header",
        },
        {
            "C_technicals.csv": make_price_file([2, 1]),
            "old/D_technicals.csv": make_price_file([2, 1]),
        },
    ]
    for files in file_batches:
        stream_df = WatchedFolder(
            spark, write_folder(source_dir, files), f"{table_dir}/landing"
        ).stream()
        stored_df = FileFeatures(spark, table_dir).catch_up(stream_df)
    assert_same_rows(stored_df.select("ticker", "target"), [("A B", 1), ("C", 0)])
    rejected_df = FileFeatures(spark, table_dir).rejected.read()
    assert_same_rows(rejected_df, [("BAD_technicals.csv", "bad_header")])

    FileFeatures(spark, table_dir).update(
        create_df(spark, make_file_rows(file_batches[1]), TEXT_FILES_SCHEMA)
    )
    assert FileFeatures(spark, table_dir).read().count() == 2


def test_running_query_processes_new_deliveries(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    alerts = bars.RiskAlerts(spark, str(tmp_path / "live"), threshold=50)
    query = alerts.follow(
        feeds.read_parquet_stream(spark, f"{tmp_path}/feed", DELIVERIES_SCHEMA),
        "100 milliseconds",
    )
    try:
        rows = [Delivery(1, "CALM", day(1)), Delivery(2, "WILD", day(1), high=20.0)]
        write_rows(tmp_path / "new.parquet", "daily_bars", rows)
        (tmp_path / "feed" / "new.parquet").hardlink_to(tmp_path / "new.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(alerts.read().select("ticker"), [("WILD",)])


@pytest.mark.parametrize("archive_files", [1, 4])
def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path, archive_files):
    rows = generate_random_feed(["A"], [day(n) for n in range(40)])
    for file_index in range(archive_files):
        file = tmp_path / "archive" / f"{file_index}.parquet"
        write_rows(file, "daily_bars", rows[file_index::archive_files])
    stream_df = feeds.replay(
        spark, f"{tmp_path}/archive", DELIVERIES_SCHEMA, "row_id", f"{tmp_path}/landing"
    )
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) >= 3 and all(batches)
    assert_same_rows([row for batch in batches for row in batch], rows)


def test_partitioned_feed_preserves_partition_column(spark, tmp_path):
    feed_df = create_df(
        spark, generate_random_feed(["A", "B", "C"], [day(1)]), DELIVERIES_SCHEMA
    )
    feed_df.write.parquet(f"{tmp_path}/daily_bars.parquet", partitionBy="ticker")
    assert_same_rows(
        inputs.deliveries(spark, str(tmp_path)).select(feed_df.columns), feed_df
    )
    latest_bars_df = stream_latest_bars(spark, str(tmp_path))
    assert_same_rows(
        latest_bars_df.select("ticker", "close"), feed_df.select("ticker", "close")
    )


def test_streaming_predictions_match_batch_predictions(spark, awkward_market, tmp_path):
    final_bars_df = inputs.bars(spark, awkward_market)
    model_path = str(tmp_path / "model")
    forest = fit_and_save(
        final_bars_df, model_path, ForestSettings(trees=3, max_depth=4)
    )
    stream_df = stream_in_two_batches(spark, awkward_market, "daily_bars", tmp_path)

    def run_stream():
        return Predictions(spark, str(tmp_path), model_path, day(3)).catch_up(stream_df)

    with stopping_before("predictions/_commits/000000002"):
        run_stream()
    stored_df = run_stream()
    scorable_df = with_signals(final_bars_df).dropna(subset="risk_score")
    since_go_live_df = scorable_df.filter(F.col("trade_date") >= day(3))
    assert_same_rows(
        stored_df, forest.score(since_go_live_df).select(stored_df.columns)
    )


@pytest.mark.parametrize(("go_live", "rows"), [(day(81), 20), (date(2020, 1, 1), 0)])
def test_prediction_stream_requires_training_rows(spark, tmp_path, go_live, rows):
    feed = generate_random_feed(["A"], [day(n) for n in range(1, 101)])
    data_dir = write_market(tmp_path, daily_bars=feed)
    predictions = stream_predictions(spark, data_dir, go_live).collect()
    assert len(predictions) == rows
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)
