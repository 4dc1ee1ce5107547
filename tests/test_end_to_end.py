"""End-to-end tests from raw input files to the dashboard, via the pipeline stages and the CLI."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from candlewick import cli
from candlewick.jobs import training
from candlewick.jobs.dashboard import BUILTIN_MODEL_NAME, Dashboard
from candlewick.jobs.stages import BatchPipeline
from candlewick.jobs.updating import UpdatePipeline
from candlewick.models.forest import ForestSettings
from candlewick.plans import inputs
from candlewick.plans.dashboard import queries as dashboard_queries
from candlewick.plans.features.queries import train_test_split
from candlewick.plans.models.queries import run_all_stages, update_and_retrain
from candlewick.plans.sql import duckdb_sql
from candlewick.schemas import DELIVERIES_SCHEMA, SELECTIONS_SCHEMA
from candlewick.sources.tables import read_table
from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    create_df,
    make_price_file,
    make_price_workbook,
    generate_random_feed,
    make_statement_file,
    make_statement_rows,
    write_folder,
    write_market,
    write_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import stopping_before

WORKBOOKS = {
    "A_technicals.xlsx": make_price_workbook([50] * 30),
    "B_technicals.xlsx": make_price_workbook([10]),
    # A deliberately corrupt workbook.
    "C_technicals.xlsx": b"no archive",
}
PRICE_FILES = {"A_technicals.csv": make_price_file([100] * 21, first_day=21)}
# A's first 20 bars come from the workbook and have a risk score of 4; the rest have a score of 2.
EXPECTED_OVERVIEW = [("A", 41, 40, 3.0), ("B", 1, 0, None)]


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    workbooks_dir = write_folder(tmp_path / "xlsx", WORKBOOKS)
    prices_dir = write_folder(tmp_path / "csv", PRICE_FILES)
    output_dir = tmp_path / "out"
    pipeline = BatchPipeline(
        spark,
        workbooks_dir,
        prices_dir,
        str(output_dir),
        ForestSettings(trees=3, max_depth=2),
    )

    def inject_failure(run) -> None:
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(training.TrainingRun, "log_report", inject_failure)
        pipeline.run()
    completed_mtimes = get_modification_times(
        output_dir / "converted"
    ) | get_modification_times(output_dir / "features")
    incomplete_mtimes = get_modification_times(output_dir / "predictions")
    overview_df = pipeline.run()
    assert (
        get_modification_times(output_dir / "converted")
        | get_modification_times(output_dir / "features")
        == completed_mtimes
    )
    assert get_modification_times(output_dir / "predictions") != incomplete_mtimes

    input_tables = {
        "workbooks": make_file_rows(WORKBOOKS),
        "price_files": make_file_rows(PRICE_FILES),
    }
    uninterrupted_df = run_all_stages(
        spark, write_market(tmp_path / "packed", **input_tables)
    )
    assert_same_rows(
        overview_df.drop("correct_rows"), uninterrupted_df.drop("correct_rows")
    )
    assert_same_rows(overview_df.drop("test_rows", "correct_rows"), EXPECTED_OVERVIEW)
    assert all(
        row.correct_rows <= row.test_rows <= row.feature_rows
        for row in uninterrupted_df.collect()
    )

    dashboard = Dashboard(
        spark, str(output_dir / "features"), str(output_dir / "predictions")
    )
    points_df = dashboard.risk_probability(
        create_df(spark, [(1, [], None)], SELECTIONS_SCHEMA)
    )
    test_rows = overview_df.filter("ticker = 'A'").first().test_rows
    assert_same_rows(
        points_df.groupBy("model_name").count(), [(BUILTIN_MODEL_NAME, test_rows)]
    )


def test_dashboard_is_empty_when_tables_are_missing(spark, tmp_path):
    dashboard = Dashboard(
        spark, str(tmp_path / "features"), str(tmp_path / "predictions")
    )
    selections_df = create_df(
        spark, [(1, None, None), (2, [], "A"), (3, ["A"], None)], SELECTIONS_SCHEMA
    )
    assert_same_rows(
        dashboard.overview(selections_df),
        [(selection_id, 0, None, None) for selection_id in (1, 2, 3)],
    )
    for view in (dashboard.preview, dashboard.trend, dashboard.risk_probability):
        assert view(selections_df).collect() == []


def test_row_counts_and_history_order(spark, awkward_market):
    split_counts = dict(
        train_test_split(spark, awkward_market).groupBy("split").count().collect()
    )
    filtered_count = len(run_sql(duckdb_sql("filter_tickers"), awkward_market))
    counts_df = dashboard_queries.row_count(spark, awkward_market)
    assert_same_rows(
        counts_df, [(sum(split_counts.values()), split_counts["train"], filtered_count)]
    )
    keys = [
        row[:2]
        for row in dashboard_queries.ticker_history(spark, awkward_market).collect()
    ]
    assert keys == sorted(keys)


def test_cli_runs_from_workbooks_to_overview(spark, tmp_path, capsys):
    csv_dir = f"{tmp_path}/csv"
    features_path = f"{tmp_path}/features"
    cli.main(["convert", write_folder(tmp_path / "xlsx", WORKBOOKS), csv_dir])
    cli.main(
        ["file-features", csv_dir, features_path, "--compute-averages", "--files", "1"]
    )
    cli.main(
        [
            "train",
            features_path,
            f"{tmp_path}/predictions",
            "--trees",
            "2",
            "--max-depth",
            "1",
        ]
    )
    assert "probability" in capsys.readouterr().out
    expected_outputs = {
        "A,B": "|29|4.0|4.00|",
        "": "|29|4.0|4.00|",
        "B": "|0|NULL|NULL|",
    }
    for tickers, expected in expected_outputs.items():
        cli.main(["overview", features_path, "--tickers", tickers])
        assert expected in capsys.readouterr().out.replace(" ", "")


def test_cli_features_from_export_match_features_from_feed(
    spark, small_market, tmp_path
):
    feed_path = inputs.get_table_path(small_market, "daily_bars")
    export_dir = f"{tmp_path}/export"
    cli.main(["export", feed_path, export_dir])
    cli.main(
        ["file-features", export_dir, f"{tmp_path}/from-files", "--compute-averages"]
    )
    cli.main(["feed-features", feed_path, f"{tmp_path}/from-feed"])
    assert_same_rows(
        *(
            read_table(spark, f"{tmp_path}/from-{source}")
            for source in ("files", "feed")
        )
    )


def test_cli_loads_statements(spark, tmp_path):
    files = {
        "M & M.csv": make_statement_file(make_statement_rows(1.0)),
        "Empty.csv": "",
    }
    cli.main(
        ["load-statements", write_folder(tmp_path / "in", files), f"{tmp_path}/out"]
    )
    statements_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(statements_df.groupBy("company").count(), [("M & M", 460)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out_rejected"), [("Empty.csv", "bad_header")]
    )


def test_cli_runs_query_by_name(spark, small_market, tmp_path):
    cli.main(["query", "monthly_bars", small_market, "--output", str(tmp_path)])
    expected = run_sql(duckdb_sql("monthly_bars"), small_market)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    with pytest.raises(SystemExit, match="choose from .*monthly_bars"):
        cli.main(["query", "weekly_bars", small_market])


def test_cli_catch_up_processes_new_feed_files(spark, tmp_path, capsys):
    for i, ticker in enumerate(["FIRST", "SECOND"]):
        rows = [Delivery(i, ticker, day(1))]
        write_rows(tmp_path / "feed" / f"{i}.parquet", "daily_bars", rows)
        cli.main(["catch-up", "board", f"{tmp_path}/feed", f"{tmp_path}/live"])
        stdout = capsys.readouterr().out
        assert "FIRST" in stdout and ticker in stdout


@pytest.mark.parametrize(
    ("command", "source", "options", "statement"),
    [
        ("check-prices", "price_files", [], "price_file_quarantine"),
        ("refresh-features", "daily_bars", [], "feature_table"),
        ("backfill-year", "daily_bars", ["2024"], "backfill_feature_year"),
    ],
)
def test_cli_writes_expected_table(
    spark, small_market, tmp_path, command, source, options, statement
):
    cli.main(
        [
            command,
            inputs.get_table_path(small_market, source),
            f"{tmp_path}/table",
            *options,
        ]
    )
    result_df = read_table(spark, f"{tmp_path}/table")
    assert_same_rows(result_df, run_sql(duckdb_sql(statement), small_market))


def test_cli_exposes_dashboard_views(spark, tmp_path, caplog):
    files = {
        f"{ticker}_technicals.csv": make_price_file(range(10, 70))
        for ticker in "ABCDEF"
    }
    prices_dir = write_folder(tmp_path / "in", files)
    features_path = f"{tmp_path}/features"
    predictions_path = f"{tmp_path}/predictions"
    cli.main(["file-features", prices_dir, features_path])
    assert cli.trend(spark, features_path, "B").dropna().count() == 59
    assert "has no sma_50 or sma_200" in caplog.text
    assert cli.scatter(spark, features_path, predictions_path).isEmpty()

    cli.main(["file-features", prices_dir, features_path, "--compute-averages"])
    cli.main(
        ["train", features_path, predictions_path, "--trees", "2", "--max-depth", "1"]
    )
    series_counts_df = (
        cli.trend(spark, features_path).dropna().groupBy("ticker", "series").count()
    )
    assert_same_rows(series_counts_df, [("A", "close", 59), ("A", "sma_50", 10)])
    preview_counts_df = (
        cli.preview(spark, features_path, "F,C").groupBy("ticker").count()
    )
    assert_same_rows(preview_counts_df, [("C", 59), ("F", 41)])
    points_df = cli.scatter(spark, features_path, predictions_path, defaults=True).drop(
        "model_name"
    )
    predictions_df = read_table(spark, predictions_path)
    assert_same_rows(
        points_df, predictions_df.filter("ticker < 'F'").select(points_df.columns)
    )


def test_dashboard_from_files_summarizes_each_selection(spark, tmp_path):
    files = {
        f"{ticker}_technicals.csv": make_price_file([100] * 61) for ticker in "ABCDEF"
    }
    selections = [
        (1, None, None),
        (2, [], "NEW"),
        (3, ["F", "F", None], None),
        (4, ["NEW"], "B"),
    ]
    data_dir = write_market(
        tmp_path, price_files=make_file_rows(files), selections=selections
    )
    rows = sorted(dashboard_queries.dashboard_from_files(spark, data_dir).collect())
    assert_same_rows(
        [row[:9] for row in rows],
        [
            (1, 300, 2.0, "B", day(40), "A", 60, 11, 0),
            (2, 360, 2.0, "B", day(40), "NEW", 0, 0, 0),
            (3, 60, 2.0, "F", day(60), "F", 60, 11, 0),
            (4, 0, None, None, None, "B", 60, 11, 0),
        ],
    )
    default_points, total_points, ticker_f_points, unknown_points = (
        row.scatter_points for row in rows
    )
    assert (
        total_points == default_points + ticker_f_points == pytest.approx(108, abs=30)
        and unknown_points == 0
    )
    assert {row.up_points for row in rows} == {0}


def test_update_pipeline_builds_refreshes_backfills_and_trains(spark, tmp_path):
    days = [date(2024, 11, 1) + timedelta(days=10 * step) for step in range(42)]
    feed = generate_random_feed(["A"], days) + [
        Delivery(101, "GONE", day(1)),
        Delivery(102, "GONE", day(2)),
        Delivery(
            103, "GONE", day(2), close=None, received_at=datetime(2025, 6, 30, 23)
        ),
    ]
    data_dir = write_market(tmp_path / "market", daily_bars=feed)
    closes = [bar.close for bar in feed[:42]]
    avg_risk = sum((bar.high - bar.low) / bar.open * 100 for bar in feed[:41]) / 41
    test_rows = train_test_split(spark, data_dir).filter("split = 'test'").count()
    up_days = sum(next_close > close for close, next_close in pairwise(closes))
    # Three of A's bars arrive in June and two in December.
    expected = [
        ("A", 36, 41, up_days, 0, avg_risk, test_rows),
        ("GONE", 1, 0, 0, 0, None, 0),
    ]
    assert_same_rows(update_and_retrain(spark, data_dir).drop("correct_rows"), expected)

    initial_df, full_df = (
        create_df(spark, rows, DELIVERIES_SCHEMA) for rows in (feed[5:-1], feed)
    )
    pipeline = UpdatePipeline(
        initial_df,
        full_df,
        2024,
        f"{tmp_path}/run",
        ForestSettings(trees=2, max_depth=1),
    )
    with stopping_before("features/_commits/000000002"):
        pipeline.run()
    assert read_table(spark, f"{tmp_path}/run/features").count() == 37
    assert_same_rows(pipeline.run().drop("correct_rows"), expected)
    assert cli.overview(spark, f"{tmp_path}/run/features").first().total_rows == 41
