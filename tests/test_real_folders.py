"""Test jobs against real folders: reruns, crash recovery and handling of unrelated files."""

import os
from datetime import datetime

import pytest

from candlewick import cli
from candlewick.jobs import conversion, features, prices, statements
from candlewick.schemas import DELIVERIES_SCHEMA, TEXT_FILES_SCHEMA
from candlewick.sources import publishing
from candlewick.streaming import feeds
from candlewick.streaming.files import FileFeatures
from candlewick.streaming.watched_folder import WatchedFolder
from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    create_df,
    make_price_file,
    make_price_workbook,
    make_statement_file,
    make_statement_rows,
    write_folder,
    write_rows,
)
from tests.comparison import assert_same_rows
from tests.stops import stopping_before

NAMES = ["A", "_U", ".NSEI", "NSE:B", "old/C"]


def make_edge_case_files(suffix: str, content: str | bytes) -> dict:
    empty_files = {f"{name}{suffix}": content[:0] for name in ("EMPTY", "old/EMPTY")}
    return (
        {f"{name}{suffix}": content for name in NAMES}
        | empty_files
        | {"notes.txt": content}
    )


PRICE_FILES = make_edge_case_files("_technicals.csv", make_price_file([1, 2, 3, 4, 5]))
WORKBOOKS = make_edge_case_files("_technicals.xlsx", make_price_workbook([1]))
STATEMENT_FILES = make_edge_case_files(
    ".csv", make_statement_file(make_statement_rows(1.0))
)


@pytest.mark.parametrize(
    ("job", "table", "files"),
    [
        (features.build_from_files, "price_files", PRICE_FILES),
        (prices.load_workbook_bars, "workbooks", WORKBOOKS),
        (statements.load_statements, "statement_files", STATEMENT_FILES),
        (statements.check_statement_files, "statement_files", STATEMENT_FILES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_folder_and_packed_parquet_inputs_produce_same_rows(
    spark, tmp_path, job, table, files
):
    write_rows(tmp_path / "packed.parquet", table, make_file_rows(files))
    folder_result_df = job(
        spark, write_folder(tmp_path / "in", files), f"{tmp_path}/real"
    )
    assert folder_result_df.count() >= 4
    assert_same_rows(
        folder_result_df, job(spark, f"{tmp_path}/packed.parquet", f"{tmp_path}/packed")
    )
    rejected_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}_rejected") for name in ("real", "packed")
    ]
    assert_same_rows(*rejected_dfs)


def test_watched_folder_output_matches_batch_job(spark, tmp_path):
    redownloaded_files = {
        "A_technicals.csv": make_price_file([7, 6]),
        "EMPTY_technicals.csv": make_price_file([1, 2]),
        "_U_technicals.csv": "an error page",
    }
    input_dir = tmp_path / "prices"
    live_dir = f"{tmp_path}/live"
    for version, files in enumerate([PRICE_FILES, redownloaded_files], 1):
        write_folder(input_dir, files)
        os.utime(input_dir / "A_technicals.csv", (0, 1000 - version))
        with stopping_before(f"versions/_commits/00000000{version}"):
            cli.catch_up_files(spark, str(input_dir), live_dir)
        batch_df = features.build_from_files(spark, str(input_dir), f"{tmp_path}/batch")
        assert_same_rows(cli.catch_up_files(spark, str(input_dir), live_dir), batch_df)
        rejected_df = spark.read.parquet(f"{tmp_path}/batch_rejected")
        assert_same_rows(FileFeatures(spark, live_dir).rejected.read(), rejected_df)


def test_watched_folder_supports_continuous_polling(spark, tmp_path):
    input_dir = write_folder(tmp_path / "prices", {})
    watched_folder = WatchedFolder(spark, input_dir, f"{tmp_path}/landing")
    stream = watched_folder.stream()
    write_folder(tmp_path / "prices", {"A_technicals.csv": make_price_file([1, 2])})
    polling_query = watched_folder.keep_looking("1 hour")
    try:
        while not polling_query.lastProgress:
            polling_query.awaitTermination(0.2)
    finally:
        polling_query.stop()
    assert FileFeatures(spark, f"{tmp_path}/live").catch_up(stream).count() == 1


def test_older_download_does_not_overwrite_newer_one(spark, tmp_path):
    table = FileFeatures(spark, str(tmp_path))
    for year, closes in [(2025, [2, 1]), (2024, [1, 2, 3])]:
        file_row = ("A_technicals.csv", datetime(year, 1, 1), make_price_file(closes))
        table.update(create_df(spark, [file_row], TEXT_FILES_SCHEMA))
    assert_same_rows(table.read().select("close", "target"), [(2.0, 0)])


def test_files_with_same_timestamp_are_replayed_in_multiple_batches(spark, tmp_path):
    rows = [
        (f"{n}_technicals.csv", datetime(2025, 1, 1), make_price_file([1, 2]))
        for n in range(9)
    ]
    write_rows(tmp_path / "archive" / "all.parquet", "price_files", rows)
    archive_dir = f"{tmp_path}/archive"
    landing_dir = f"{tmp_path}/landing"
    table = FileFeatures(spark, f"{tmp_path}/live")
    features_df = table.catch_up(
        feeds.replay(spark, archive_dir, TEXT_FILES_SCHEMA, "modified_at", landing_dir)
    )
    assert (table.result.merges, features_df.count()) == (3, 9)


def test_conversion_archives_only_its_own_stale_files(spark, tmp_path):
    valid_workbooks = {
        f"{name}.xlsx": make_price_workbook([1]) for name in ("kept", "spoilt")
    }
    # Synthetic workbooks that cannot be parsed.
    corrupt_workbooks = {"spoilt.xlsx": b"no archive", "mine.xlsx": b"no archive"}
    output_dir = write_folder(tmp_path / "out", {"mine.csv": "by hand"})
    for files in (valid_workbooks, corrupt_workbooks):
        conversion.convert_workbooks(
            spark, write_folder(tmp_path / "in", files), output_dir
        )
    assert sorted(os.listdir(output_dir)) == ["kept.csv", "mine.csv"]
    assert [file.name for file in tmp_path.glob("out_runs/*/retired/*")] == [
        "spoilt.csv"
    ]


def test_export_after_crash_leaves_only_current_files(spark, tmp_path, monkeypatch):
    def export(*tickers: str) -> None:
        feed = [Delivery(n, ticker, day(n)) for ticker in tickers for n in (1, 2)]
        conversion.export_price_files(
            create_df(spark, feed, DELIVERIES_SCHEMA), f"{tmp_path}/export"
        )

    def move_and_abort(*args, move=publishing._move) -> None:
        move(*args)
        raise RuntimeError("stopped on purpose")

    export("FIRST", "ALWAYS")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publishing, "_move", move_and_abort)
        export("HALFWAY", "ALWAYS")
    export("ALWAYS")
    assert os.listdir(tmp_path / "export") == ["ALWAYS_technicals.csv"]
    features_df = features.build_from_files(
        spark, f"{tmp_path}/export", f"{tmp_path}/features"
    )
    assert_same_rows(features_df.select("ticker"), [("ALWAYS",)])
