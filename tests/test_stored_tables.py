from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlewick.jobs import features
from candlewick.operators.bars import current_bars
from candlewick.schemas import DELIVERIES_SCHEMA
from candlewick.sources import merged_table
from candlewick.sources.merged_table import MergedTable
from candlewick.sources.tables import read_table, read_table_or_empty, replace_table
from tests.builders import day, create_df, generate_random_feed, write_folder
from tests.comparison import assert_same_rows
from tests.stops import stopping_before

SCHEMA = "id int, value string"


def open_table(spark, table_dir: Path) -> MergedTable:
    return MergedTable(spark, str(table_dir), SCHEMA, ["id"])


def upsert(spark, table: MergedTable, *rows: tuple) -> None:
    table.merge(
        create_df(spark, rows, SCHEMA), delete=F.col("value").eqNullSafe("gone")
    )


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


def test_reading_missing_table_raises_or_returns_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "none"))
    assert read_table_or_empty(spark, str(tmp_path / "none"), SCHEMA).collect() == []


def test_jobs_refuse_to_overwrite_non_table_directory(spark, tmp_path, feeds):
    output_dir = write_folder(tmp_path, {"A_technicals.csv": "input"})
    for job in (features.build_from_feed, features.refresh):
        with pytest.raises(FileExistsError):
            job(feeds[0], output_dir)
    with pytest.raises(FileExistsError):
        features.backfill_year(feeds[0], output_dir, 2024)
    assert [file.name for file in tmp_path.iterdir()] == ["A_technicals.csv"]


def test_merge_inserts_updates_and_deletes_without_rewriting_files(spark, tmp_path):
    upsert(spark, open_table(spark, tmp_path), (1, "a"), (2, "b"), (4, "c"))
    initial_files = list_data_files(tmp_path)
    upsert(
        spark,
        open_table(spark, tmp_path),
        (2, None),
        (3, "d"),
        (4, "gone"),
        (5, "gone"),
    )
    assert_same_rows(read_table(spark, str(tmp_path)), [(1, "a"), (2, None), (3, "d")])
    assert list_data_files(tmp_path) > initial_files


@pytest.mark.parametrize("first_rows", [0, 20_000])
def test_repeated_merges_keep_directory_count_bounded(
    spark, tmp_path, monkeypatch, first_rows
):
    monkeypatch.setattr(merged_table, "MOST_FOLDERS", 3)
    table = open_table(spark, tmp_path)
    expected = dict.fromkeys(range(first_rows), "first")
    upsert(spark, table, *expected.items())
    initial_files = list_data_files(tmp_path)
    for i in range(10):
        snapshot_df = table.read()
        snapshot_rows = list(expected.items())
        upsert(spark, table, (i % 4, str(i)), ((i + 1) % 4, "gone"))
        expected[i % 4] = str(i)
        expected.pop((i + 1) % 4, None)
        assert_same_rows(snapshot_df, snapshot_rows)
    assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("slot-*"))) <= 5
    assert (initial_files <= list_data_files(tmp_path)) == (first_rows > 0)


def test_compaction_is_deferred_until_threshold_is_reached(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for ids, num_dirs in [
        (range(20_000), 1),
        (range(3), 2),
        (range(15_000, 30_000), 1),
    ]:
        upsert(spark, table, *[(row_id, str(row_id)) for row_id in ids])
        table.compact_if_due()
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) == num_dirs
        )
    assert table.read().count() == 30_000


def test_read_table_rejects_table_with_custom_combine_function(spark, tmp_path):
    upsert(
        spark,
        MergedTable(spark, str(tmp_path), SCHEMA, ["id"], lambda df: df),
        (1, "a"),
    )
    with pytest.raises(ValueError, match="combine"):
        read_table(spark, str(tmp_path))


def test_uncommitted_merge_is_not_visible_to_readers(spark, tmp_path):
    with stopping_before("_commits"):
        upsert(spark, open_table(spark, tmp_path), (31, "lost"))
    assert read_table_or_empty(spark, str(tmp_path), SCHEMA).collect() == []
    upsert(spark, open_table(spark, tmp_path), (1, "a"))
    with stopping_before("_commits"):
        upsert(spark, open_table(spark, tmp_path), (1, "lost"), (21, "lost"))
    assert_same_rows(open_table(spark, tmp_path).read(), [(1, "a")])
    upsert(spark, open_table(spark, tmp_path), (2, "b"), (22, "c"))
    assert_same_rows(
        open_table(spark, tmp_path).read(), [(1, "a"), (2, "b"), (22, "c")]
    )


def test_stale_writer_fails_without_corrupting_table(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    upsert(spark, first_writer, (1, "a"))
    with pytest.raises(FileExistsError):
        upsert(spark, stale_writer, (2, "b"))
    assert_same_rows(open_table(spark, tmp_path).read(), [(1, "a")])


@pytest.fixture
def feeds(spark):
    """Return a feed spanning a year boundary, before and after corrections and a late bar."""
    *history, late_bar = generate_random_feed(
        ["A", "B"], [day(n) for n in range(-220, 30)]
    )
    arrival = {"received_at": datetime(2025, 1, 1)}
    updates = [
        late_bar._replace(**arrival),
        history[20]._replace(row_id=1001, close=900.0, **arrival),
        history[470]._replace(row_id=1002, close=None, **arrival),
    ]
    return create_df(spark, history, DELIVERIES_SCHEMA), create_df(
        spark, history + updates, DELIVERIES_SCHEMA
    )


def test_refresh_matches_full_rebuild_after_interruption(spark, tmp_path, feeds):
    initial_df, updated_df = feeds
    table_dir = str(tmp_path / "features")
    features.refresh(initial_df, table_dir)
    with stopping_before("features/_commits"):
        features.refresh(updated_df, table_dir)
    assert_same_rows(
        read_table(spark, table_dir),
        features.compute_bar_features(current_bars(initial_df)),
    )

    change_types = {
        row.change for row in features.refresh(updated_df, table_dir).collect()
    }
    assert change_types == {"insert", "update", "delete", "averages"}
    assert features.refresh(updated_df, table_dir).isEmpty()
    assert_same_rows(
        read_table(spark, table_dir),
        features.compute_bar_features(current_bars(updated_df)),
    )


def test_backfill_overwrites_only_target_year_partition(spark, tmp_path, feeds):
    initial_df, updated_df = feeds
    features.build_from_feed(initial_df, str(tmp_path))
    files_2023 = set(tmp_path.rglob("year=2023/*.parquet"))
    for _ in range(2):
        features.backfill_year(updated_df, str(tmp_path), 2024)

    in_2024 = F.col("trade_date") >= date(2024, 1, 1)
    before_df, after_df = (
        features.compute_bar_features(current_bars(feed_df)) for feed_df in feeds
    )
    stored_df = read_table(spark, str(tmp_path))
    assert_same_rows(
        stored_df, before_df.filter(~in_2024).union(after_df.filter(in_2024))
    )
    assert files_2023 and set(tmp_path.rglob("year=2023/*.parquet")) == files_2023


def test_backfill_deletes_rows_missing_from_source(spark, tmp_path, feeds):
    expected_df = features.build_from_feed(feeds[0], str(tmp_path)).filter(
        "year(trade_date) = 2023"
    )
    feed_2023_df = feeds[0].filter("year(trade_date) = 2023")
    assert features.backfill_year(feed_2023_df, str(tmp_path), 2024).isEmpty()
    assert_same_rows(read_table(spark, str(tmp_path)), expected_df)


def test_refresh_ingests_deliveries_with_out_of_order_timestamps(spark, tmp_path):
    feed = generate_random_feed(["A", "B"], [day(n) for n in range(30)])
    table_dir = f"{tmp_path}/features"
    late_bar = feed.pop(11)
    future_bar = feed.pop()
    on_time_bar = feed.pop()
    features.build_from_feed(create_df(spark, feed, DELIVERIES_SCHEMA), table_dir)
    for delivery in [
        future_bar._replace(received_at=datetime(2999, 1, 1)),
        on_time_bar,
        late_bar,
    ]:
        feed.append(delivery)
        feed_df = create_df(spark, feed, DELIVERIES_SCHEMA)
        assert not features.refresh(feed_df, table_dir).isEmpty()
        assert_same_rows(
            read_table(spark, table_dir),
            features.compute_bar_features(current_bars(feed_df)),
        )


def test_refresh_reprocesses_deliveries_after_rebuild_from_older_feed(
    spark, tmp_path, feeds
):
    initial_df, updated_df = feeds
    features.refresh(updated_df, f"{tmp_path}/features")
    features.build_from_feed(initial_df, f"{tmp_path}/features")
    features.refresh(updated_df, f"{tmp_path}/features")
    stored_df = read_table(spark, f"{tmp_path}/features")
    assert_same_rows(stored_df, features.compute_bar_features(current_bars(updated_df)))


def test_failed_write_leaves_previous_table_or_no_table(spark, tmp_path, feeds):
    failing_df = (
        feeds[0]
        .repartition(2)
        .withColumn("volume", F.raise_error("broken").cast("bigint"))
    )
    initial_rows = features.build_from_feed(feeds[0], f"{tmp_path}/feed").collect()
    replace_table(feeds[0], f"{tmp_path}/plain")
    for write_fn, table_name in [
        (features.build_from_feed, "feed"),
        (replace_table, "plain"),
    ]:
        with pytest.raises(Exception, match="broken"):
            write_fn(failing_df, f"{tmp_path}/{table_name}")
    assert_same_rows(read_table(spark, f"{tmp_path}/feed"), initial_rows)
    assert read_table_or_empty(spark, f"{tmp_path}/plain", SCHEMA).collect() == []
