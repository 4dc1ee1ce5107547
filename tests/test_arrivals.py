from candlewick.schemas import DELIVERIES_SCHEMA
from candlewick.sources.arrivals import unseen_deliveries
from candlewick.sources.merged_table import MergedTable
from tests.builders import day, create_df, generate_random_feed, write_rows
from tests.comparison import assert_same_rows


def test_entirely_new_feed_is_read_directly_from_source_files(spark, tmp_path):
    write_rows(
        tmp_path / "feed.parquet",
        "daily_bars",
        generate_random_feed(["A"], [day(1), day(2)]),
    )
    feed_df = spark.read.schema(DELIVERIES_SCHEMA).parquet(f"{tmp_path}/feed.parquet")
    with unseen_deliveries(feed_df, f"{tmp_path}/arrivals") as unseen_df:
        assert unseen_df.inputFiles() == feed_df.inputFiles()
        assert_same_rows(unseen_df, feed_df)
    with unseen_deliveries(feed_df, f"{tmp_path}/arrivals") as unseen_df:
        assert unseen_df.isEmpty()


def test_replayed_deliveries_are_recorded_without_a_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = MergedTable._write
    monkeypatch.setattr(
        MergedTable,
        "_write",
        lambda table, df: df.explain() or original_write(table, df),
    )
    *initial_rows, new_row = generate_random_feed(["A", "B"], [day(1), day(2)])
    with unseen_deliveries(
        create_df(spark, initial_rows * 2, DELIVERIES_SCHEMA), str(tmp_path)
    ) as unseen_df:
        assert unseen_df.count() == 6
    assert "Exchange" not in capsys.readouterr().out
    with unseen_deliveries(
        create_df(spark, [*initial_rows * 3, new_row], DELIVERIES_SCHEMA), str(tmp_path)
    ) as unseen_df:
        assert_same_rows(unseen_df.select("row_id"), [(new_row.row_id,)])
