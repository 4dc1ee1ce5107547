import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from candlewick.jobs import conversion, features
from candlewick.jobs.prices import PriceHistory
from candlewick.plans.prices import queries
from candlewick.plans.sql import duckdb_sql
from candlewick.schemas import DELIVERIES_SCHEMA
from candlewick.sources import folders
from tests.builders import (
    Delivery,
    day,
    make_file_rows,
    create_df,
    make_price_file,
    make_price_workbook,
    write_folder,
    write_market,
)
from tests.comparison import assert_same_rows, run_sql
from tests.naive_sources import naive_bars


def test_read_text_files_preserves_exact_file_names(spark, tmp_path):
    names = [
        "a b+c%20&Ö[1]*?#.csv",
        "_under.csv",
        ".dot.csv",
        "co:lon.csv",
        "year=1/deep.csv",
    ]
    files = {name: f"text of {name}" for name in names} | {
        "empty.csv": "",
        "old/_empty": "",
    }
    input_dir = write_folder(tmp_path / "price files+Ö [2024]", files)
    modified_at = datetime(2024, 3, 10, 2, 30)
    for name in files:
        os.utime(
            Path(input_dir, name), (0, modified_at.replace(tzinfo=UTC).timestamp())
        )
    expected = [(name, modified_at, text) for name, text in files.items()]
    assert_same_rows(folders.read_text_files(spark, input_dir), expected)


def test_feature_job_overwrites_table_and_reports_rejected_files(
    spark, tmp_path, caplog
):
    files = {
        "A_technicals.csv": make_price_file([1, 2, 2, 1]),
        "B_technicals.csv": make_price_file([5, 6]),
        "EMPTY_technicals.csv": "",
        # Synthetic bytes that are not valid UTF-8.
        "BINARY_technicals.csv": b"\xff\xfe\x00",
        "notes.csv": make_price_file([1, 2]),
        "old/C_technicals.csv": make_price_file([1, 2]),
    }
    input_dir = write_folder(tmp_path / "prices", files)
    output_dir = tmp_path / "features"
    write_folder(tmp_path / "predictions", {"kept": "as it is"})
    for num_files in (3, 2):
        features_df = features.build_from_files(
            spark, input_dir, str(output_dir), files=num_files
        )
        assert len(list(output_dir.glob("*.parquet"))) == num_files
    assert_same_rows(
        features_df.select("ticker", "trade_date", "target", "bullish_ma"),
        [
            ("A", day(1), 1, 0),
            ("A", day(2), 0, 0),
            ("A", day(3), 0, 0),
            ("B", day(1), 1, 0),
        ],
    )
    assert dict(spark.read.parquet(f"{output_dir}_rejected").collect()) == {
        "EMPTY_technicals.csv": "bad_header",
        "BINARY_technicals.csv": "bad_header",
        "notes.csv": "bad_name",
    }
    assert "3 rejected" in caplog.text
    assert (tmp_path / "predictions" / "kept").read_text() == "as it is"


@pytest.mark.parametrize("data", ["small_market", "awkward_market"])
def test_feed_round_trips_through_exported_files(request, spark, data):
    data_dir = request.getfixturevalue(data)
    bars = (
        run_sql(duckdb_sql("bar_signals"), data_dir).sort_by("trade_date").to_pylist()
    )
    exported_df = queries.export_price_files(spark, data_dir)
    last_line_by_path, expected = {}, []
    for bar in bars:
        if bar["ticker"] and "/" not in bar["ticker"]:
            path = f"{bar['ticker']}_technicals.csv"
            last_line_by_path[path] = last_line_by_path.get(path, 3) + 1
            expected.append(
                (
                    path,
                    last_line_by_path[path],
                    *[bar[name] for name in exported_df.columns[2:]],
                )
            )
    assert_same_rows(exported_df, expected)


def test_export_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    conversion.export_price_files(
        create_df(spark, [Delivery(1, "GONE", day(1))], DELIVERIES_SCHEMA), export_dir
    )
    feed = [
        Delivery(1, "AAA", day(2), 0.1 + 0.2, 1e22, None, 5e-324),
        Delivery(2, "AAA", day(1)),
        Delivery(3, "A/B", day(1)),
    ]
    conversion.export_price_files(
        create_df(spark, feed, DELIVERIES_SCHEMA), export_dir, symbol_suffix=".ZQ"
    )

    export_path = Path(export_dir)
    assert os.listdir(export_path) == ["AAA_technicals.csv"]
    assert (export_path / "AAA_technicals.csv").read_text().splitlines() == [
        "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA",
        "Ticker,AAA.ZQ,AAA.ZQ,AAA.ZQ,AAA.ZQ,AAA.ZQ,,",
        "Date,,,,,,,",
        "2024-01-01,11.0,12.0,9.0,10.0,100,,",
        "2024-01-02,0.30000000000000004,1.0E22,,4.9E-324,100,,",
    ]
    assert_same_rows(spark.read.parquet(f"{export_dir}_rejected"), [("A/B",)])


def test_merge_prefers_highest_priority_source(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        workbooks=make_file_rows({"A_technicals.xlsx": make_price_workbook([1, 1, 1])}),
        price_files=make_file_rows(
            {"A_technicals.csv": make_price_file([9, 2], 2) + f"{day(2)},2\n"}
        ),
        daily_bars=[
            Delivery(1, "A", day(3), close=None),
            Delivery(2, "a", day(3)),
            Delivery(3, "A", None),
        ],
    )
    merged_df = queries.merge_price_sources(spark, data_dir)
    assert_same_rows(
        merged_df.select("ticker", "trade_date", "close", "source", "source_count"),
        [
            ("A", day(1), 1.0, "workbook", 1),
            ("A", day(2), 2.0, "file", 2),
            ("A", day(3), None, "feed", 3),
            ("a", day(3), 11.0, "feed", 1),
        ],
    )
    source_counts_df = queries.union_sources(spark, data_dir).groupBy("source").count()
    assert dict(source_counts_df.collect()) == {"workbook": 3, "file": 3, "feed": 2}


def test_sample_source_merge_matches_reference_implementation(spark, market, tmp_path):
    expected = {}
    for source, bars in naive_bars(market, tmp_path).items():
        for key, values in bars.items():
            source_count = expected[key][-1] if key in expected else 0
            expected[key] = (*key, *values, source, source_count + 1)
    assert_same_rows(queries.merge_price_sources(spark, market), expected.values())


def test_sources_can_be_merged_repeatedly_in_any_order(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    for source, close in [
        ("file", 1.0),
        ("workbook", 2.0),
        ("file", 3.0),
        ("workbook", 2.0),
    ]:
        history.merge(
            **{
                source: create_df(
                    spark, [Delivery(1, "A", day(1), close)], DELIVERIES_SCHEMA
                )
            }
        )
    assert_same_rows(
        history.read().select("close", "source", "source_count"), [(3.0, "file", 2)]
    )
