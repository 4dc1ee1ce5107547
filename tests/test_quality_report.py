import re

from candlewick import runtime
from candlewick.plans.feed.queries import bar_quality_report
from candlewick.plans.sql import duckdb_sql
from tests.builders import Delivery, day, write_market
from tests.comparison import assert_matches_sql


def test_shuffle_partitions_scale_with_delivery_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "_MOST_ROWS_A_TASK", 10)
    rows = [Delivery(n, ["A", "A", "B", None][n % 4], day(n % 3)) for n in range(100)]
    data_dir = write_market(tmp_path, daily_bars=rows + rows[-30:])
    report_df = bar_quality_report(spark, data_dir)
    report_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(.*trade_date.*, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == ["13", "13"]
    assert_matches_sql(report_df.toArrow(), duckdb_sql("bar_quality_report"), data_dir)
