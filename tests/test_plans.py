"""Test the physical plan properties that scalability depends on."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from candlewick import runtime
from candlewick.jobs.features import compute_bar_features, file_features
from candlewick.models.ticker_forests import score_later_rows
from candlewick.operators.statements import unpivot_statements
from candlewick.plans import inputs
from candlewick.plans.dashboard.queries import risk_probability_sample
from candlewick.plans.features.queries import features_as_of, next_close
from candlewick.plans.feed.queries import bar_quality_report
from candlewick.plans.market.queries import riskiest_tickers
from candlewick.plans.scores.queries import top_daily_picks
from candlewick.plans.statements.queries import bars_with_fundamentals
from candlewick.sources import price_files, statement_files
from candlewick.sources.task_files import read_contents, write_contents
from candlewick.sources.xlsx import read_sheets


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_feed_features_partially_deduplicate_before_first_shuffle(
    spark, small_market, plan_of
):
    plan = plan_of(compute_bar_features(inputs.bars(spark, small_market)))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 2)
    assert "row_number(), 1, Partial" in plan
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize("compute_averages", [False, True])
def test_file_features_shuffle_and_sort_once(
    spark, small_market, plan_of, compute_averages
):
    files_df = inputs.table(spark, small_market, "price_files")
    plan = plan_of(file_features(files_df, compute_averages))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 1, 1)
    assert plan.count("split(line") == 1
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    ("table", "read"),
    [
        (
            "price_files",
            lambda files_df: price_files.parse_bar_lines(
                price_files.split_lines(files_df)
            ),
        ),
        (
            "statement_files",
            lambda files_df: unpivot_statements(statement_files.statements(files_df)),
        ),
    ],
)
def test_loading_well_partitioned_files_adds_no_shuffle(
    spark, small_market, plan_of, table, read
):
    parallelism = spark.sparkContext.defaultParallelism
    df = read(inputs.table(spark, small_market, table).repartition(parallelism + 1))
    assert (
        count_plan_operators(plan_of(df), "Exchange") == 1
        and df.rdd.getNumPartitions() == parallelism + 1
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_market, plan_of):
    read_schema = re.search(
        "ReadSchema: (.*)", plan_of(next_close(spark, small_market))
    )[1]
    assert "close" in read_schema and not re.search("high|low|open|volume", read_schema)
    assert "LessThan(received_at" in plan_of(features_as_of(spark, small_market))


@pytest.mark.parametrize(
    ("query", "count"),
    [(riskiest_tickers, 5), (top_daily_picks, 5), (risk_probability_sample, 500)],
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, small_market, plan_of, query, count
):
    assert f"row_number(), {count}, Partial" in plan_of(query(spark, small_market))


def test_quality_report_scans_once(spark, small_market, plan_of):
    plan = plan_of(bar_quality_report(spark, small_market))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Window"),
    ) == (1, 0)


def test_as_of_join_is_an_equi_join(spark, small_market, plan_of):
    plan = plan_of(bars_with_fundamentals(spark, small_market))
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "task", [read_sheets, write_contents, read_contents, score_later_rows]
)
def test_python_tasks_unpickle_without_package_installed(task):
    unpickle_script = "import pickle, sys; sys.modules['candlewick'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task),
        check=True,
    )


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_cluster_session({}))
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_folder(session, "features").startswith(
        "hdfs:///shared/candlewick/"
    )
