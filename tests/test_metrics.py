import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import dashboard, market, metrics
from candlewick.plans.dashboard.queries import risk_probability_sample
from candlewick.plans.market.queries import approx_active_tickers, approx_risk_quantiles
from candlewick.plans.scores.queries import approx_roc_auc
from candlewick.plans.sql import duckdb_sql
from tests.builders import day, create_df
from tests.comparison import as_tuples, assert_same_rows, pairwise_auc, run_sql

LABELS_AND_SCORES = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (1, 0.4), (0, 0.2)]
BOTH_MARKETS = pytest.mark.parametrize("data", ["market", "awkward_market"])


def outcomes(spark, labels_and_scores):
    rows = [
        (target, probability, int(probability > 0.5))
        for target, probability in labels_and_scores
    ]
    return create_df(spark, rows, "target int, probability double, prediction int")


@pytest.mark.parametrize(
    ("scored", "expected"),
    [
        (LABELS_AND_SCORES, (6, 0.5, 0.6875)),
        ([row for row in LABELS_AND_SCORES if row[0]], (4, 0.5, 0.5)),
        ([], (0, None, 0.5)),
    ],
    ids=["both classes", "one class", "no rows"],
)
def test_summary_matches_hand_computed_values(spark, scored, expected):
    summary_df = metrics.summary(outcomes(spark, scored))
    assert_same_rows(summary_df.select("outcomes", "accuracy", "roc_auc"), [expected])


def test_classification_report_matches_hand_computed_values(spark):
    assert_same_rows(
        metrics.classification_report(outcomes(spark, LABELS_AND_SCORES)),
        [
            ("0", 1 / 3, 0.5, 0.4, 2),
            ("1", 2 / 3, 0.5, 4 / 7, 4),
            ("accuracy", None, None, 0.5, 6),
            ("macro avg", 0.5, 0.5, 17 / 35, 6),
            ("weighted avg", 5 / 9, 0.5, 18 / 35, 6),
        ],
    )


def test_exact_and_approx_auc_distinguish_nearly_equal_scores(spark, like_a_cluster):
    rng = random.Random(4)
    targets = [rng.randint(0, 1) for _ in range(6000)]
    scores = [0.5 + 1e-12 * rng.gauss(target, 1) for target in targets]
    outcomes_df = outcomes(spark, zip(targets, scores))
    exact_auc = pairwise_auc(targets, scores)
    assert metrics.summary(outcomes_df).first().roc_auc == pytest.approx(
        exact_auc, abs=1e-12
    )
    assert metrics.estimate_auc(outcomes_df, []).first().roc_auc == pytest.approx(
        exact_auc, abs=0.0024
    )


@BOTH_MARKETS
def test_approx_auc_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    settled_pdf = run_sql(duckdb_sql("settled_scores"), data_dir).to_pandas(
        date_as_object=False
    )
    groups = settled_pdf.groupby(["model_name", settled_pdf["trade_date"].dt.year])
    estimates = approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for model, year, positives, negatives, estimate in estimates:
        group = groups.get_group((model, year))
        assert (positives, negatives) == (
            group["target"].sum(),
            (1 - group["target"]).sum(),
        )
        exact_auc = pairwise_auc(group["target"], group["probability"])
        assert estimate == pytest.approx(
            exact_auc, abs=0.0024 if positives and negatives else 0
        )


@BOTH_MARKETS
def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    scores_by_month = defaultdict(list)
    for row in (
        run_sql(duckdb_sql("drop_incomplete"), data_dir)
        .sort_by("risk_score")
        .to_pylist()
    ):
        scores_by_month[row["trade_date"].replace(day=1)].append(row["risk_score"])
    estimates = approx_risk_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        product(scores_by_month, (50, 90, 99))
    )
    for month, percentile, count, score in estimates:
        scores = scores_by_month[month]
        tolerance = 0.0005 * count + 1
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        assert count == len(scores) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@BOTH_MARKETS
def test_approx_ticker_counts_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tickers_by_period = defaultdict(set)
    for row in run_sql(duckdb_sql("keyed_deliveries"), data_dir).to_pylist():
        for period in (f"{row['trade_date']:%Y-%m}", f"{row['trade_date']:%Y}", "all"):
            if (row["volume"] or 0) > 0:
                tickers_by_period[period].add(row["ticker"])
    exact_counts = {
        period: len(tickers) for period, tickers in tickers_by_period.items()
    }
    assert dict(approx_active_tickers(spark, data_dir).collect()) == pytest.approx(
        exact_counts, rel=0.03
    )


@pytest.mark.parametrize("tickers", [0, 3_000, 200_000])
def test_approx_ticker_count_is_within_tolerance_and_independent_of_row_order(
    spark, tickers
):
    constant_columns = {"trade_date": F.lit(day(1)), "volume": F.lit(1)}
    feed_df = (
        spark.range(tickers)
        .select(F.hex("id").alias("ticker"))
        .withColumns(constant_columns)
    )
    variants = [
        feed_df.union(feed_df),
        feed_df.coalesce(1),
        feed_df.coalesce(1).sortWithinPartitions("ticker"),
    ]
    estimates = {
        dict(market.estimate_active_tickers(df).collect())["all"] for df in variants
    }
    assert list(estimates) == [pytest.approx(tickers, rel=0.03)]


@BOTH_MARKETS
def test_scatter_sample_is_representative_and_deterministic(request, spark, data):
    data_dir = request.getfixturevalue(data)
    all_points = run_sql(duckdb_sql("prediction_table"), data_dir)
    sampled_points = risk_probability_sample(spark, data_dir).toArrow()
    point_columns = sampled_points.column_names[:-1]
    distinct_points = set(as_tuples(sampled_points.select(point_columns)))
    assert len(distinct_points) == len(sampled_points)
    assert distinct_points <= set(as_tuples(all_points.select(point_columns)))

    samples = sampled_points.to_pandas().groupby(["model_name", "prediction"])
    for key, group in all_points.to_pandas().groupby(["model_name", "prediction"]):
        sample = samples.get_group(key)
        assert len(sample) == min(500, len(group)) and set(sample["group_points"]) == {
            len(group)
        }
        for column in ("risk_score", "probability", "trade_date"):
            sample_cdf = np.sort(sample[column]).searchsorted(group[column]) / len(
                sample
            )
            group_cdf = np.sort(group[column]).searchsorted(group[column]) / len(group)
            assert np.abs(sample_cdf - group_cdf).max() <= 0.12

    repartitioned_df = spark.createDataFrame(all_points).repartition(3)
    assert_same_rows(dashboard.scatter_sample(repartitioned_df), sampled_points)
