"""Test that operators that split or salt skewed groups match naive reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from candlewick.operators.components import find_connected_components
from candlewick.operators.joins import compute_changeset, matching, salted_join
from candlewick.operators.ordering import with_running_totals
from candlewick.operators.revisions import build_revision_history
from candlewick.plans.dashboard.queries import dashboard_overview, dashboard_preview
from candlewick.plans.feed.queries import missing_trading_days
from candlewick.plans.market.queries import ticker_risk_profile, up_rate_by_risk_decile
from candlewick.plans.scores.queries import accuracy_and_auc, roc_curve
from candlewick.plans.sql import duckdb_sql
from candlewick.plans.statements.queries import duplicate_statements
from candlewick.schemas import DELIVERIES_SCHEMA
from tests.builders import Delivery, day, create_df
from tests.comparison import assert_matches_sql, assert_same_rows

SKEW_MITIGATED_QUERIES = [
    accuracy_and_auc,
    dashboard_overview,
    dashboard_preview,
    duplicate_statements,
    missing_trading_days,
    roc_curve,
    ticker_risk_profile,
    up_rate_by_risk_decile,
]


@pytest.mark.parametrize(
    "query", SKEW_MITIGATED_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_with_many_partitions(
    spark, like_a_cluster, awkward_market, query
):
    actual = query(spark, awkward_market).toArrow()
    assert_matches_sql(actual, duckdb_sql(query.__name__), awkward_market)


def test_running_totals_carry_across_partitions(spark, like_a_cluster):
    group_sizes = {"hot": 400, "cold": 3, "lone": 1}
    rows = [
        (group, n, n % 7) for group, size in group_sizes.items() for n in range(size)
    ]
    df = create_df(spark, rows, "name string, position int, weight int")

    def sum_weights(group: str, above_position: int = -1) -> int:
        return sum(w for g, n, w in rows if g == group and n > above_position)

    assert_same_rows(
        with_running_totals(df, ["name"], F.desc("position"), ["weight"]),
        [
            (group, n, w, sum_weights(group, n), sum_weights(group))
            for group, n, w in rows
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, like_a_cluster, how
):
    keys = ["hot"] * 2000 + ["cold", "unmatched", None]
    skewed_df = create_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, id int"
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, value int"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4000 / 3


@pytest.mark.parametrize("count", [0, 3, 500])
@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 0}], ids=str)
def test_matching_returns_same_rows_for_every_strategy(spark, count, options):
    rows = [(row_id, day(row_id // 2)) for row_id in range(1200)] + [(-1, None)]
    batch_df = create_df(
        spark, [[None], *[[day(n)] for n in range(count)]] * 2, "trade_date date"
    )
    matched_df = matching(batch_df, "trade_date", **options)(
        create_df(spark, rows, "id int, trade_date date")
    )
    assert_same_rows(matched_df, rows[: 2 * count])


@pytest.mark.parametrize(
    ("change_rate", "busy_from"), [(0, 50), (0.01, 50), (0.5, 50), (0.5, 1)]
)
def test_revision_history_of_bar_spanning_many_partitions(
    spark, like_a_cluster, change_rate, busy_from
):
    rng, rows, close = random.Random(11), [], 1.0
    tickers = (
        ["A"] * 5 + ["HOT"] * 300 + ["WARM"] * 90 + ["Z"] * 5 + [*map(str, range(101))]
    )
    for row_id, ticker in enumerate(tickers):
        close = rng.choice([1.0, 2.0, None]) if rng.random() < change_rate else close
        received_at = datetime(2024, 1, 1) + timedelta(minutes=row_id // 4)
        rows.append(Delivery(row_id, ticker, day(1), close, received_at=received_at))

    expected = []
    for ticker, history in groupby(rows, lambda row: row.ticker):
        version_starts = [
            next(run) for _, run in groupby(history, lambda row: row.close)
        ]
        for version_no, (row, next_row) in enumerate(
            pairwise([*version_starts, None]), 1
        ):
            expected.append(
                (ticker, version_no, row.row_id, next_row and next_row.received_at)
            )
    versions_df = build_revision_history(
        create_df(spark, rows + rows[::3], DELIVERIES_SCHEMA), busy_from
    )
    assert_same_rows(
        versions_df.select("ticker", "version_no", "row_id", "valid_to"), expected
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain_nodes = random.Random(2).sample(range(100, 160), 60)
    star_edges = [(299, leaf) for leaf in range(200, 250)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    roots_df = find_connected_components(create_df(spark, edges, "one int, other int"))
    expected = [(node, 100) for node in range(101, 160)] + [(2, 1), (3, 1)]
    assert_same_rows(
        roots_df, expected + [(node, 200) for node in [*range(201, 250), 299]]
    )


def test_changeset_treats_nulls_as_equal(spark):
    old_df = create_df(
        spark, [(1, None), (2, "a"), (3, None), (4, "b")], "id int, value string"
    )
    new_rows = [(1, None), (2, None), (3, "gone"), (4, "b"), (5, None), (6, "gone")]
    new_df = create_df(spark, new_rows, "id int, value string")
    changes_df = compute_changeset(
        old_df, new_df, ["id"], F.col("value").eqNullSafe("gone")
    ).select("id", "change")
    assert_same_rows(changes_df, [(2, "update"), (3, "delete"), (5, "insert")])
