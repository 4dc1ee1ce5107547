"""Test that every query with reference DuckDB SQL returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from candlewick.plans.catalog import all_queries
from candlewick.plans.sql import duckdb_sql, has_sql
from tests.comparison import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries in a thread pool, as each leaves most cores idle on small tables."""

    def run_query(name: str, ansi: bool, data_dir: str) -> pa.Table:
        return QUERIES[name](sessions[ansi], data_dir).toArrow()

    sessions = {ansi: spark.newSession() for ansi in (True, False)}
    for ansi, session in sessions.items():
        session.conf.set("spark.sql.ansi.enabled", ansi)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], case["ansi"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("data", "ansi"), [("small_market", False), ("awkward_market", True)]
)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, data, ansi):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(results[name, data].result(), duckdb_sql(name), data_dir)
