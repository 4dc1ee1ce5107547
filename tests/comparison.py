"""Compare results row by row, ignoring order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.plans.inputs import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the market tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            table_path = Path(data_dir, f"{name}.parquet")
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(file_glob)).create_view(name)
        return conn.sql(query).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert a == b or _values_match(a, b), f"found {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def pairwise_auc(targets: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as 0.5."""
    targets = np.array(list(targets))
    scores = np.array(list(scores))
    positives = scores[targets == 1]
    negatives = scores[targets == 0]
    if not len(positives) or not len(negatives):
        return 0.5
    return float(
        np.mean(
            [np.mean(p > negatives) + np.mean(p == negatives) / 2 for p in positives]
        )
    )
