"""Join utilities: salted joins, semi-join filters, size-aware broadcasts and changesets."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candlewick.runtime import materialized, shuffle_partitions

_MAX_IN_LIST_VALUES = 200
# For longer IN lists, Parquet predicate pushdown uses only the min and max values to skip pages.
_VALUES_PER_IN_LIST = 10
# Approximate per-row broadcast overhead, in addition to the value itself.
_ROW_OVERHEAD_BYTES = 32


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, using salting to handle hot keys in ``skewed_df``.

    Each key's rows are distributed across shuffle partitions by the hash of ``spread_by``. Rows
    of ``lookup_df`` are replicated only to the salts that occur for their key, so rare keys add
    no overhead. ``skewed_df`` is read twice.
    """
    num_salts = 4 * shuffle_partitions(skewed_df.sparkSession)
    salted = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    replicated = (
        salted.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def matching(
    batch: DataFrame, column: str, broadcast_bytes: int = 32 << 20, stored: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose ``column`` matches a non-null value in ``batch``.

    Small value sets become a pushdown predicate, so scans can skip pages. Larger sets are
    materialized, then broadcast if they fit in ``broadcast_bytes`` or else used in a salted join.
    Set ``stored`` to reuse a batch that is already materialized with one row per value.
    """
    values = batch.select(column).dropna()
    values = values if stored else values.distinct()
    # Collect as strings to avoid time zone conversion of timestamps.
    value_str = F.col(column).cast("string")
    collected = values.select(value_str).take(_MAX_IN_LIST_VALUES + 1)
    if len(collected) <= _MAX_IN_LIST_VALUES:
        value_type = values.schema[column].dataType
        literals = [F.lit(value).cast(value_type) for (value,) in collected]
        offsets = range(0, len(literals), _VALUES_PER_IN_LIST)
        predicates = [
            F.col(column).isin(literals[i : i + _VALUES_PER_IN_LIST]) for i in offsets
        ]
        return lambda df: df.filter(reduce(operator.or_, predicates, F.lit(False)))
    values = values if stored else materialized(values)
    if (
        values.agg(F.sum(F.octet_length(value_str) + _ROW_OVERHEAD_BYTES)).first()[0]
        <= broadcast_bytes
    ):
        return lambda df: df.join(F.broadcast(values), column, "left_semi").select(
            df.columns
        )
    return lambda df: salted_join(df, values, [column], spread_by="*").select(
        df.columns
    )


def broadcast_if_small(df: DataFrame, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Materialize ``df`` and hint a broadcast if its estimated size fits in ``broadcast_bytes``."""
    row_str = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    observation = Observation()
    size_bytes = F.zeroifnull(F.sum(F.octet_length(row_str) + _ROW_OVERHEAD_BYTES))
    stored = materialized(df.observe(observation, size_bytes.alias("size")))
    return (
        F.broadcast(stored)
        if observation.get["size"] <= broadcast_bytes
        else stored.hint("merge")
    )


def compute_changeset(
    stored: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    delete_condition: Column,
) -> DataFrame:
    """Compute the changes that merging ``updates`` into the ``stored`` table would make.

    Returns the key columns, ``change`` ('insert', 'update' or 'delete'), the new values (null for
    a delete) and ``before``, a struct of the old values. Value comparisons are null-safe.
    """
    values = F.struct([name for name in stored.columns if name not in key_cols])
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        updates.select(*key_cols, F.when(~delete_condition, values).alias("after"))
        .join(stored.select(*key_cols, values.alias("before")), list(key_cols), "left")
        .filter(~before.eqNullSafe(after))
        .select(*key_cols, change_type.alias("change"), "after.*", "before")
    )
