"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.runtime import materialized, shuffle_partitions

SLICE_COLUMN = "slice_no"


def first_rows(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark plans this as a window group limit: each task keeps at most ``top_n`` rows per group
    before the shuffle, so a large group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``order_by`` values."""
    return first_rows(
        df, key_cols, [F.desc(name) for name in order_by], 1, "recency"
    ).drop("recency")


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into roughly equal ranges of ``order_by``, numbered in ``SLICE_COLUMN``.

    Each range gets its own partition, so windows and aggregations by ``SLICE_COLUMN`` are balanced
    and need no further shuffle. Range boundaries are sampled and can differ between executions,
    so materialize the result before reusing it.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), SLICE_COLUMN
    )


def exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of the window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col_name).over(preceding_window), F.lit(0))


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Column | str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` (exclusive running sum) and ``<col>_total`` (group total) per column.

    ``order_by`` must be unique within a group. Each range partition computes local running sums,
    offset by the totals of the preceding partitions. No window processes more than one
    partition's rows, or one summary row per partition.
    """
    partition_key = [*groups, SLICE_COLUMN]
    local_window = Window.partitionBy(partition_key).orderBy(order_by)
    local_sums = {
        f"{name}_before": exclusive_running_sum(name, local_window)
        for name in count_cols
    }
    partitioned = materialized(
        range_partition(df, [*groups, order_by]).withColumns(local_sums)
    )

    group_window = Window.partitionBy(*groups)
    partition_sums = partitioned.groupBy(partition_key).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = partition_sums.select(
        *partition_key,
        *[
            exclusive_running_sum(name, group_window.orderBy(SLICE_COLUMN)).alias(
                f"{name}_start"
            )
            for name in count_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols],
    )
    running_sums = {
        f"{n}_before": F.col(f"{n}_start") + F.col(f"{n}_before") for n in count_cols
    }
    # Materialize the offsets so Spark knows their size and can broadcast them if they are small.
    joined = partitioned.join(materialized(offsets), partition_key)
    return joined.withColumns(running_sums).drop(
        SLICE_COLUMN, *[f"{name}_start" for name in count_cols]
    )
