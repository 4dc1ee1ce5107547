"""Prepare feature data for model training."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlewick.schemas import BAR_KEY, MODEL_INPUTS

log = logging.getLogger(__name__)

# MLlib rejects nulls, so they are replaced with a value outside the range of any flag or volume.
MISSING_SENTINEL = -1.0

# The number of training tasks scales with the row count, to make full use of a large cluster.
ROWS_PER_TASK = 100_000
_MIN_ROWS_PER_TASK = 2_500


def available_inputs(
    features: DataFrame, requested: Sequence[str] = MODEL_INPUTS
) -> list[str]:
    """Return the requested columns that exist, in the requested order. Warn about missing ones."""
    for name in requested:
        if name not in features.columns:
            log.warning("the feature table has no column %r; going on without it", name)
    inputs = [name for name in requested if name in features.columns]
    if not inputs:
        raise ValueError(f"the feature table has none of the columns {list(requested)}")
    return inputs


def build_design_matrix(
    features: DataFrame, requested: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return each row's key, ``feature_names``, ``features`` array (nulls preserved) and label."""
    inputs = available_inputs(features, requested)
    return features.select(
        *BAR_KEY,
        F.lit(inputs).alias("feature_names"),
        F.array([F.col(name).cast("double") for name in inputs]).alias("features"),
        "target",
    )


def encoded(name: str) -> Column:
    """Cast a feature column to double and replace nulls with ``MISSING_SENTINEL``."""
    return F.coalesce(F.col(name).cast("double"), F.lit(MISSING_SENTINEL))


def scaling_stats(column: Column) -> Column:
    """Aggregate a column into a struct of its ``mean`` and population ``stddev``."""
    # Floating-point error can give a constant column a standard deviation just above zero.
    stddev = F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)
    return F.struct(F.avg(column).alias("mean"), stddev.alias("stddev"))


def standardise(column: Column, stats: Row) -> Column:
    """Return the z-score of ``column`` using its ``scaling_stats``, or 0 if it is constant."""
    return (column - stats.mean) / stats.stddev if stats.stddev else F.lit(0.0)


def repartition_deterministically(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort within partitions by ``key_cols`` alone, which must form a unique key.

    MLlib seeds its random sampling per partition. With deterministic partitioning, the same rows
    produce the same model on any cluster, and a partition lost mid-fit is recomputed identically.
    """
    min_partitions = min(8, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    num_partitions = max(1, min_partitions, math.ceil(row_count / rows_per_task))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
