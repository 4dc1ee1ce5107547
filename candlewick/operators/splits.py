"""Assign feature rows to training and test sets in a new ``split`` column."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_KEY

_HASH_BUCKETS = 1 << 32


def random_split(
    features: DataFrame, test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Randomly assign about ``test_fraction`` of the rows to 'test' and the rest to 'train'.

    Assignment uses a hash of the seed and the bar key. Unlike ``DataFrame.randomSplit``, it is
    deterministic regardless of partitioning or task retries.
    """
    normalized_hash = (
        F.pmod(F.xxhash64(F.lit(seed), *BAR_KEY), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    return features.withColumn(
        "split", F.when(normalized_hash < test_fraction, "test").otherwise("train")
    )


def time_split(features: DataFrame, cutoff: date) -> DataFrame:
    """Assign rows on or after ``cutoff`` to 'test' and rows labeled before it to 'train'.

    A ticker's last row before the cutoff takes its label from the test period, so it is marked
    'purged' to prevent leakage.
    """
    split = (
        F.when(F.col("trade_date") >= cutoff, "test")
        .when(F.col("next_date") < cutoff, "train")
        .otherwise("purged")
    )
    return features.withColumn("split", split)


def is_train() -> Column:
    """Return whether a row is in the training set."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return whether a row is in the test set."""
    return F.col("split") == "test"
