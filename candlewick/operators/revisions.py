"""Bar revision history with a validity interval for each version (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import ARRIVAL_ORDER, clean_deliveries
from candlewick.operators.ordering import (
    SLICE_COLUMN,
    range_partition,
    exclusive_running_sum,
)
from candlewick.runtime import materialized
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS

_HISTORY_COLUMNS = [
    *BAR_KEY,
    "version_no",
    "row_id",
    "figures.*",
    "valid_from",
    "valid_to",
]
# Identifies a segment: one bar's deliveries within one range partition.
_BAR_SLICE_KEY = [*BAR_KEY, SLICE_COLUMN]
_MOST_LISTED_TICKERS = 100


def build_revision_history(
    deliveries: DataFrame, skew_threshold: int = 20_000
) -> DataFrame:
    """Return one row per bar version, with ``version_no``, ``valid_from`` and ``valid_to``.

    A delivery creates a version only if its values differ from the previous delivery, so
    unchanged redeliveries are ignored. The current version has a null ``valid_to``.

    A frequently polled bar can have any number of deliveries. Tickers with at least
    ``skew_threshold`` deliveries are therefore range-partitioned, versioned per partition, and
    adjusted where a bar spans a partition boundary. If many tickers are skewed, all tickers are
    processed this way.
    """
    cleaned = clean_deliveries(deliveries)
    ticker_counts = cleaned.groupBy("ticker").count()
    skewed_tickers = ticker_counts.filter(F.col("count") >= skew_threshold).take(
        _MOST_LISTED_TICKERS + 1
    )
    if len(skewed_tickers) > _MOST_LISTED_TICKERS:
        return _build_range_partitioned_history(cleaned)
    is_skewed = F.col("ticker").isin([row.ticker for row in skewed_tickers])
    history = _versions(cleaned.filter(~is_skewed), BAR_KEY).select(_HISTORY_COLUMNS)
    return (
        history.unionByName(_build_range_partitioned_history(cleaned.filter(is_skewed)))
        if skewed_tickers
        else history
    )


def _versions(deliveries: DataFrame, key_cols: list[str]) -> DataFrame:
    arrival_window = Window.partitionBy(key_cols).orderBy(ARRIVAL_ORDER)
    bar_values = F.col("figures")
    return (
        deliveries.withColumn("figures", F.struct(BAR_VALUE_COLUMNS))
        .withColumn(
            "resent", bar_values.eqNullSafe(F.lag(bar_values).over(arrival_window))
        )
        .filter(~F.col("resent"))
        .select(
            *key_cols,
            "row_id",
            "figures",
            F.row_number().over(arrival_window).alias("version_no"),
            F.col("received_at").alias("valid_from"),
            F.lead("received_at").over(arrival_window).alias("valid_to"),
        )
    )


def _build_range_partitioned_history(deliveries: DataFrame) -> DataFrame:
    # Deduplicate first because range partitioning cannot spread identical rows across partitions.
    partitioned = range_partition(deliveries.distinct(), [*BAR_KEY, *ARRIVAL_ORDER])
    versions = materialized(_versions(partitioned, _BAR_SLICE_KEY))
    adjusted_cols = {
        "version_no": (F.col("version_no") + F.zeroifnull("shift")).cast("int"),
        "valid_to": F.coalesce("valid_to", "next_start"),
    }
    return (
        versions.join(
            F.broadcast(_compute_boundary_adjustments(versions)), _BAR_SLICE_KEY, "left"
        )
        .filter((F.col("version_no") > 1) | ~F.col("continues").eqNullSafe(True))
        .withColumns(adjusted_cols)
        .select(_HISTORY_COLUMNS)
    )


def _compute_boundary_adjustments(versions: DataFrame) -> DataFrame:
    """Compute version adjustments for bars that may span a partition boundary.

    Only a partition's first and last bar can do so, giving at most two rows per partition.
    ``continues`` is true if the segment's first version duplicates the previous segment's last
    version. ``shift`` is the offset to add to its version numbers, and ``next_start`` is the
    ``valid_to`` of its last version.
    """
    bar_key = F.struct(BAR_KEY)
    boundary_bars = (
        versions.groupBy(SLICE_COLUMN)
        .agg(F.array(F.min(bar_key), F.max(bar_key)).alias("ends"))
        .select(SLICE_COLUMN, F.inline("ends"))
    )
    segments = (
        versions.join(F.broadcast(boundary_bars), _BAR_SLICE_KEY, "left_semi")
        .groupBy(_BAR_SLICE_KEY)
        .agg(
            F.count("*").alias("found"),
            F.min_by("figures", "version_no").alias("opening"),
            F.max_by("figures", "version_no").alias("closing"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("second_start"),
        )
    )
    segment_window = Window.partitionBy(BAR_KEY).orderBy(SLICE_COLUMN)
    later_segments_window = segment_window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = F.col("continues")
    first_change_at = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return (
        segments.withColumn(
            "continues", F.equal_null(F.lag("closing").over(segment_window), "opening")
        )
        .withColumn("started", F.col("found") - is_continuation.cast("int"))
        .select(
            *_BAR_SLICE_KEY,
            "continues",
            (
                exclusive_running_sum("started", segment_window)
                - is_continuation.cast("int")
            ).alias("shift"),
            F.min(first_change_at).over(later_segments_window).alias("next_start"),
        )
    )
