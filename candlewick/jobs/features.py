"""Build and incrementally refresh the feature table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.prices import read_price_folder
from candlewick.operators.bars import partition_by_ticker, current_bars
from candlewick.operators.features import (
    feature_rows,
    feature_rows_from_averages,
    is_complete,
    compute_revised_signals,
    with_risk,
)
from candlewick.operators.joins import broadcast_if_small, compute_changeset, matching
from candlewick.runtime import setting, without_dictionaries
from candlewick.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BASIC_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    build_schema,
)
from candlewick.sources import price_files
from candlewick.sources.arrivals import unseen_deliveries
from candlewick.sources.bar_history import BarHistory
from candlewick.sources.merged_table import MergedTable
from candlewick.sources.tables import get_sibling_path, replace_table

# Unless disabled, a join on ticker and date reshuffles rows already partitioned by ticker.
_PARTITION_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def file_features(files: DataFrame, compute_averages: bool = False) -> DataFrame:
    """Compute features from price files, deriving the trend flag from their moving averages.

    A missing moving average column defaults to 0. Few files include the 200-bar average, which
    makes the flag uninformative; ``compute_averages`` computes missing averages and keeps all three.
    """
    bars = price_files.bars(files)
    if compute_averages:
        bars_with_averages = price_files.compute_absent_averages(bars)
        return feature_rows_from_averages(bars_with_averages).select(FEATURE_COLUMNS)
    bars_with_defaults = price_files.fill_absent_averages(bars)
    return feature_rows_from_averages(bars_with_defaults).select(BASIC_FEATURE_COLUMNS)


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Compute features from bars and select the feature table's columns."""
    return feature_rows(bars).select(FEATURE_COLUMNS)


def build_from_files(
    spark: SparkSession,
    price_folder: str,
    features_folder: str,
    compute_averages: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Overwrite the feature table with the ``file_features`` of a price folder.

    ``files`` sets the number of Parquet files.
    """
    files_df = read_price_folder(spark, price_folder, features_folder)
    return replace_table(
        file_features(files_df, compute_averages), features_folder, files
    )


def build_from_feed(
    deliveries: DataFrame, features_folder: str, files: int | None = None
) -> DataFrame:
    """Atomically overwrite the feature table with features from the feed's current bars.

    ``refresh`` and ``backfill_year`` update this table. ``files`` sets the file count per year.
    """
    table = _feed_features_table(deliveries.sparkSession, features_folder)
    features = compute_bar_features(current_bars(partition_by_ticker(deliveries)))
    with without_dictionaries(deliveries.sparkSession, BAR_VALUE_COLUMNS):
        table.replace(features.repartition(files) if files else features)
    return table.read()


def backfill_year(deliveries: DataFrame, features_folder: str, year: int) -> DataFrame:
    """Rebuild one year's partition, leaving the other years untouched, and return its rows.

    The year filter is applied after the window functions, because moving averages look back and
    labels look ahead across gaps of any length. Both use only the close, so the remaining value
    columns don't need to be shuffled for other years.
    """
    table = _feed_features_table(deliveries.sparkSession, features_folder)
    in_year = F.year("trade_date") == year
    masked_cols = {
        name: F.when(in_year, F.col(name))
        for name in BAR_VALUE_COLUMNS
        if name != "close"
    }
    table.replace_year(
        compute_bar_features(
            current_bars(partition_by_ticker(deliveries.withColumns(masked_cols)))
        ),
        year,
    )
    return table.last_merged()


def refresh(deliveries: DataFrame, features_folder: str) -> DataFrame:
    """Incrementally update the feature table from new deliveries, and return the changeset.

    Every new delivery is processed, regardless of its timestamp. Only affected rows are
    recomputed, and only changed rows are written. The first refresh after a build ingests the
    whole feed to initialize ``<features_folder>_state``. The table is created if it doesn't exist.
    If a refresh reprocesses every bar and changes at least a quarter of the rows, it rewrites the
    whole table, which is cheaper than merging and compacting.

    ``change`` is 'insert', 'delete', 'update', or 'averages' if only the moving averages changed.
    The changeset is saved to ``<features_folder>_changes`` before it is merged, so an interruption
    loses neither the change log nor the updates.
    """
    spark = deliveries.sparkSession
    table = _feed_features_table(spark, features_folder)
    state_path = (
        f"{get_sibling_path(features_folder, 'state')}/build-{table.last_replaced}"
    )
    with (
        unseen_deliveries(deliveries, f"{state_path}/arrivals") as new_deliveries,
        BarHistory(spark, state_path, looked_back_at=["close"]).taking_in(
            new_deliveries
        ) as bars,
    ):
        revised = compute_revised_signals(bars).select(FEATURE_COLUMNS)
        if not table.merges:
            table.merge(revised.filter(is_complete()))
            return table.read().withColumn("change", F.lit("insert"))
        changes_path = (
            f"{get_sibling_path(features_folder, 'changes')}/refresh={table.merges + 1}"
        )
        with setting(spark, _PARTITION_BY_ALL_KEYS, "false"):
            changes = replace_table(_detect_changes(table, revised), changes_path)
            all_new = bars.filter(~F.col("is_new")).isEmpty()
            needs_rewrite = all_new and _should_rewrite(table, revised, changes)
        if needs_rewrite:
            table.merge_covering(revised.filter(is_complete()))
        else:
            table.merge(changes, delete=F.col("change") == "delete")
            table.compact_if_due()
        return changes


def _feed_features_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(
        spark, folder, build_schema(FEATURE_COLUMNS), BAR_KEY, by_year="trade_date"
    )


def _should_rewrite(table: MergedTable, revised: DataFrame, changes: DataFrame) -> bool:
    """Check that the changes would trigger compaction and ``revised`` covers every existing key."""
    needs_compaction = 4 * changes.count() >= table.versions().count()
    return (
        needs_compaction and table.read().join(revised, BAR_KEY, "left_anti").isEmpty()
    )


def _detect_changes(table: MergedTable, revised: DataFrame) -> DataFrame:
    """Compare revised rows with existing rows, which are filtered before any shuffle.

    Years before the latest revised year are read only for tickers with revisions in those years.
    """
    date_bounds = [
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ]
    observation = Observation()
    max_year = F.max(F.trunc("last_date", "year")).alias("year")
    date_ranges = broadcast_if_small(
        revised.groupBy("ticker").agg(*date_bounds).observe(observation, max_year)
    )
    latest_year_start = observation.get["year"]
    is_recent = F.col("trade_date") >= latest_year_start
    filter_late_tickers = matching(
        date_ranges.filter(F.col("first_date") < latest_year_start),
        "ticker",
        stored=True,
    )

    def filter_to_revised_ranges(df: DataFrame) -> DataFrame:
        candidates = df.filter(is_recent).union(
            filter_late_tickers(df.filter(~is_recent))
        )
        in_range = F.col("trade_date").between(F.col("first_date"), F.col("last_date"))
        return (
            candidates.join(date_ranges, "ticker").filter(in_range).select(df.columns)
        )

    # These are derived from each row's own prices, so leave them out of the comparison's shuffle.
    risk_cols = ["risk_score", "volatility"]
    existing = table.read(filter_to_revised_ranges).drop(*risk_cols)
    core_cols = [*BAR_VALUE_COLUMNS, "target", "bullish_ma"]
    core_unchanged = F.struct(core_cols) == F.struct(
        [F.col(f"before.{name}") for name in core_cols]
    )
    change_type = (
        F.when(core_unchanged, "averages").otherwise(F.col("change")).alias("change")
    )
    changes = compute_changeset(existing, revised, BAR_KEY, ~is_complete())
    return with_risk(changes).select(*FEATURE_COLUMNS, change_type)
