"""Bar storage for incremental ingestion, limiting work to the data that new bars can affect."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import (
    ARRIVAL_ORDER,
    current_bars,
    deduplicate_skewed_tickers,
    compute_ticker_stats,
)
from candlewick.operators.features import ticker_window
from candlewick.operators.joins import broadcast_if_small, matching
from candlewick.operators.ordering import get_latest_per_key
from candlewick.runtime import task_count
from candlewick.schemas import (
    AVERAGE_PERIODS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DELIVERIES_SCHEMA,
    build_schema,
)
from candlewick.sources.merged_table import MergedTable

_BAR = ["trade_date", *ARRIVAL_ORDER, *BAR_VALUE_COLUMNS]
# Number of most recent bars whose corrections, like new bars, require only the tail.
_RECENT_BARS = 10


class BarHistory:
    """Store each ticker's current bars, plus a single "tail" row holding its most recent bars.

    Downstream computations may look one bar ahead and ``lookback`` bars back, so in-order bars
    require only the tail. The full history is read only for tickers that receive an older bar.
    Each tail also tracks the ticker's number of stored bar ``versions``, used to size that work.

    ``looked_back_at`` lists the columns required from earlier bars. Other columns may be null in
    rows that are two or more bars before a ticker's earliest incoming bar.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback: int = max(AVERAGE_PERIODS),
        looked_back_at: Sequence[str] = tuple(_BAR),
    ):
        self._lookback = lookback
        self._fading = [
            name for name in _BAR if name not in ("trade_date", *looked_back_at)
        ]
        self._bars = MergedTable(
            spark, f"{folder}/bars", DELIVERIES_SCHEMA, BAR_KEY, current_bars
        )
        tails_schema = (
            f"ticker string, tail array<struct<{build_schema(_BAR)}>>, versions bigint"
        )
        self._tails = MergedTable(spark, f"{folder}/tails", tails_schema, ["ticker"])

    def take_in(self, deliveries: DataFrame) -> DataFrame:
        """Upsert deliveries and return their bars together with the surrounding bars.

        Each ticker gets a contiguous range from at least ``lookback`` bars before its earliest
        incoming bar to its latest bar. ``is_new`` flags bars whose current version comes from this
        batch, including deliveries replayed after a restart.
        """
        with self.taking_in(deliveries) as bars_df:
            return bars_df.select("*")

    @contextmanager
    def taking_in(self, deliveries: DataFrame) -> Iterator[DataFrame]:
        """Like ``take_in``, but keep the bars cached and partitioned by ticker within the context.

        The bar upsert, the tail update and the caller's computations then share a single shuffle.
        """
        self._tails.compact_if_due()
        batch_metrics = Observation()
        history_metrics = Observation()
        batch_aggs = [
            F.count("*").alias("tickers"),
            F.sum("deliveries").alias("deliveries"),
        ]
        tickers_df = broadcast_if_small(
            compute_ticker_stats(deliveries).observe(batch_metrics, *batch_aggs)
        )
        ticker_count = batch_metrics.get["tickers"]
        delivery_count = batch_metrics.get["deliveries"]
        tails_df = self._tails.read(matching(tickers_df, "ticker", stored=True)).join(
            tickers_df, "ticker"
        )

        tail_length = self._lookback + _RECENT_BARS
        prior_dates = F.filter("tail.trade_date", lambda day: day < F.col("first_date"))
        needs_history = (F.size("tail.trade_date") == tail_length) & (
            F.size(prior_dates) < self._lookback
        )
        tail_stats_df = tails_df.select(
            "ticker", "versions", needs_history.alias("late")
        )
        history_row_count = F.sum(F.when(F.col("late"), F.col("versions"))).alias(
            "rows"
        )
        tail_stats_df = broadcast_if_small(
            tail_stats_df.observe(history_metrics, history_row_count)
        )
        history_df = matching(tail_stats_df.filter("late"), "ticker", stored=True)(
            self._bars.versions()
        )
        existing_df = (
            tails_df.filter(~needs_history)
            .select("ticker", F.inline("tail"))
            .unionByName(history_df)
        )
        candidate_dfs = [
            df.select("ticker", F.lit(is_new).alias("is_new"), *_BAR)
            for df, is_new in [
                (existing_df, False),
                (deduplicate_skewed_tickers(deliveries, tickers_df), True),
            ]
        ]
        max_rows = (
            (delivery_count or 0)
            + ticker_count * tail_length
            + (history_metrics.get["rows"] or 0)
        )
        num_partitions = task_count(deliveries.sparkSession, max_rows)
        combined_df = (
            candidate_dfs[0]
            .union(candidate_dfs[1])
            .repartition(num_partitions, "ticker")
        )
        bars_df = get_latest_per_key(
            combined_df, BAR_KEY, [*ARRIVAL_ORDER, "is_new"]
        ).persist()
        try:
            self._bars.merge(bars_df.filter("is_new"), as_given=True)
            self._store_tails(
                self._tails_of(bars_df, tail_length, tail_stats_df),
                tickers_df,
                ticker_count,
            )
            yield bars_df
        finally:
            bars_df.unpersist()

    def _tails_of(
        self, bars_df: DataFrame, tail_length: int, tail_stats_df: DataFrame
    ) -> DataFrame:
        """Build each ticker's tail. A short tail serves as the full history, so nothing is nulled."""
        full_window = ticker_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "bars": F.count("*").over(full_window),
            "news": F.count_if("is_new").over(full_window),
            "position": F.row_number().over(ticker_window()),
        }
        age_in_bars = F.col("bars") - F.col("position")
        keep_all_values = (F.col("bars") < tail_length) | (age_in_bars <= _RECENT_BARS)
        version_count = F.greatest("bars", F.col("versions") + F.col("news"))
        return (
            bars_df.withColumns(window_cols)
            .filter(age_in_bars < tail_length)
            .withColumns(
                {name: F.when(keep_all_values, F.col(name)) for name in self._fading}
            )
            .groupBy("ticker", "bars", "news")
            .agg(F.collect_list(F.struct(_BAR)).alias("tail"))
            .join(tail_stats_df, "ticker", "left")
            .select("ticker", "tail", version_count.alias("versions"))
        )

    def _store_tails(
        self, tails_df: DataFrame, tickers_df: DataFrame, ticker_count: int
    ) -> None:
        """Upsert the tails, or rewrite the table if many changed, to avoid a compaction shuffle."""
        if 4 * ticker_count < self._tails.versions().count():
            self._tails.merge(tails_df)
        else:
            unchanged_df = self._tails.read(
                lambda df: df.join(tickers_df, "ticker", "left_anti")
            )
            self._tails.replace(tails_df.union(unchanged_df))
