"""Streaming tables for random forest predictions and external models' confusion counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlewick.models.forest import DirectionForest
from candlewick.operators import metrics, scores
from candlewick.operators.bars import ARRIVAL_ORDER
from candlewick.operators.features import with_label, with_revision_flags, with_signals
from candlewick.operators.joins import matching
from candlewick.runtime import run_concurrently, materialized, read_once
from candlewick.schemas import (
    BAR_KEY,
    MODEL_INPUTS,
    SCORE_DELIVERIES_SCHEMA,
    build_schema,
)
from candlewick.sources.bar_history import BarHistory
from candlewick.streaming.live_table import LiveTable, with_ticker_bucket

_MODEL_DAY_KEY = ["model_name", "trade_date"]
_BUCKET_KEY = ["trade_date", "cell", "model_name"]
# Each bucket belongs to a single day, so bucket and ticker uniquely identify a bar.
_BUCKET_TICKER_KEY = ["cell", "ticker"]
# Labels depend only on closing prices, so these columns are neither read nor stored.
_UNUSED_COLUMN_TYPES = {
    "high": "double",
    "low": "double",
    "open": "double",
    "volume": "bigint",
}


class Predictions(LiveTable):
    """Predictions from the saved forest for each bar with a risk score, from ``first_date`` on.

    A bar is rescored when it, or any bar in its moving average windows, is corrected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str, first_date: date
    ):
        super().__init__(spark, folder)
        self._history = BarHistory(spark, folder)
        self._forest = DirectionForest.load(spark, model_folder)
        self._first_date = first_date
        columns = [*BAR_KEY, *MODEL_INPUTS, "prediction", "probability"]
        self.result = self._table("predictions", build_schema(columns), BAR_KEY)

    def update(self, batch_df: DataFrame) -> None:
        is_revised = F.col("averages_revised") & (
            F.col("trade_date") >= self._first_date
        )
        with self._history.taking_in(batch_df) as bars_df:
            revised_df = with_revision_flags(with_signals(bars_df)).filter(is_revised)
            if self._forest.model:
                self.result.merge(
                    self._forest.score(revised_df), delete=F.isnull("risk_score")
                )


class ScoreOutcomes(LiveTable):
    """Confusion matrix counts per external model and trading day.

    Consumes the stream from ``both_feeds``. A score may arrive before or after the bars that
    determine its label, so both scores and labels are stored, and a bucket is recomputed whenever
    either changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        score_key = [*_BUCKET_TICKER_KEY, "model_name"]
        labels_schema = f"cell bigint, {build_schema([*BAR_KEY, 'target'])}"
        scores_schema = f"cell bigint, {SCORE_DELIVERIES_SCHEMA}"
        counts_schema = ", ".join(
            [
                build_schema(_MODEL_DAY_KEY),
                *(f"{n} bigint" for n in metrics.CONFUSION_CELLS),
            ]
        )
        self._history = BarHistory(spark, folder, lookback=1)
        self._labels = self._table("labels", labels_schema, _BUCKET_TICKER_KEY)
        self._scores = self._table(
            "scores",
            scores_schema,
            score_key,
            lambda df: scores.get_latest_deliveries(df, score_key),
        )
        self._cells = self._table("cells", f"cell bigint, {counts_schema}", _BUCKET_KEY)
        self.result = self._table("counts", counts_schema, _MODEL_DAY_KEY)

    @staticmethod
    def both_feeds(bars_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Union the bar and score streams so that they share a single checkpoint."""
        return bars_df.unionByName(scores_df, allowMissingColumns=True)

    def update(self, batch_df: DataFrame) -> None:
        merge_tasks = [
            lambda: self._update_labels(batch_df.dropna(subset="row_id")),
            lambda: self._scores.merge(
                with_ticker_bucket(batch_df.dropna(subset="score_id"))
            ),
        ]
        run_concurrently(self.spark, merge_tasks)
        changed_dfs = [
            table.last_merged().select("cell") for table in (self._labels, self._scores)
        ]
        bucket_filter = matching(
            materialized(DataFrame.union(*changed_dfs).distinct()), "cell", stored=True
        )

        def filter_and_repartition(df: DataFrame) -> DataFrame:
            """Repartition changed buckets so deduplication and the join share a shuffle and sort."""
            return bucket_filter(df).repartition(*_BUCKET_TICKER_KEY)

        # Invalid and unlabeled scores aren't counted, but are kept so emptied buckets reset to zero.
        predictions_df = scores.with_prediction(
            self._scores.read(filter_and_repartition)
        )
        outcomes_df = predictions_df.join(
            self._labels.read(filter_and_repartition).drop("trade_date"),
            _BUCKET_TICKER_KEY,
            "left",
        )
        self._cells.merge(metrics.confusion_counts(outcomes_df, _BUCKET_KEY))

        date_filter = matching(self._cells.last_merged(), "trade_date")
        sum_exprs = [F.sum(name).alias(name) for name in metrics.CONFUSION_CELLS]
        counts_df = (
            self._cells.read(date_filter).groupBy(_MODEL_DAY_KEY).agg(*sum_exprs)
        )
        self.result.merge(counts_df, delete=F.greatest(*metrics.CONFUSION_CELLS) == 0)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super()._writer(stream_df.drop(*_UNUSED_COLUMN_TYPES))

    def _update_labels(self, deliveries_df: DataFrame) -> None:
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in _UNUSED_COLUMN_TYPES.items()
        }
        with (
            read_once(
                deliveries_df.select(*BAR_KEY, *ARRIVAL_ORDER, "close")
            ) as closes_df,
            self._history.taking_in(closes_df.withColumns(null_columns)) as bars_df,
        ):
            revised_df = with_revision_flags(with_label(bars_df)).filter(
                "label_revised"
            )
            self._labels.merge(
                with_ticker_bucket(revised_df), delete=F.isnull("target")
            )
