"""One small random forest per ticker, as an alternative to the market-wide model."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import predicted_class
from candlewick.models import small_forest
from candlewick.models.forest import ForestSettings
from candlewick.models.inputs import available_inputs, encoded
from candlewick.models.small_forest import score_later_rows
from candlewick.schemas import BAR_KEY

# Serialize the training code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(small_forest)

SHALLOW_FOREST_SETTINGS = ForestSettings(max_depth=5)


def score_by_ticker(
    features: DataFrame,
    settings: ForestSettings = SHALLOW_FOREST_SETTINGS,
    min_rows: int = 200,
    train_percent: int = 70,
) -> DataFrame:
    """For each ticker with at least ``min_rows`` rows, fit on the earliest and score the rest.

    A task holds one ticker's history in memory at a time, and tickers are scored independently.
    """
    inputs = available_inputs(features)
    num_trees = settings.trees
    max_depth = settings.max_depth
    seed = settings.seed
    train_rows = F.expr(f"history_rows * {train_percent} div 100").alias("train_rows")
    return (
        features.withColumn(
            "history_rows", F.count("*").over(Window.partitionBy("ticker"))
        )
        .filter(F.col("history_rows") >= min_rows)
        .select(
            *BAR_KEY,
            train_rows,
            "target",
            *[encoded(name).alias(name) for name in inputs],
        )
        .groupBy("ticker")
        .applyInArrow(
            lambda history: score_later_rows(
                inputs, num_trees, max_depth, seed, history
            ),
            "ticker string, trade_date date, train_rows bigint, target int, probability double",
        )
        .withColumn("prediction", predicted_class(F.col("probability")))
        .select(*BAR_KEY, "train_rows", "target", "prediction", "probability")
    )
