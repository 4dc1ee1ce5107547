"""Evaluation metrics for binary classifiers.

Input rows are outcomes: each has a ``probability``, the ``prediction`` derived from it and the true
``target``. ``groups`` lists the grouping columns; if it is empty, metrics cover the whole input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.values import bin_index
from candlewick.operators.ordering import (
    SLICE_COLUMN,
    range_partition,
    exclusive_running_sum,
    with_running_totals,
)
from candlewick.schemas import BAR_KEY

# Maps each confusion matrix cell to its (prediction, target) pair.
CONFUSION_CELLS = {
    "true_up": (1, 1),
    "false_up": (1, 0),
    "true_down": (0, 0),
    "false_down": (0, 1),
}


def is_correct() -> Column:
    """Return whether the prediction matches the target."""
    return F.col("prediction") == F.col("target")


def _actual_up_count() -> Column:
    return F.col("true_up") + F.col("false_down")


def _actual_down_count() -> Column:
    return F.col("true_down") + F.col("false_up")


def confusion_counts(outcomes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the outcomes in each confusion matrix cell."""
    prediction = F.col("prediction")
    target = F.col("target")
    return outcomes.groupBy(*groups).agg(
        *[
            F.count_if((prediction == predicted) & (target == actual)).alias(name)
            for name, (predicted, actual) in CONFUSION_CELLS.items()
        ]
    )


def accuracy(outcomes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the outcome count and accuracy per group."""
    return outcomes.groupBy(*groups).agg(
        F.count("*").alias("outcomes"),
        F.avg(is_correct().cast("int")).alias("accuracy"),
    )


def _count_by_score(
    outcomes: DataFrame, groups: Sequence[str], score: str
) -> DataFrame:
    """Compute confusion counts and ``wins`` (the Mann-Whitney U statistic) per distinct score."""
    counts = confusion_counts(outcomes, [*groups, score])
    return counts.withColumn("wins", _actual_up_count() / 2 * _actual_down_count())


def _merge_score_counts(
    counts: DataFrame, groups: Sequence[str], order: str
) -> DataFrame:
    """Merge partial counts across ascending score ranges.

    Each positive forms a concordant pair with every negative in a lower range, adding to ``wins``.
    """
    negatives_below = exclusive_running_sum(
        "downs", Window.partitionBy(*groups).orderBy(order)
    )
    return (
        counts.withColumn("downs", _actual_down_count())
        .withColumn(
            "wins", F.col("wins") + _actual_up_count().cast("double") * negatives_below
        )
        .groupBy(*groups)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in [*CONFUSION_CELLS, "wins"]
            ]
        )
    )


def _with_rates(totals: DataFrame) -> DataFrame:
    outcome_count = _actual_up_count() + _actual_down_count()
    auc = F.try_divide("wins", _actual_up_count().cast("double") * _actual_down_count())
    return totals.withColumns(
        {
            "outcomes": outcome_count,
            "accuracy": F.try_divide(
                F.col("true_up") + F.col("true_down"), outcome_count
            ),
            "baseline_accuracy": F.try_divide(
                F.greatest(_actual_up_count(), _actual_down_count()), outcome_count
            ),
            "roc_auc": F.coalesce(auc, F.lit(0.5)),
        }
    ).drop("wins")


def summary(
    outcomes: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute confusion counts, outcome count, accuracy, baseline accuracy and exact ROC AUC.

    The baseline predicts the majority class. Ties in ``score`` count as half in the AUC, and a
    single-class group gets 0.5. Scores are ranked per range partition to support any group size.
    """
    partitioned = range_partition(
        _count_by_score(outcomes, groups, score), [*groups, score]
    )
    return _with_rates(
        _merge_score_counts(
            _merge_score_counts(partitioned, [*groups, SLICE_COLUMN], score),
            groups,
            SLICE_COLUMN,
        )
    )


def summary_by_ticker(outcomes: DataFrame) -> DataFrame:
    """Compute the ``summary`` metrics per model and ticker.

    Each group has at most one outcome per day, so range partitioning is unnecessary.
    """
    groups = ["model_name", "ticker"]
    return _with_rates(
        _merge_score_counts(
            _count_by_score(outcomes, groups, "probability"), groups, "probability"
        )
    )


def estimate_auc(
    outcomes: DataFrame, groups: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Compute ``ups``, ``downs`` and an approximate ``roc_auc``, shuffling only quantile sketches.

    Each class is summarized by ``num_quantiles`` quantiles. Its CDF error, including sketch error,
    is at most 0.6 / ``num_quantiles``, so the AUC error is at most 1.2 / ``num_quantiles``, even
    for tightly clustered scores.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    class_quantiles = outcomes.groupBy(*groups, "target").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("probability", quantile_levels, 10 * num_quantiles).alias(
            "quantiles"
        ),
    )
    is_up = F.col("target") == 1
    score_counts = (
        class_quantiles.select(
            *groups, "target", "rows", F.explode("quantiles").alias("score")
        )
        .groupBy(*groups, "score")
        .agg(
            F.count_if(is_up).alias("up_points"),
            F.count_if(~is_up).alias("down_points"),
            F.max(F.when(is_up, F.col("rows")).otherwise(0)).alias("ups"),
            F.max(F.when(~is_up, F.col("rows")).otherwise(0)).alias("downs"),
        )
    )
    negatives_below = exclusive_running_sum(
        "down_points", Window.partitionBy(*groups).orderBy("score")
    )
    auc = F.try_divide(F.sum("wins"), F.sum("up_points") * F.sum("down_points"))
    return (
        score_counts.withColumn(
            "wins", F.col("up_points") * (negatives_below + F.col("down_points") / 2)
        )
        .groupBy(*groups)
        .agg(
            F.max("ups").alias("ups"),
            F.max("downs").alias("downs"),
            F.coalesce(auc, F.lit(0.5)).alias("roc_auc"),
        )
    )


def classification_report(outcomes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means.

    Division by zero yields 0. A class absent from both predictions and targets is omitted from
    the report and its averages.
    """

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def build_class_counts(label: str, tp_col: str, fp_col: str, fn_col: str) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            F.col(tp_col).alias("hits"),
            (F.col(tp_col) + F.col(fp_col)).alias("predicted"),
            (F.col(tp_col) + F.col(fn_col)).alias("support"),
        )

    def build_row(label: Column, values: Sequence[Column], row_count: Column) -> Column:
        metric_cols = [value.alias(name) for name, value in zip(metrics, values)]
        return F.struct(label.alias("label"), *metric_cols, row_count.alias("support"))

    tp = F.col("hits")
    predicted = F.col("predicted")
    support = F.col("support")
    metrics = {
        "precision": divide_or_zero(tp, predicted),
        "recall": divide_or_zero(tp, support),
        "f1": divide_or_zero(2 * tp, predicted + support),
    }
    class_counts = F.array(
        build_class_counts("0", "true_down", "false_down", "false_up"),
        build_class_counts("1", "true_up", "false_up", "false_down"),
    )
    total = F.sum(support)
    null_metric = F.lit(None).cast("double")
    weighted_avgs = [
        divide_or_zero(F.sum(metric * support), total) for metric in metrics.values()
    ]
    class_rows = F.collect_list(
        build_row(F.col("label"), list(metrics.values()), support)
    )
    summary_rows = F.array(
        build_row(
            F.lit("accuracy"),
            [null_metric, null_metric, divide_or_zero(F.sum(tp), total)],
            total,
        ),
        build_row(
            F.lit("macro avg"), [F.avg(metric) for metric in metrics.values()], total
        ),
        build_row(F.lit("weighted avg"), weighted_avgs, total),
    )
    return (
        confusion_counts(outcomes, groups)
        .select(*groups, F.inline(class_counts))
        .filter(predicted + support > 0)
        .groupBy(*groups)
        .agg(
            F.when(total > 0, F.concat(F.sort_array(class_rows), summary_rows)).alias(
                "lines"
            )
        )
        .select(*groups, F.inline("lines"))
    )


def roc_curve(outcomes: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ROC points and precision, using each distinct probability as a threshold (``>=``)."""
    is_up = F.col("target") == 1
    threshold_counts = outcomes.groupBy(
        *groups, F.col("probability").alias("threshold")
    ).agg(F.count_if(is_up).alias("ups"), F.count_if(~is_up).alias("downs"))
    true_up = F.col("ups_before") + F.col("ups")
    false_up = F.col("downs_before") + F.col("downs")
    return with_running_totals(
        threshold_counts, groups, F.desc("threshold"), ["ups", "downs"]
    ).select(
        *groups,
        "threshold",
        true_up.alias("true_up"),
        false_up.alias("false_up"),
        F.try_divide(true_up, "ups_total").alias("tpr"),
        F.try_divide(false_up, "downs_total").alias("fpr"),
        (true_up / (true_up + false_up)).alias("precision"),
    )


def calibration(
    outcomes: DataFrame, groups: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean probability, observed positive rate and Brier score per probability bin."""
    probability = F.col("probability")
    error = probability - F.col("target")
    return outcomes.groupBy(
        *groups, bin_index(probability * num_bins, num_bins - 1).alias("bin")
    ).agg(
        F.count("*").alias("outcomes"),
        F.avg(probability).alias("avg_probability"),
        F.avg("target").alias("up_share"),
        F.avg(error * error).alias("brier"),
    )


def rolling_accuracy(
    outcomes: DataFrame, groups: Sequence[str] = (), days: int = 30
) -> DataFrame:
    """Compute accuracy per trading day and over a trailing window of ``days`` calendar days."""
    daily_counts = outcomes.groupBy(*groups, "trade_date").agg(
        F.count("*").alias("outcomes"), F.count_if(is_correct()).alias("hits")
    )
    date_window = Window.partitionBy(*groups).orderBy(F.unix_date("trade_date"))
    rolling_window = date_window.rangeBetween(1 - days, 0)
    rolling_count = F.sum("outcomes").over(rolling_window)
    return daily_counts.select(
        *groups,
        "trade_date",
        "outcomes",
        (F.col("hits") / F.col("outcomes")).alias("accuracy"),
        rolling_count.alias(f"outcomes_{days}d"),
        (F.sum("hits").over(rolling_window) / rolling_count).alias(f"accuracy_{days}d"),
    )


def compare_models(outcomes: DataFrame) -> DataFrame:
    """Compare models pairwise on shared bars by correctness and mean absolute probability gap.

    Each bar has one prediction per model. Pairs are generated and partially aggregated in the
    task that holds the bar, so the final shuffle has only one row per model pair and task.
    """
    prediction = F.struct("model_name", "probability", is_correct().alias("right"))
    a, b = F.col("a"), F.col("b")
    remaining_predictions = F.slice("calls", F.col("position") + 2, F.size("calls"))
    return (
        outcomes.groupBy(BAR_KEY)
        .agg(F.sort_array(F.collect_list(prediction)).alias("calls"))
        .select("calls", F.posexplode("calls").alias("position", "a"))
        .select(a, F.explode(remaining_predictions).alias("b"))
        .groupBy(a["model_name"].alias("model_a"), b["model_name"].alias("model_b"))
        .agg(
            F.count("*").alias("shared_bars"),
            F.count_if(a["right"] & b["right"]).alias("both_right"),
            F.count_if(a["right"] & ~b["right"]).alias("only_a_right"),
            F.count_if(~a["right"] & b["right"]).alias("only_b_right"),
            F.count_if(~a["right"] & ~b["right"]).alias("both_wrong"),
            F.avg(F.abs(a["probability"] - b["probability"])).alias("avg_gap"),
        )
    )
