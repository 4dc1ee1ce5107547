"""A logistic regression baseline to benchmark the forest and show each feature's effect sign."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.models.inputs import (
    available_inputs,
    encoded,
    scaling_stats,
    standardise,
)
from candlewick.runtime import create_literal_df

COEFFICIENTS_SCHEMA = "term string, input_mean double, input_stddev double, coefficient double, objective double"


def fit_baseline(features: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on standardised features and return its coefficients.

    The result has ``COEFFICIENTS_SCHEMA`` and is empty unless both classes are present. The fit
    minimises mean log loss plus ``l2_penalty`` times the sum of squared weights; the intercept is
    not regularised. ``features`` is read several times, so it should be materialized.
    """
    spark = features.sparkSession
    inputs = available_inputs(features)
    has_both_classes = (F.min("target") < F.max("target")).alias("both_classes")
    summary = features.agg(
        has_both_classes, *[scaling_stats(encoded(n)).alias(n) for n in inputs]
    ).first()
    if not summary.both_classes:
        return create_literal_df(spark, [], COEFFICIENTS_SCHEMA)

    feature_stats = [summary[name] for name in inputs]
    scaled_cols = [
        standardise(encoded(name), stats) for name, stats in zip(inputs, feature_stats)
    ]
    train_df = features.select(
        array_to_vector(F.array(scaled_cols)).alias("features"), "target"
    )
    # MLlib's L2 penalty is regParam / 2 times the sum of squared weights.
    model = LogisticRegression(
        labelCol="target",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-8,
        maxIter=200,
    ).fit(train_df)

    objective = model.summary.objectiveHistory[-1]
    coefficient_rows = [
        (name, stats.mean, stats.stddev, float(weight), objective)
        for name, stats, weight in zip(
            inputs, feature_stats, model.coefficients.toArray()
        )
    ]
    intercept_row = ("intercept", None, None, model.intercept, objective)
    return create_literal_df(
        spark, [*coefficient_rows, intercept_row], COEFFICIENTS_SCHEMA
    )
