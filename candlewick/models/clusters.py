"""Cluster tickers by risk profile to provide preset dashboard selections."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.models.inputs import (
    repartition_deterministically,
    scaling_stats,
    standardise,
)
from candlewick.runtime import run_concurrently, materialized

CLUSTER_FEATURES = ["avg_risk", "up_share"]


def risk_clusters(
    profiles: DataFrame,
    num_clusters: int = 5,
    min_rows: int = 20,
    num_runs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Assign a ``cluster_no`` to each profile with at least ``min_rows`` rows; 1 is lowest risk.

    Runs k-means to convergence on the standardised ``CLUSTER_FEATURES``. K-means can converge to a
    poor local optimum, so the best of ``num_runs`` initialisations is kept.
    """
    eligible_profiles = profiles.filter(F.col("feature_rows") >= min_rows)
    tickers = materialized(eligible_profiles.select("ticker", *CLUSTER_FEATURES))
    stat_exprs = [scaling_stats(F.col(name)).alias(name) for name in CLUSTER_FEATURES]
    stats = tickers.agg(F.count("*").alias("tickers"), *stat_exprs).first()
    if not any(stats[name].stddev for name in CLUSTER_FEATURES):
        return tickers.withColumn("cluster_no", F.lit(1))

    vector = array_to_vector(
        F.array([standardise(F.col(name), stats[name]) for name in CLUSTER_FEATURES])
    )
    train_df = repartition_deterministically(
        tickers, ["ticker"], stats.tickers
    ).withColumn("features", vector)
    fit_jobs = [
        partial(
            KMeans(
                k=num_clusters, seed=seed + run, initSteps=5, maxIter=300, tol=0
            ).fit,
            train_df,
        )
        for run in range(num_runs)
    ]
    model = min(
        run_concurrently(train_df.sparkSession, fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )

    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    nonempty_centroids = [
        centroid
        for centroid, size in zip(centroids, model.summary.clusterSizes)
        if size
    ]
    ranks = F.lit(
        [
            sum(other <= centroid for other in nonempty_centroids)
            for centroid in centroids
        ]
    )
    cluster_no = F.get(ranks, F.col("prediction")).alias("cluster_no")
    return model.transform(train_df).select("ticker", *CLUSTER_FEATURES, cluster_no)
