"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.joins import salted_join
from candlewick.runtime import materialized


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns, the endpoints of an edge. Root nodes get no output row.
    """
    endpoint_cols = input_edges.columns
    ordered = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialized(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        # Force sort-merge joins: edges that are small on disk can still OOM the driver if broadcast.
        edges = materialized(_large_star(edges.hint("merge")))
        edges = materialized(_small_star(edges.hint("merge")))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "high", "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _find_min_neighbours(edges, "high"), ["high"], "low")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("led")
    )
    return node_stats.filter((F.col("led") == 1) & (F.col("degree") > 1)).isEmpty()
