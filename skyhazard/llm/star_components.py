"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.staging import Stage, summary


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes are omitted. Both steps preserve connectivity and never increase the edge count, and the number of
    iterations is logarithmic in component size. Neighbours are only ever aggregated to their minimum, so the
    adjacency list of a high-degree node is never collected in a single task.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = stage(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = stage(small_star(large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = edges.join(_min_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summary(edges, ["high"], F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
