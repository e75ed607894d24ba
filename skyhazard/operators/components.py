"""Connected components of a graph given as an edge list.

Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is relabelled
with its lowest-ranked neighbour under a new pseudo-random ordering. This removes a constant fraction of the nodes
per iteration regardless of the graph's diameter, and needs only aggregations and joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

# At or below this many edges (16 MB), contraction stops and a single task labels the remaining graph.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by ``edges`` (two BIGINT columns).

    A component's ID is one of its node IDs, so an isolated node can safely use its own ID.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    node_mappings = []
    while edges.count() > MAX_LOCAL_EDGES:
        mapping = materialize(_min_rank_neighbours(edges, seed=len(node_mappings)))
        node_mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _normalize_edges(
                relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            )
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_local_components, "node bigint, component bigint"
    )
    for mapping in reversed(node_mappings):
        resolved = mapping.join(labels.toDF("name", "component"), "name", "left")
        labels = materialize(
            resolved.select("node", F.coalesce("component", "name").alias("component"))
        )
    return labels


def with_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the component ID of each row's ``node`` column."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    return rows.join(labels, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_rank_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank_endpoint.alias("name")
    )
    return candidates.groupBy("node").agg(F.min_by("name", rank("name")).alias("name"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each edge's higher root to its lower root and compress paths until convergence."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
