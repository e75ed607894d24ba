"""Compute least-cost routes from every visited cell to a landing site, along links observed in traffic.

The grid is partitioned into tiles. Each tile runs Dijkstra's algorithm on its own links, seeded with the best known
costs of their destination cells, and is recomputed only when a neighbouring tile provides a better path. The number
of iterations depends on how many tile boundaries a route crosses, not on its length.
"""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import Point, point_from_columns, point_from_struct
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.operators.fixes import deduplicate_fixes, with_previous_fix
from skyhazard.operators.keys import earliest_per_key
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

# Tile side length in half-degree cells. A task holds at most 8 * TILE_CELLS**2 links.
TILE_CELLS = 128

_ROWS_SOUTH = 180
_COLUMNS_WEST = 360
_ROW_STRIDE = 1000


def build_route_graph(
    flights: DataFrame, reports: DataFrame, max_gap_s: int = 300
) -> tuple[DataFrame, DataFrame]:
    """Build the graph of visited cells ``(node, is_goal)`` and directed links ``(node, next_node, toll)``.

    ``toll`` is the edge weight: 1, plus 1 for each distinct location with a rough-air report in the destination cell.
    """
    fixes = with_previous_fix(
        deduplicate_fixes(flights, "on_ground").drop("seq"), max_gap_s
    )
    transitions = fixes.groupBy(
        _node_id(point_from_struct("previous")).alias("node"),
        _node_id(point_from_columns()).alias("next_node"),
    )
    transitions = materialize(transitions.agg(F.bool_or("on_ground").alias("lands")))
    cells = transitions.groupBy(F.col("next_node").alias("node")).agg(
        F.bool_or("lands").alias("is_goal")
    )

    in_bounds = point_from_columns().lat.between(
        -91, 91
    ) & point_from_columns().lon.between(-181, 181)
    rough_locations = (
        reports.where(is_rough() & point_from_columns().usable & in_bounds)
        .select("latitude", "longitude")
        .distinct()
    )
    rough_counts = rough_locations.groupBy(
        _node_id(point_from_columns()).alias("next_node")
    ).count()
    cell_distance = F.greatest(
        *(F.abs(axis("node") - axis("next_node")) for axis in (_row, _column))
    )
    links = transitions.where(cell_distance == 1).join(
        rough_counts, "next_node", "left"
    )
    return cells, links.select(
        "node", "next_node", (F.zeroifnull("count") + 1).alias("toll")
    )


def find_shortest_paths(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Return each cell's minimum ``cost`` to a goal, the fewest ``hops`` at that cost, and the next cell on the path."""
    cells = materialize(cells)
    tile = F.floor(_row("node") / TILE_CELLS) * _ROW_STRIDE + F.floor(
        _column("node") / TILE_CELLS
    )
    links = materialize(links.withColumn("tile", tile))
    zero = F.lit(0).cast("bigint")
    best_costs = cells.where("is_goal").select(
        "node", zero.alias("cost"), zero.alias("hops")
    )

    path_cost = F.struct("cost", "hops")
    candidate_cost = F.struct(
        (F.col("next_cost") + F.col("toll")).alias("cost"),
        (F.col("next_hops") + 1).alias("hops"),
    )
    while True:
        next_costs = best_costs.toDF("next_node", "next_cost", "next_hops")
        candidates = materialize(
            links.join(next_costs, "next_node", "left").join(best_costs, "node", "left")
        )
        improving_links = candidates.where(
            F.isnotnull("next_cost") & (F.isnull("cost") | (candidate_cost < path_cost))
        )
        if improving_links.isEmpty():
            break
        active_tile_links = candidates.join(
            improving_links.select("tile").distinct(), "tile"
        )
        updated_costs = active_tile_links.groupBy("tile").applyInPandas(
            _solve_tile, "node bigint, cost bigint, hops bigint"
        )
        best_costs = materialize(
            earliest_per_key(best_costs.unionByName(updated_costs), ["node"], path_cost)
        )

    best_links = candidates.where(F.isnotnull("cost") & (candidate_cost == path_cost))
    next_nodes = best_links.groupBy("node").agg(F.min("next_node").alias("next_node"))
    return (
        cells.join(best_costs, "node", "left")
        .join(next_nodes, "node", "left")
        .select(
            *_cell("node", ""),
            "cost",
            F.col("hops").cast("int"),
            *_cell("next_node", "next_"),
        )
    )


def _solve_tile(links: pd.DataFrame) -> pd.DataFrame:
    """Find the best ``(cost, hops)`` for a tile's cells with Dijkstra's algorithm, seeded from its link destinations."""
    predecessors = defaultdict(list)
    queue = []
    for link in links.itertuples():
        predecessors[link.next_node].append((link.node, link.toll))
        if not pd.isna(link.next_cost):
            heapq.heappush(
                queue,
                (int(link.next_cost) + link.toll, int(link.next_hops) + 1, link.node),
            )

    settled = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, cost, hops)
            for predecessor, weight in predecessors[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, predecessor))
    return pd.DataFrame(settled.values(), columns=["node", "cost", "hops"])


def _node_id(at: Point) -> Column:
    return (
        (F.floor(at.lat * 2) + _ROWS_SOUTH) * _ROW_STRIDE
        + F.floor(at.lon * 2)
        + _COLUMNS_WEST
    )


def _row(node: str) -> Column:
    return F.floor(F.col(node) / _ROW_STRIDE)


def _column(node: str) -> Column:
    return F.col(node) % _ROW_STRIDE


def _cell(node: str, prefix: str) -> list[Column]:
    return [
        (_row(node) - _ROWS_SOUTH).cast("int").alias(f"{prefix}lat_cell"),
        (_column(node) - _COLUMNS_WEST).cast("int").alias(f"{prefix}lon_cell"),
    ]
