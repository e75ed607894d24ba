"""Dissolve overlapping zones and advisories into one map outline per hazard.

Shapes are rasterized onto a fixed grid as horizontal runs of every pixel they touch, so an outline always covers the
whole hazard, however thin. Spark merges the runs per row and groups them into connected components. Boundaries are
traced in bands of rows, and only their vertices are collected and stitched into each component's rings.
"""

import json
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import KM_PER_DEGREE, box_from_columns
from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.functions.numbers import clamp
from skyhazard.functions.polygons import TOLERANCE, clipped_longitude_range, ring_edges
from skyhazard.operators.advisories import crosses_antimeridian
from skyhazard.operators.advisory_feeds import UNKNOWN_HAZARD
from skyhazard.operators.components import with_components
from skyhazard.operators.coverage import (
    edges_in_latitude_range,
    scanline_intervals,
    integer_range,
    with_edges,
)
from skyhazard.operators.intervals import merge_intervals, salt_bucket
from skyhazard.operators.keys import union_all
from skyhazard.session import spread
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

TURBULENCE = "TURB"

_TILE_PIXELS = 128


def normalize_hazard_type(advisory_type: Column | str = "type") -> Column:
    """Normalize an advisory's hazard type, mapping all turbulence variants to a single value."""
    name = F.upper(F.trim(advisory_type))
    return (
        F.when(name.startswith(TURBULENCE), TURBULENCE)
        .when(name != "", name)
        .otherwise(UNKNOWN_HAZARD)
    )


def dissolve(shapes: DataFrame, pixels_per_degree: int = 20) -> DataFrame:
    """Union the ``ring``s of each ``hazard`` and return one GeoJSON polygon, with holes, per connected component.

    Rings that wrap around or extend past the antimeridian are unwrapped, then split along it per the GeoJSON spec.
    """
    runs = materialize(
        merge_intervals(
            _rasterize_to_runs(shapes, pixels_per_degree), ["hazard", "row"]
        )
        .select("hazard", "row", "low", "high")
        .withColumn("run", F.xxhash64("hazard", "row", "low"))
    )

    @F.pandas_udf("array<array<bigint>>")
    def trace_boundaries(
        bands: pd.Series, rows: pd.Series, lows: pd.Series, highs: pd.Series
    ) -> pd.Series:
        return pd.Series([_trace_band(*band) for band in zip(bands, rows, lows, highs)])

    @F.pandas_udf("string")
    def to_geojson_polygon(parts: pd.Series) -> pd.Series:
        rings_in_degrees = (
            [(ring / pixels_per_degree).tolist() for ring in _stitch_rings(chains)]
            for chains in parts
        )
        return pd.Series(
            [
                json.dumps({"type": "Polygon", "coordinates": rings})
                for rings in rings_in_degrees
            ]
        )

    row = F.col("row")
    low = F.col("low")
    high = F.col("high")
    pixel_km2 = (KM_PER_DEGREE / pixels_per_degree) ** 2 * F.cos(
        F.radians((row + 0.5) / pixels_per_degree)
    )
    pixel_id = (
        (row + 90 * pixels_per_degree) * (360 * pixels_per_degree)
        + low
        + 180 * pixels_per_degree
    )
    bands = F.sequence(F.floor(row / _TILE_PIXELS), F.floor((row + 1) / _TILE_PIXELS))
    # Each band traces the grid lines below its rows, so it also needs the last row of the previous band.
    banded_runs = with_components(runs, "run", _find_adjacent_runs(runs)).select(
        "*", F.posexplode(bands).alias("lent", "band")
    )
    runs_by_band = banded_runs.groupBy("hazard", "component", "band").agg(
        F.min(pixel_id).alias("part_id"),
        F.sum((1 - F.col("lent")) * (high - low) * pixel_km2).alias("area_km2"),
        F.collect_list(F.struct(row, low, high)).alias("runs"),
    )
    return (
        runs_by_band.withColumn(
            "chains", trace_boundaries("band", "runs.row", "runs.low", "runs.high")
        )
        .groupBy("hazard", "component")
        .agg(
            F.min("part_id").alias("part_id"),
            F.sum("area_km2").alias("area_km2"),
            (F.min(F.array_min("runs.low")) / pixels_per_degree).alias("west"),
            (F.min(F.array_min("runs.row")) / pixels_per_degree).alias("south"),
            (F.max(F.array_max("runs.high")) / pixels_per_degree).alias("east"),
            (F.max(F.array_max("runs.row") + 1) / pixels_per_degree).alias("north"),
            F.flatten(F.collect_list("chains")).alias("chains"),
        )
        .withColumn("geometry", to_geojson_polygon("chains"))
        .drop("component", "chains")
    )


def _rasterize_to_runs(shapes: DataFrame, scale: int) -> DataFrame:
    """Rasterize each shape into pixel runs from ``low`` (inclusive) to ``high`` (exclusive) per ``row``.

    A pixel is included if an edge of the shape crosses it or the shape covers its centre line.
    """
    ring, bounds = F.col("ring"), box_from_columns()
    unwrapped_ring = F.transform(
        ring, lambda vertex: vertex.withField("x", F.pmod(vertex.x, F.lit(360.0)))
    )
    min_lat = F.greatest(bounds.south, F.lit(-90.0))
    max_lat = F.least(bounds.north, F.lit(90.0))
    scanlines = (
        shapes.withColumns(
            {
                "ring": F.when(
                    crosses_antimeridian(ring_edges(ring)), unwrapped_ring
                ).otherwise(ring),
                "salt": salt_bucket(ring),
            }
        )
        .transform(spread, "hazard", "salt")
        .transform(with_edges)
        .withColumn(
            "row",
            F.explode(
                integer_range(
                    min_lat * scale - 1 + TOLERANCE, max_lat * scale - TOLERANCE
                )
            ),
        )
    )
    south = (F.col("row") + TOLERANCE) / scale
    north = (F.col("row") + 1 - TOLERANCE) / scale
    scanlines = scanlines.withColumn("edges", edges_in_latitude_range(south, north))
    west, east = clipped_longitude_range(F.col("edge"), south, north)
    edge_intervals = scanlines.withColumn("edge", F.explode("edges")).withColumns(
        {"low": west, "high": east}
    )
    interior_intervals = scanline_intervals(scanlines, (F.col("row") + 0.5) / scale)

    def to_pixels(name: str) -> Column:
        return clamp(F.col(name) + F.col("turn"), -180.0, 180.0) * scale

    return (
        union_all(
            df.select("hazard", "row", "salt", "low", "high")
            for df in (edge_intervals, interior_intervals)
        )
        .withColumn("turn", F.explode(F.lit([-360, 0, 360])))
        .withColumns(
            {
                "low": F.floor(to_pixels("low") + TOLERANCE),
                "high": F.ceil(to_pixels("high") - TOLERANCE),
            }
        )
        .where(F.col("low") < F.col("high"))
    )


def _find_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Return pairs of runs in adjacent rows that share a pixel column. Only runs in the same tile are compared."""
    tiles = F.sequence(
        F.floor(F.col("low") / _TILE_PIXELS), F.floor(F.col("high") / _TILE_PIXELS)
    )
    tiled_runs = runs.withColumn("tile", F.explode(tiles))
    run = F.struct("run", "low", "high")
    lower_runs = tiled_runs.select(
        "hazard", "tile", (F.col("row") + 1).alias("row"), run.alias("a")
    )
    upper_runs = tiled_runs.select("hazard", "tile", "row", run.alias("b"))
    a, b = F.col("a"), F.col("b")
    return (
        lower_runs.join(upper_runs, ["row", "tile", "hazard"])
        .where((a.low < b.high) & (b.low < a.high))
        .select(a.run, b.run)
    )


def _trace_band(
    band: int, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> list[np.ndarray]:
    """Trace a component's boundary within one band. Each chain is encoded as its first edge, last edge and vertices.

    Each run has a west edge, directed down, and an east edge, directed up. An edge is identified by its row and column.
    Along each grid line, edge endpoints are paired from west to east and connected by horizontal boundary segments.
    """
    num_edges = 2 * len(rows)
    row = np.r_[rows, rows]
    x = np.r_[lows, highs]
    is_east = np.arange(num_edges) >= len(rows)
    endpoint_y = np.r_[rows + 1, rows, rows, rows + 1]
    endpoint_order = np.lexsort((np.tile(is_east, 2), np.tile(x, 2), endpoint_y))
    pairs = endpoint_order[endpoint_y[endpoint_order] // _TILE_PIXELS == band].reshape(
        -1, 2
    )
    successor = dict(
        zip((pairs.max(axis=1) - num_edges).tolist(), pairs.min(axis=1).tolist())
    )

    chains = []
    for first_edge in [*(successor.keys() - successor.values()), *successor]:
        path = [first_edge]
        while path[-1] in successor:
            path.append(successor.pop(path[-1]))
        if len(path) > 1:
            from_edges = np.array(path[:-1])
            to_edges = np.array(path[1:])
            y = endpoint_y[from_edges + num_edges]
            vertices = np.stack([x[from_edges], y, x[to_edges], y], axis=1)[
                x[from_edges] != x[to_edges]
            ]
            chains.append(
                np.r_[
                    row[first_edge],
                    x[first_edge],
                    row[path[-1]],
                    x[path[-1]],
                    vertices.ravel(),
                ]
            )
    return chains


def _stitch_rings(chains: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Stitch a component's chains into closed rings: the exterior (counter-clockwise), then the holes (clockwise)."""
    chains_by_first_edge = {tuple(chain[:2]): chain for chain in chains}
    rings = []
    while chains_by_first_edge:
        ring_chains = [chains_by_first_edge.popitem()[1]]
        while (edge := tuple(ring_chains[-1][2:4])) in chains_by_first_edge:
            ring_chains.append(chains_by_first_edge.pop(edge))
        vertices = np.concatenate([chain[4:] for chain in ring_chains]).reshape(-1, 2)
        start_index = np.lexsort(vertices.T)[0]
        rings.append(np.r_[vertices[start_index:], vertices[: start_index + 1]])
    return sorted(rings, key=lambda ring: (ring[0, 1], ring[0, 0]))
