"""Area and duration of advisory coverage.

Polygon unions are computed with scanlines: at a fixed latitude a polygon reduces to a few intervals, which are
easy to merge in parallel. ``outlines`` are rows of ``advisory_outlines``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.geo import KM_PER_DEGREE, Point, box_from_columns
from skyhazard.functions.numbers import array_sum, clamp
from skyhazard.functions.polygons import (
    TOLERANCE,
    crossing_longitudes,
    overlaps_latitude_range,
    ring_bounds,
    ring_edges,
    strictly_contains_point,
)
from skyhazard.functions.times import HOUR_S, MAX_EPOCH_S
from skyhazard.operators.intervals import measure_union, merge_intervals, salt_bucket
from skyhazard.operators.keys import null_safe_join
from skyhazard.session import spread
from skyhazard.sources.workspace import materialize

# Latitude is split into strips of this height, and each strip into slabs with a scanline through their midpoints.
_STRIP_DEG = 0.5
_MIN_SLABS = 4

# A ring that needs more slabs than this in a strip is refined only along its edges, with a limit per edge.
_MAX_EVEN_SLABS = 32
_SLABS_PER_EDGE = 16

# Error tolerance as a fraction of a ring's area. The minimum area only avoids division by zero for degenerate rings.
_RELATIVE_AREA_TOLERANCE = 0.01
_MIN_AREA_SQ_DEG = 1e-9


def integer_range(low: Column, high: Column) -> Column:
    """Return an array of the integers from ``low`` to ``high`` inclusive, or null if there are none."""
    first, last = F.ceil(low), F.floor(high)
    return F.when(first <= last, F.sequence(first, last))


def with_edges(outlines: DataFrame) -> DataFrame:
    """Replace ``ring`` with its ``edges`` and bounding box columns."""
    ring = F.col("ring")
    return evaluate_once(
        outlines, edges=ring_edges(ring), **ring_bounds(ring).columns()
    ).drop("ring")


def scanline_intervals(polygons: DataFrame, lat: Column) -> DataFrame:
    """Return one row per longitude interval (``low`` to ``high``) that a polygon covers at the given latitude."""
    crossings = F.col("_cuts")
    return (
        evaluate_once(polygons, _cuts=crossing_longitudes(F.col("edges"), lat))
        .withColumn(
            "_pair", F.explode(integer_range(F.lit(0), F.size(crossings) / 2 - 1))
        )
        .withColumns(
            {
                "low": crossings[F.col("_pair") * 2],
                "high": crossings[F.col("_pair") * 2 + 1],
            }
        )
        .drop("edges", "_cuts", "_pair")
    )


def advisory_coverage_duration(outlines: DataFrame) -> DataFrame:
    """Return the advisory count and total time covered at each half-degree cell's centre, per advisory type."""
    centre = Point(F.col("lat_cell") / 2 + 0.25, F.col("lon_cell") / 2 + 0.25)
    bounds = box_from_columns()

    def explode_cells(low: Column, high: Column, limit: float) -> Column:
        return F.explode(
            integer_range(
                F.greatest(low, F.lit(-limit)) * 2 - 0.5,
                F.least(high, F.lit(limit)) * 2 - 0.5,
            )
        )

    group_keys = ["type", "lat_cell", "lon_cell"]
    covered_cells = (
        with_edges(outlines)
        .withColumns(
            {
                "salt": salt_bucket("advisory_id"),
                "low": F.col("first_seen"),
                "high": F.col("last_seen"),
            }
        )
        .withColumn("lat_cell", explode_cells(bounds.south, bounds.north, 90.0))
        .withColumn(
            "edges",
            edges_in_latitude_range(centre.lat - TOLERANCE, centre.lat + TOLERANCE),
        )
        .transform(spread, "type", "lat_cell", "salt")
        .withColumn("lon_cell", explode_cells(bounds.west, bounds.east, 180.0))
        .filter(strictly_contains_point(F.col("edges"), centre))
    )
    return (
        measure_union(covered_cells, group_keys)
        .withColumnsRenamed({"members": "advisories", "length": "covered_s"})
        .withColumns(
            {name: F.col(name).cast("int") for name in ("lat_cell", "lon_cell")}
        )
    )


def advisory_coverage_area(outlines: DataFrame, interval_s: int = HOUR_S) -> DataFrame:
    """Return the active advisory count and spherical union area (within about 1%) per type and sample time."""
    polygons = materialize(with_edges(outlines))
    start = F.greatest("first_seen", F.lit(-MAX_EPOCH_S))
    end = F.least("last_seen", F.lit(MAX_EPOCH_S))
    ticks = F.explode(integer_range(start / interval_s, end / interval_s))
    group_keys = ["tick", "type"]
    strips = materialize(_split_into_strips(polygons)).withColumn("tick", ticks)
    required_boundaries = strips.select(
        *group_keys, "strip", F.explode("cuts").alias("cut")
    )
    slabs = required_boundaries.groupBy(*group_keys, "strip").agg(
        F.sort_array(F.collect_set("cut")).alias("cuts")
    )

    boundaries = F.col("cuts")
    lat = F.col("lat")
    spacing = F.col("spacing")
    slab_south = boundaries[F.col("slab") - 1]
    slab_north = boundaries[F.col("slab")]
    scanlines = (
        null_safe_join(strips.drop("cuts"), slabs, [*group_keys, "strip"])
        .transform(spread, *group_keys, "strip", "salt")
        .withColumn("slab", F.explode(F.sequence(F.lit(1), F.size(boundaries) - 1)))
        .withColumns(
            {"lat": (slab_south + slab_north) / 2, "spacing": slab_north - slab_south}
        )
        .filter(lat.between(F.col("south"), F.col("north")))
    )
    width = clamp(F.col("high"), -180.0, 180.0) - clamp(F.col("low"), -180.0, 180.0)
    areas = (
        merge_intervals(
            scanline_intervals(scanlines, lat), ["strip", "lat", "spacing", *group_keys]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(width * spacing * F.cos(F.radians(lat)) * KM_PER_DEGREE**2).alias(
                "area_km2"
            )
        )
    )
    counts = (
        polygons.withColumn("tick", ticks)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("advisories"))
    )
    return null_safe_join(counts, areas, group_keys, "left").select(
        (F.col("tick") * interval_s).alias("at_time"),
        "type",
        "advisories",
        F.zeroifnull("area_km2").alias("area_km2"),
    )


def edges_in_latitude_range(south: Column, north: Column) -> Column:
    """Filter the ``edges`` array to the edges that overlap the latitude range."""
    return F.filter("edges", lambda edge: overlaps_latitude_range(edge, south, north))


def _split_into_strips(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon and latitude ``strip``, with its edges and slab boundaries (``cuts``) there."""
    min_lat = F.greatest("south", F.lit(-90.0))
    max_lat = F.least("north", F.lit(90 - TOLERANCE))
    strip_indices = integer_range(F.floor(min_lat / _STRIP_DEG), max_lat / _STRIP_DEG)
    allowed_error = _RELATIVE_AREA_TOLERANCE * F.greatest(
        _estimate_area(min_lat, max_lat), F.lit(_MIN_AREA_SQ_DEG)
    )
    south = F.col("strip") * _STRIP_DEG
    north = (F.col("strip") + 1) * _STRIP_DEG
    num_scanlines = _STRIP_DEG * _scanlines_per_degree(
        F.col("allowed_per_strip"), south, north
    )
    return (
        polygons.withColumn(
            "allowed_per_strip", allowed_error / F.array_size(strip_indices)
        )
        .withColumn("strip", F.explode(strip_indices))
        .withColumn("edges", edges_in_latitude_range(south, north))
        .transform(
            evaluate_once,
            slabs=F.pow(2, F.ceil(F.log2(clamp(num_scanlines, _MIN_SLABS, 2.0**52)))),
        )
        .withColumns(
            {
                "salt": salt_bucket("advisory_id"),
                "cuts": _slab_boundaries(F.col("slabs"), south, north),
            }
        )
        .select(
            "type",
            "first_seen",
            "last_seen",
            "south",
            "north",
            "strip",
            "edges",
            "salt",
            "cuts",
        )
    )


def _slab_boundaries(slabs: Column, south: Column, north: Column) -> Column:
    """Return the latitudes at which to split a strip to measure a ring as accurately as ``slabs`` uniform slabs.

    ``slabs`` is a power of two so that the boundaries of overlapping rings align. Even a very thin ring needs
    fine slabs only around its vertices.
    """
    height = _STRIP_DEG / slabs

    def uniform_boundaries(count: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count.cast("int")),
            lambda i: south + i * _STRIP_DEG / count,
        )

    def edge_boundaries(edge: Column) -> Column:
        start = clamp(edge.y1, south, north) / height
        end = clamp(edge.y2, south, north) / height
        fractions = F.lit([i / _SLABS_PER_EDGE for i in range(_SLABS_PER_EDGE + 1)])
        interpolated = F.transform(
            fractions,
            lambda fraction: F.floor(start + fraction * (end - start)) * height,
        )
        return F.concat(
            interpolated, F.array(F.ceil(start) * height, F.ceil(end) * height)
        )

    adaptive_boundaries = F.array_union(
        uniform_boundaries(F.lit(_MIN_SLABS)),
        F.flatten(F.transform("edges", edge_boundaries)),
    )
    return F.when(slabs <= _MAX_EVEN_SLABS, uniform_boundaries(slabs)).otherwise(
        adaptive_boundaries
    )


def _scanlines_per_degree(
    allowed_error: Column, south: Column, north: Column
) -> Column:
    """Return the scanline density needed to measure a ring's area in a strip to within ``allowed_error``.

    With scanlines ``h`` apart, the midpoint rule has two error bounds, and meeting either is sufficient. The error
    is at most ``h / 2`` times the total east-west extent of the edges, which suits near-horizontal edges. The rule
    is also exact along a straight edge, so error arises only at the endpoints and is at most ``h * h / 8`` times
    the edge's inverse slope.
    """

    def inverse_slope(edge: Column) -> Column:
        return F.abs(F.try_divide(edge.x2 - edge.x1, edge.y2 - edge.y1))

    def lon_extent(edge: Column) -> Column:
        lat_extent = F.abs(clamp(edge.y2, south, north) - clamp(edge.y1, south, north))
        return F.coalesce(inverse_slope(edge) * lat_extent, F.abs(edge.x2 - edge.x1))

    def endpoint_error_factor(edge: Column) -> Column:
        return F.coalesce(
            inverse_slope(edge), F.when(edge.x1 == edge.x2, 0.0).otherwise(math.inf)
        )

    density_by_extent = array_sum(F.transform("edges", lon_extent)) / (
        2 * allowed_error
    )
    density_by_endpoints = F.sqrt(
        array_sum(F.transform("edges", endpoint_error_factor)) / (4 * allowed_error)
    )
    return F.least(density_by_extent, density_by_endpoints)


def _estimate_area(min_lat: Column, max_lat: Column, samples: int = 5) -> Column:
    """Estimate a ring's area as its height times its median width at a few sampled latitudes.

    Unlike the shoelace formula, this also works for self-intersecting rings.
    """

    def width(sample: Column) -> Column:
        crossings = crossing_longitudes(
            F.col("edges"), min_lat + (max_lat - min_lat) * (sample - 0.5) / samples
        )
        return array_sum(
            F.transform(
                crossings,
                lambda lon, index: clamp(lon, -180.0, 180.0) * (index % 2 * 2 - 1),
            )
        )

    return F.sort_array(F.transform(F.sequence(F.lit(1), F.lit(samples)), width))[
        samples // 2
    ] * (max_lat - min_lat)
