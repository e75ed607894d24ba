"""Planar geometry on polygon rings, implemented as array expressions.

A ring is an implicitly closed ``array<struct<x, y>>`` of longitudes and latitudes. Its edges are an
``array<struct<x1, y1, x2, y2>>``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import bind_once
from skyhazard.functions.geo import Box, Point
from skyhazard.functions.numbers import clamp

# Points within this distance of an edge, in degrees, are treated as lying on it.
TOLERANCE = 1e-9

_EDGES_PER_CHAIN = 8


def ring_edges(ring: Column) -> Column:
    """Build one edge per vertex, with the last edge closing the ring."""

    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        return F.struct(
            start.x.alias("x1"),
            start.y.alias("y1"),
            end.x.alias("x2"),
            end.y.alias("y2"),
        )

    return F.transform(ring, build_edge)


def ring_bounds(ring: Column) -> Box:
    """Return the ring's minimum bounding box."""
    return Box(
        F.array_min(ring.x),
        F.array_min(ring.y),
        F.array_max(ring.x),
        F.array_max(ring.y),
    )


def deduplicate_vertices(ring: Column) -> Column:
    """Remove consecutive duplicate vertices, then drop the last vertex if it repeats the first."""

    def open_ring(vertices: Column) -> Column:
        is_closed = (F.size(vertices) > 1) & (vertices[0] == F.element_at(vertices, -1))
        return F.when(is_closed, F.slice(vertices, 1, F.size(vertices) - 1)).otherwise(
            vertices
        )

    return bind_once(
        F.filter(
            ring, lambda vertex, index: ~vertex.eqNullSafe(F.get(ring, index - 1))
        ),
        open_ring,
    )


def signed_area(edges: Column) -> Column:
    """Compute the area in square degrees using the shoelace formula. Positive for a counter-clockwise ring."""
    return (
        F.aggregate(
            edges,
            F.lit(0.0),
            lambda acc, edge: acc + (edge.x1 * edge.y2 - edge.x2 * edge.y1),
        )
        / 2
    )


def crossing_longitudes(edges: Column, lat: Column) -> Column:
    """Return the longitudes where the edges cross ``lat``, sorted west to east. They form entry/exit pairs."""
    crossing_edges = F.filter(edges, lambda edge: _crosses_latitude(edge, lat))
    return F.sort_array(
        F.transform(crossing_edges, lambda edge: longitude_at(edge, lat))
    )


def longitude_at(edge: Column, lat: Column) -> Column:
    """Return the longitude where the line through an edge crosses ``lat``, or null for a horizontal edge."""
    return edge.x1 + F.try_divide(
        (edge.x2 - edge.x1) * (lat - edge.y1), edge.y2 - edge.y1
    )


def clipped_longitude_range(
    edge: Column, south: Column, north: Column
) -> tuple[Column, Column]:
    """Return the min and max longitude of an edge clipped to a latitude range. The edge must overlap the range."""
    endpoint_lons = [
        F.when(y.between(south, north), x).otherwise(
            longitude_at(edge, clamp(y, south, north))
        )
        for x, y in ((edge.x1, edge.y1), (edge.x2, edge.y2))
    ]
    return F.least(*endpoint_lons), F.greatest(*endpoint_lons)


def overlaps_latitude_range(edge: Column, south: Column, north: Column) -> Column:
    """Check whether an edge overlaps the inclusive latitude range [south, north]."""
    return (F.greatest(edge.y1, edge.y2) >= south) & (
        F.least(edge.y1, edge.y2) <= north
    )


def intersects_east_ray(edge: Column, point: Point) -> Column:
    """Check whether an edge crosses a ray cast east from the point. An odd crossing count means it is in the ring."""
    return _crosses_latitude(edge, point.lat) & (
        point.lon < longitude_at(edge, point.lat)
    )


def is_on_edge(edge: Column, point: Point) -> Column:
    """Check whether the point is within ``TOLERANCE`` of the edge."""
    dx = edge.x2 - edge.x1
    dy = edge.y2 - edge.y1
    px = point.lon - edge.x1
    py = point.lat - edge.y1
    fraction = clamp(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), 0.0, 1.0)
    in_bounds = _edge_bounds(edge).grown(2 * TOLERANCE).contains(point)
    return in_bounds & (
        F.pow(px - fraction * dx, 2) + F.pow(py - fraction * dy, 2) <= TOLERANCE**2
    )


def contains_point(edges: Column, point: Point) -> Column:
    """Run an even-odd point-in-polygon test. ``edges`` only needs the edges that span the point's latitude."""
    return (
        F.size(F.filter(edges, lambda edge: intersects_east_ray(edge, point))) % 2 == 1
    )


def strictly_contains_point(edges: Column, point: Point) -> Column:
    """Like ``contains_point``, but exclude points on the boundary."""
    return contains_point(edges, point) & ~F.exists(
        edges, lambda edge: is_on_edge(edge, point)
    )


def edge_chains(edges: Column) -> Column:
    """Group consecutive edges into chains, each with a bounding box, for ``any_edge_pair``."""

    def add_bounds(chain: Column) -> Column:
        xs = F.concat(chain.x1, chain.x2)
        ys = F.concat(chain.y1, chain.y2)
        bounds = Box(
            F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
        ).grown(TOLERANCE)
        return F.struct(
            chain.alias("edges"),
            *(value.alias(side) for side, value in bounds.columns().items())
        )

    starts = F.sequence(F.lit(1), F.array_size(edges), F.lit(_EDGES_PER_CHAIN))
    return F.transform(
        F.transform(starts, lambda start: F.slice(edges, start, _EDGES_PER_CHAIN)),
        add_bounds,
    )


def any_edge_pair(
    left_chains: Column,
    right_chains: Column,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    """Check whether any left/right edge pair satisfies ``predicate``, skipping chains with disjoint bounding boxes."""

    def chains_match(a: Column, b: Column) -> Column:
        bounds_overlap = Box(*(a[side] for side in Box._fields)).touches(
            Box(*(b[side] for side in Box._fields))
        )
        return bounds_overlap & F.exists(
            a.edges,
            lambda left: F.exists(b.edges, lambda right: predicate(left, right)),
        )

    return F.exists(
        left_chains, lambda a: F.exists(right_chains, lambda b: chains_match(a, b))
    )


def edges_cross(a: Column, b: Column) -> Column:
    """Check whether each edge's endpoints lie on opposite sides of the other's line, by more than ``TOLERANCE``."""
    return (
        _separates_endpoints(a, b)
        & _separates_endpoints(b, a)
        & _endpoints_off_line(a, b)
        & _endpoints_off_line(b, a)
    )


def edges_meet(a: Column, b: Column) -> Column:
    """Check whether the edges intersect or the start point of one lies on the other.

    Applied to all edge pairs of two rings, this finds every contact, since each vertex starts an edge.
    """
    intersect = (
        _separates_endpoints(a, b)
        & _separates_endpoints(b, a)
        & _edge_bounds(a).touches(_edge_bounds(b))
    )
    return intersect | is_on_edge(a, _start_point(b)) | is_on_edge(b, _start_point(a))


def _start_point(edge: Column) -> Point:
    return Point(edge.y1, edge.x1)


def _end_point(edge: Column) -> Point:
    return Point(edge.y2, edge.x2)


def _edge_length(edge: Column) -> Column:
    return F.sqrt(F.pow(edge.x2 - edge.x1, 2) + F.pow(edge.y2 - edge.y1, 2))


def _edge_bounds(edge: Column) -> Box:
    west = F.least(edge.x1, edge.x2)
    east = F.greatest(edge.x1, edge.x2)
    return Box(west, F.least(edge.y1, edge.y2), east, F.greatest(edge.y1, edge.y2))


def _crosses_latitude(edge: Column, lat: Column) -> Column:
    return (edge.y1 > lat) != (edge.y2 > lat)


def _cross_product(edge: Column, point: Point) -> Column:
    """Return the point's signed distance from the edge's line (positive on the left) times the edge length."""
    return (edge.x2 - edge.x1) * (point.lat - edge.y1) - (edge.y2 - edge.y1) * (
        point.lon - edge.x1
    )


def _separates_endpoints(edge: Column, other: Column) -> Column:
    return (
        _cross_product(edge, _start_point(other))
        * _cross_product(edge, _end_point(other))
        < 0
    )


def _endpoints_off_line(edge: Column, other: Column) -> Column:
    min_cross = F.least(
        F.abs(_cross_product(edge, _start_point(other))),
        F.abs(_cross_product(edge, _end_point(other))),
    )
    return min_cross > TOLERANCE * _edge_length(edge)
