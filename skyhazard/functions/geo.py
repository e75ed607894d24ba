"""Points, distances and bounding boxes on a spherical Earth. Angles are in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyhazard.functions.numbers import column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
METRES_PER_FOOT = 0.3048


class Point(NamedTuple):
    """A position represented by latitude and longitude columns."""

    lat: Column
    lon: Column

    @property
    def usable(self) -> Column:
        """Whether both coordinates are non-zero. The feeds send 0 for a missing coordinate."""
        return (self.lat != 0) & (self.lon != 0)

    @property
    def in_range(self) -> Column:
        """Whether latitude and longitude are within their valid ranges."""
        return self.lat.between(-90, 90) & self.lon.between(-180, 180)

    @property
    def located(self) -> Column:
        """Whether both coordinates are non-zero and in range."""
        return self.usable & self.in_range


class Box(NamedTuple):
    """A bounding box in degrees, represented by four columns. It does not wrap at the antimeridian."""

    west: Column
    south: Column
    east: Column
    north: Column

    def contains(self, point: Point) -> Column:
        """Check whether the point is strictly inside the box, excluding the boundary."""
        return (
            (self.west < point.lon)
            & (point.lon < self.east)
            & (self.south < point.lat)
            & (point.lat < self.north)
        )

    def touches(self, other: "Box") -> Column:
        """Check whether the boxes intersect, including their boundaries."""
        lon_overlaps = (self.west <= other.east) & (other.west <= self.east)
        return lon_overlaps & (self.south <= other.north) & (other.south <= self.north)

    def grown(self, margin: float) -> "Box":
        """Return the box expanded by ``margin`` on every side."""
        return Box(
            self.west - margin,
            self.south - margin,
            self.east + margin,
            self.north + margin,
        )

    def shared_corner(self, other: "Box") -> Point:
        """Return the south-west corner of the intersection, assuming the boxes intersect."""
        return Point(
            F.greatest(self.south, other.south), F.greatest(self.west, other.west)
        )

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return the four bounds keyed by name for ``withColumns``. Read them back with ``box_from_columns``."""
        return {prefix + side: value for side, value in zip(self._fields, self)}


def point_from_columns(
    lat: Column | str = "latitude", lon: Column | str = "longitude"
) -> Point:
    """Build a point from latitude and longitude columns."""
    return Point(column(lat), column(lon))


def point_from_struct(struct_col: str) -> Point:
    """Build a point from the ``latitude`` and ``longitude`` fields of a struct column."""
    return point_from_columns(f"{struct_col}.latitude", f"{struct_col}.longitude")


def box_from_columns(prefix: str = "") -> Box:
    """Build a box from the prefixed ``west``, ``south``, ``east`` and ``north`` columns."""
    return Box(*(F.col(prefix + side) for side in Box._fields))


def bounding_box(a: Point, b: Point) -> Box:
    """Return the minimum bounding box of two points."""
    return Box(
        F.least(a.lon, b.lon),
        F.least(a.lat, b.lat),
        F.greatest(a.lon, b.lon),
        F.greatest(a.lat, b.lat),
    )


def square_bounding_box(centre: Point, half_width: float) -> Box:
    """Return a square box extending ``half_width`` degrees from the centre on each side."""
    return Box(centre.lon, centre.lat, centre.lon, centre.lat).grown(half_width)


def radius_bounding_box(centre: Point, radius_km: float) -> Box:
    """Return a box containing every point within ``radius_km``. Near a pole it spans all longitudes."""
    angular_radius = radius_km / EARTH_RADIUS_KM * (1 + 1e-6)
    delta_lat = math.degrees(angular_radius)
    sin_delta_lon = math.sin(angular_radius) / F.cos(F.radians(centre.lat))
    delta_lon = F.when(
        F.abs(centre.lat) + delta_lat < 90, F.degrees(F.asin(sin_delta_lon))
    ).otherwise(180.0)
    return Box(
        centre.lon - delta_lon,
        centre.lat - delta_lat,
        centre.lon + delta_lon,
        centre.lat + delta_lat,
    )


def distance_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    lon_term = (
        F.pow(F.sin(F.radians(b.lon - a.lon) / 2), 2)
        * F.cos(F.radians(a.lat))
        * F.cos(F.radians(b.lat))
    )
    haversine = F.pow(F.sin(F.radians(b.lat - a.lat) / 2), 2) + lon_term
    has_coordinates = (a.lat + a.lon + b.lat + b.lon).isNotNull()
    return F.when(
        has_coordinates,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))),
    )


def unit_vector(point: Point, prefix: str = "") -> dict[str, Column]:
    """Convert a point to Cartesian columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z`` on the unit sphere."""
    lat = F.radians(point.lat)
    lon = F.radians(point.lon)
    return {
        f"{prefix}x": F.cos(lat) * F.cos(lon),
        f"{prefix}y": F.cos(lat) * F.sin(lon),
        f"{prefix}z": F.sin(lat),
    }


def vectors_within_km(prefix: str, other_prefix: str, radius_km: float) -> Column:
    """Check whether two ``unit_vector`` positions are at most ``radius_km`` apart, without per-pair trigonometry."""
    deltas = [F.col(prefix + axis) - F.col(other_prefix + axis) for axis in "xyz"]
    return (
        sum(delta * delta for delta in deltas)
        <= (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)) ** 2
    )


def wrap_degrees(angle: Column) -> Column:
    """Normalise an angle to [-180, 180). Values already in that range are preserved exactly."""
    return angle - 360 * F.floor((angle + 180) / 360)


def offset_km(origin: Point, target: Point) -> tuple[Column, Column]:
    """Return the north and east offsets of ``target`` on the local tangent plane at ``origin``."""
    east = wrap_degrees(target.lon - origin.lon) * F.cos(F.radians(origin.lat))
    return (target.lat - origin.lat) * KM_PER_DEGREE, east * KM_PER_DEGREE


def metres_to_feet(metres: Column | str) -> Column:
    """Convert metres to feet, rounded to the nearest foot."""
    return F.round(column(metres) / METRES_PER_FOOT)
