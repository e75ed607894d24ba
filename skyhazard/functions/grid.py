"""A fixed latitude and longitude grid that turns spatial joins into equi-joins.

Grid columns wrap at the antimeridian and latitudes are clamped at the poles. Even out-of-range coordinates
therefore map to a cell, and no box covers more cells than the grid contains.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import Box, Point
from skyhazard.functions.numbers import clamp

_LONGITUDE_LIMIT = 1e12


@dataclass(frozen=True)
class Grid:
    """A grid with ``per_degree`` square cells per degree, each identified by an integer id."""

    per_degree: float = 1

    @property
    def width(self) -> int:
        """The number of cells per grid row."""
        return round(360 * self.per_degree)

    def row(self, lat: Column) -> Column:
        """Return the grid row index for a latitude."""
        return F.floor(clamp(lat, -90.0, 90.0) * self.per_degree)

    def cell(self, point: Point) -> Column:
        """Return the id of the cell containing the point."""
        return self._cell(self.row(point.lat), self._column(point.lon))

    def cover_rows(self, df: DataFrame, bounds: Box) -> DataFrame:
        """Explode each record into one row per ``grid_row`` that its box intersects."""
        return df.withColumn(
            "grid_row",
            F.explode(F.sequence(self.row(bounds.south), self.row(bounds.north))),
        )

    def cover_columns(self, df: DataFrame, bounds: Box) -> DataFrame:
        """Explode ``cover_rows`` output into one row per ``cell`` that the box intersects in its ``grid_row``."""
        first_column = self._column(bounds.west)
        last_column = F.least(self._column(bounds.east), first_column + self.width - 1)
        return (
            df.withColumn(
                "grid_column", F.explode(F.sequence(first_column, last_column))
            )
            .withColumn("cell", self._cell(F.col("grid_row"), F.col("grid_column")))
            .drop("grid_row", "grid_column")
        )

    def cover(self, df: DataFrame, bounds: Box) -> DataFrame:
        """Explode each record into one row per distinct ``cell`` that its box intersects."""
        return self.cover_columns(self.cover_rows(df, bounds), bounds)

    def sides_in_cell(self, bounds: Box) -> Box:
        """Return the box's bounds, with null for those outside the current ``cell``.

        Use on the output of ``cover``. The box must span less than 360 degrees of longitude.
        """
        width = F.lit(self.width)
        row = F.floor(F.col("cell") / width)
        column = F.pmod("cell", width)
        west, east = (
            F.when(F.pmod(self._column(lon), width) == column, lon)
            for lon in (bounds.west, bounds.east)
        )
        south, north = (
            F.when(self.row(lat) == row, lat) for lat in (bounds.south, bounds.north)
        )
        return Box(west, south, east, north)

    def _column(self, lon: Column) -> Column:
        return F.floor(
            clamp(lon, -_LONGITUDE_LIMIT, _LONGITUDE_LIMIT) * self.per_degree
        )

    def _cell(self, row: Column, column: Column) -> Column:
        return (row * self.width + F.pmod(column, F.lit(self.width))).cast("int")


DEGREE_GRID = Grid()


def map_cell_columns(point: Point, per_degree: int = 1) -> dict[str, Column]:
    """Return ``lat_cell`` and ``lon_cell`` map bins by scaling the coordinates and rounding down."""
    return {
        "lat_cell": F.floor(point.lat * per_degree).try_cast("int"),
        "lon_cell": F.floor(point.lon * per_degree).try_cast("int"),
    }
