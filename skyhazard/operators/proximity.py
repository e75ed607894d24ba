"""Detect close approaches between airborne aircraft.

Each fix is matched to the fixes shortly after it using the cell join, with the altitude band as an additional join
key. To handle skew, hot cells are partitioned by time, and spikes at a single timestamp are spread across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    box_from_columns,
    radius_bounding_box,
    distance_km,
    point_from_columns,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.numbers import floor_to_multiple, is_finite
from skyhazard.functions.times import HOUR_S, seconds_between
from skyhazard.operators.cell_join import Probes, Spans, join_matching_pairs
from skyhazard.operators.fixes import deduplicate_fixes
from skyhazard.sources.workspace import materialize

_FIX_COLUMNS = ["time_position", "icao24", "latitude", "longitude", "baro_altitude"]

# Altitude band size as a multiple of the vertical threshold, so only one fix in four has to search a second band.
_BAND_SIZE_FACTOR = 8


def find_close_approaches(
    flights: DataFrame, within_km: float, within_m: float, within_s: int
) -> DataFrame:
    """Aggregate fix pairs within the distance, altitude and time thresholds by airborne aircraft pair and hour."""
    if not (within_km > 0 and within_m > 0 and within_s >= 0):
        raise ValueError(
            f"no two fixes are within {within_km} km, {within_m} m and {within_s} s"
        )
    fixes = deduplicate_fixes(flights, "on_ground", "baro_altitude")
    airborne_fixes = materialize(
        fixes.filter(~F.col("on_ground") & is_finite("baro_altitude")).select(
            *_FIX_COLUMNS
        )
    )

    address = F.col("icao24")
    other_address = F.col("later_icao24")
    close_pairs = (
        _candidate_pairs(airborne_fixes, within_km, within_m, within_s)
        .withColumn(
            "km",
            distance_km(
                point_from_columns(),
                point_from_columns("later_latitude", "later_longitude"),
            ),
        )
        .filter(F.col("km") < within_km)
    )
    return close_pairs.groupBy(
        F.least(address, other_address).alias("first_icao24"),
        F.greatest(address, other_address).alias("second_icao24"),
        floor_to_multiple("time_position", HOUR_S).alias("hour_start"),
    ).agg(
        F.count("*").alias("close_pairs"),
        F.min("km").alias("min_distance_km"),
        F.min("time_position").alias("first_time"),
    )


def _candidate_pairs(
    fixes: DataFrame, within_km: float, within_m: float, within_s: int
) -> DataFrame:
    """Join each fix to the ``later_`` fixes of other aircraft that are close in time, altitude and latitude."""

    def to_band(altitude: Column) -> Column:
        return F.floor(altitude / (_BAND_SIZE_FACTOR * within_m))

    altitude = F.col("baro_altitude")
    later_altitude = F.col("later_baro_altitude")
    time = F.col("time_position")
    later_fixes = fixes.toDF(*(f"later_{name}" for name in _FIX_COLUMNS))
    later_fixes = later_fixes.withColumn(
        "cell",
        DEGREE_GRID.cell(point_from_columns("later_latitude", "later_longitude")),
    )
    search_cells = DEGREE_GRID.cover(
        fixes.withColumns(
            radius_bounding_box(point_from_columns(), within_km).columns()
        ),
        box_from_columns(),
    )
    search_cells = search_cells.withColumn(
        "band",
        F.explode(
            F.sequence(to_band(altitude - within_m), to_band(altitude + within_m))
        ),
    )

    address = F.col("icao24")
    other_address = F.col("later_icao24")
    gap_s = seconds_between(time, "later_time_position")
    # Fixes with the same timestamp match in both directions, so break the tie by address to avoid duplicates.
    is_ordered_pair = F.when(gap_s == 0, address < other_address).otherwise(
        address != other_address
    )
    is_within_altitude = (F.col("band") == to_band(later_altitude)) & (
        F.abs(altitude - later_altitude) < within_m
    )
    return join_matching_pairs(
        Probes(
            later_fixes,
            F.col("later_time_position"),
            key=("later_icao24", "later_time_position"),
        ),
        Spans(search_cells, time, time.cast("double") + within_s),
        F.col("later_latitude").between(
            box_from_columns().south, box_from_columns().north
        )
        & gap_s.between(0, within_s)
        & is_within_altitude
        & is_ordered_pair,
    )
