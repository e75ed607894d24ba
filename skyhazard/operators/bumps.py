"""Turbulence detection from aircraft telemetry, independent of pilot reports.

The vertical rate is nearly constant in level flight, so a high standard deviation indicates turbulence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.numbers import floor_to_multiple
from skyhazard.functions.times import HOUR_S, observed_at
from skyhazard.operators.fixes import deduplicate_fixes
from skyhazard.operators.keys import alias_columns

# Maximum absolute vertical rate, in m/s, that counts as level flight.
MAX_LEVEL_VERTICAL_RATE = 5.0

_CELL_HOUR_KEY = ["hour_start", "lat_cell", "lon_cell"]


def aggregate_level_flight(flights: DataFrame) -> DataFrame:
    """Aggregate level flight by aircraft, hour and one-degree cell, with the vertical rate stddev as ``scatter``."""
    fixes = deduplicate_fixes(flights, "on_ground", "vertical_rate")
    return (
        fixes.filter(
            ~F.col("on_ground")
            & F.col("vertical_rate").between(
                -MAX_LEVEL_VERTICAL_RATE, MAX_LEVEL_VERTICAL_RATE
            )
        )
        .groupBy(
            "icao24",
            floor_to_multiple("time_position", HOUR_S).alias("hour_start"),
            *alias_columns(map_cell_columns(point_from_columns()))
        )
        .agg(
            F.count("*").alias("fixes"),
            F.round(F.stddev_pop("vertical_rate"), 9).alias("scatter"),
        )
    )


def find_turbulent_cells(
    segments: DataFrame, reports: DataFrame, min_stddev: float, min_fixes: int
) -> DataFrame:
    """Return the cells and hours with detected turbulence, with the count of rough reports observed in each.

    ``reports`` is the output of ``deduplicate_reports``. Level-flight segments with fewer than ``min_fixes`` fixes
    are too short to be reliable, so they are counted separately.
    """
    is_short = F.col("fixes") < min_fixes
    is_turbulent = F.col("scatter") >= min_stddev
    turbulent_cells = (
        segments.groupBy(*_CELL_HOUR_KEY)
        .agg(
            F.count("*").alias("aircraft"),
            F.count_if(is_turbulent & ~is_short).alias("shaken_aircraft"),
            F.count_if(is_short).alias("brief_passages"),
            F.count_if(is_turbulent & is_short).alias("briefly_shaken"),
            F.max("scatter").alias("max_scatter"),
        )
        .filter(F.col("max_scatter") >= min_stddev)
    )
    hour_start = floor_to_multiple(
        F.coalesce(observed_at(), "ingestion_timestamp"), HOUR_S
    )
    report_counts = (
        reports.filter(point_from_columns().located & is_rough())
        .groupBy(
            hour_start.alias("hour_start"),
            *alias_columns(map_cell_columns(point_from_columns()))
        )
        .agg(F.count("*").alias("rough_reports"))
    )
    return turbulent_cells.join(report_counts, _CELL_HOUR_KEY, "left").withColumns(
        {
            "rough_reports": F.zeroifnull("rough_reports"),
            "unreported": F.isnull("rough_reports"),
        }
    )
