"""Recommend flight levels that avoid reported turbulence.

Levels are multiples of 1,000 feet up to 60,000, so a set of levels fits in a BIGINT bitmask. Any number of
reports around a position can be aggregated into one bitmask in the same stage as the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns, metres_to_feet
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.times import HOUR_S
from skyhazard.operators.cell_join import salted_cell_join, aggregate_per_probe
from skyhazard.operators.enrichment import position_probes
from skyhazard.operators.nearby_reports import in_observation_span, observation_spans

_LEVEL_STEP_FT = 1000
_MAX_ALTITUDE_FT = 60_000

# Recommendations are limited to 5,000 to 45,000 feet. Terrain and aircraft service ceilings are not considered.
_CANDIDATE_LEVELS = list(range(5, 46))


def find_smoother_levels(
    flights: DataFrame, reports: DataFrame, depth_ft: float, max_age_s: int = HOUR_S
) -> DataFrame:
    """Return airborne positions at a rough level, with the nearest non-rough levels above and below.

    A level is rough if it is within ``depth_ft`` of a rough-air report (from ``deduplicate_reports``) that was
    recently observed near the position and received before it.
    """
    altitude_ft = metres_to_feet("baro_altitude")
    level = F.col("level")
    positions = (
        flights.filter(~F.col("on_ground") & altitude_ft.between(0, _MAX_ALTITUDE_FT))
        .withColumn("level", F.round(altitude_ft / _LEVEL_STEP_FT).try_cast("int"))
        .select("seq", "icao24", "time_position", "latitude", "longitude", "level")
    )
    rough_reports = reports.filter(
        is_rough() & F.col("altitude_ft_msl").between(0, _MAX_ALTITUDE_FT)
    )
    spans = observation_spans(
        rough_reports.withColumn("levels", _levels_within(depth_ft)),
        max_age_s,
        "levels",
    )

    probes = position_probes(positions, point_from_columns(), F.col("time_position"))
    matches = salted_cell_join(
        probes,
        spans,
        in_observation_span(max_age_s) & (F.col("report_id") < F.col("seq")),
        "inner",
    )
    aggregated = aggregate_per_probe(
        matches,
        probes,
        rough_reports=F.count_if(F.getbit("levels", level) == 1),
        rough_levels=F.bit_or("levels"),
    )
    smooth_levels = F.filter(
        F.lit(_CANDIDATE_LEVELS),
        lambda candidate: F.getbit("rough_levels", candidate) == 0,
    )
    return aggregated.filter(F.col("rough_reports") > 0).select(
        "seq",
        "icao24",
        (level * _LEVEL_STEP_FT).alias("level_ft"),
        "rough_reports",
        (
            F.array_min(F.filter(smooth_levels, lambda candidate: candidate > level))
            * _LEVEL_STEP_FT
        ).alias("climb_to_ft"),
        (
            F.array_max(F.filter(smooth_levels, lambda candidate: candidate < level))
            * _LEVEL_STEP_FT
        ).alias("descend_to_ft"),
    )


def _levels_within(depth_ft: float) -> Column:
    """Return a bitmask of the levels within ``depth_ft`` of a report's altitude."""

    def bitmask_below(level: Column) -> Column:
        return (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), level.cast("int")) - 1
        )

    if not depth_ft >= 0:
        raise ValueError(f"depth_ft must not be negative, but is {depth_ft}")
    altitude_ft = F.col("altitude_ft_msl")
    min_level = F.ceil(F.greatest(altitude_ft - depth_ft, F.lit(0)) / _LEVEL_STEP_FT)
    max_level = F.floor(
        F.least(altitude_ft + depth_ft, F.lit(_MAX_ALTITUDE_FT)) / _LEVEL_STEP_FT
    )
    return bitmask_below(max_level + 1) - bitmask_below(min_level)
