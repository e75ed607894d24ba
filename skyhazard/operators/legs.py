"""Sessionize aircraft fixes into flight legs, and detect takeoffs, landings and trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    Point,
    distance_km,
    point_from_columns,
    point_from_struct,
)
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.numbers import finite_or_null
from skyhazard.operators.fixes import deduplicate_fixes, step_seconds, with_previous_fix
from skyhazard.operators.timeline import Timeline, last_before
from skyhazard.operators.tracks import is_jump
from skyhazard.sources.workspace import materialize

LEG_KEYS = ["icao24", "started_at"]
ROUTE_KEYS = ["from_lat_cell", "from_lon_cell", "to_lat_cell", "to_lon_cell"]


def assign_legs(flights: DataFrame, *columns: str, max_gap_s: int = 900) -> DataFrame:
    """Return fixes with the given columns, their leg's ``started_at`` and the ``previous`` fix in that leg.

    A new leg starts after a gap longer than ``max_gap_s`` or a callsign change. Null and empty callsigns are ignored.
    """
    fixes = deduplicate_fixes(flights, "callsign", *columns).withColumn(
        "callsign", F.nullif("callsign", F.lit(""))
    )
    fixes = materialize(fixes)
    timeline = Timeline.of(fixes, ["icao24"], ["time_position"])

    time = F.col("time_position")
    callsign = F.col("callsign")
    last_seen = F.col("heard")
    scanned = timeline.scan(
        fixes,
        previous=last_before(
            F.struct("time_position", "latitude", "longitude", *columns)
        ),
        heard=last_before(F.when(callsign.isNotNull(), F.struct(callsign, time))),
    )
    gap_end = F.when(F.isnull("previous") | (step_seconds() > max_gap_s), time)
    callsign_change = F.when(
        callsign != last_seen.callsign,
        F.struct(last_seen.time_position.alias("since"), time.alias("at")),
    )
    scanned = timeline.scan(
        scanned,
        last_resumed=last_before(gap_end),
        last_renamed=last_before(callsign_change),
    )
    last_gap_end = F.coalesce(gap_end, "last_resumed")
    last_change = F.coalesce(callsign_change, "last_renamed")
    # A callsign change does not start a new leg if the old callsign was last seen before the gap.
    started_at = F.when(last_change.since >= last_gap_end, last_change.at).otherwise(
        last_gap_end
    )
    return scanned.select(
        *fixes.columns,
        started_at.alias("started_at"),
        F.when(time > started_at, F.col("previous")).alias("previous"),
    )


def is_plausible_fix() -> Column:
    """Check whether a row from ``assign_legs`` starts its leg or is reachable from the previous fix."""
    return F.isnull("previous") | ~is_jump(
        distance_km(point_from_struct("previous"), point_from_columns()), step_seconds()
    )


def route_key_columns(origin: Point, destination: Point) -> list[Column]:
    """Build the ``ROUTE_KEYS`` columns from the half-degree grid cells of the origin and destination."""
    cells = [
        *map_cell_columns(origin, per_degree=2).values(),
        *map_cell_columns(destination, per_degree=2).values(),
    ]
    return [cell.alias(name) for name, cell in zip(ROUTE_KEYS, cells)]


def summarize_legs(flights: DataFrame) -> DataFrame:
    """Return one row per leg with its start and end times, callsign, fix count, maximum altitude and distance flown."""
    return (
        assign_legs(flights, "baro_altitude")
        .groupBy(*LEG_KEYS)
        .agg(
            F.max("time_position").alias("ended_at"),
            F.max("callsign").alias("callsign"),
            F.count("*").alias("fixes"),
            F.max(finite_or_null("baro_altitude")).alias("max_altitude"),
            F.zeroifnull(
                F.sum(distance_km(point_from_struct("previous"), point_from_columns()))
            ).alias("distance_km"),
        )
    )


def find_takeoffs_and_landings(flights: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Return the fixes where ``on_ground`` changed, with the duration of the preceding airborne or ground period."""
    on_ground = F.col("on_ground")
    paired_fixes = _pair_ground_status_fixes(flights, max_gap_s)
    transitions = materialize(
        paired_fixes.filter(on_ground != F.col("previous.on_ground")).drop("previous")
    )
    timeline = Timeline.of(transitions, ["icao24"], ["time_position"])
    prev_transition = F.col("before")
    return timeline.scan(
        transitions, before=last_before(F.struct("on_ground", "time_position"))
    ).select(
        "seq",
        "icao24",
        F.when(on_ground, "landing").otherwise("takeoff").alias("movement"),
        "time_position",
        "latitude",
        "longitude",
        F.when(
            on_ground != prev_transition.on_ground,
            F.try_subtract("time_position", prev_transition.time_position),
        ).alias("since_previous_s"),
    )


def find_trips(flights: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Return ground-to-ground flights without tracking gaps, with half-degree ``ROUTE_KEYS`` and ``duration_s``."""
    on_ground = F.col("on_ground")
    was_airborne = F.col("previous.on_ground").eqNullSafe(False)
    # Only the boundaries of an airborne segment are needed: its first fix and the on-ground fix that ends it.
    boundaries = materialize(
        _pair_ground_status_fixes(flights, max_gap_s).filter(on_ground == was_airborne)
    )
    timeline = Timeline.of(boundaries, ["icao24"], ["time_position"])
    landings = (
        timeline.scan(boundaries, run=last_before(F.struct("previous")))
        .withColumn("origin", F.col("run.previous"))
        .filter(on_ground & F.isnotnull("origin"))
    )
    return landings.select(
        "icao24",
        *route_key_columns(point_from_struct("origin"), point_from_columns()),
        (F.col("time_position") - F.col("origin.time_position")).alias("duration_s"),
    )


def summarize_routes(trips: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft count and exact median duration per route.

    The median keeps one counter per distinct duration in whole seconds, so memory does not scale with trip count.
    """
    return trips.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("trips"),
        F.count_distinct("icao24").alias("aircraft"),
        F.median("duration_s").alias("median_duration_s"),
    )


def _pair_ground_status_fixes(flights: DataFrame, max_gap_s: int) -> DataFrame:
    return with_previous_fix(
        deduplicate_fixes(flights, "on_ground").filter(F.isnotnull("on_ground")),
        max_gap_s,
    )
