"""Track analysis: resampling, extrapolation, and detection of holding patterns, coverage gaps and position jumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    distance_km,
    point_from_columns,
    point_from_struct,
    wrap_degrees,
)
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.numbers import finite_or_null, is_finite
from skyhazard.functions.times import seconds_between
from skyhazard.operators.fixes import (
    deduplicate_fixes,
    step_seconds,
    track_range_window,
    add_overlap_rows,
    with_previous_fix,
    drop_overlap_rows,
)
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.timeline import Timeline, next_value, last_before
from skyhazard.sources.workspace import materialize

# A step is physically impossible if it exceeds both the distance and the speed threshold.
JUMP_KM = 5.0
JUMP_KM_PER_S = 0.5

_METRES_PER_DEGREE = 111195


def resample_tracks(
    flights: DataFrame, every_s: int = 60, max_gap_s: int = 300
) -> DataFrame:
    """Resample each aircraft's track at regular intervals, interpolating linearly without extrapolating."""
    fix_time = F.col("time_position")
    previous = F.col("previous")
    at_time = F.col("at_time")
    last_sample_time = F.try_subtract(fix_time, F.pmod(fix_time, F.lit(every_s)))
    min_time = F.coalesce(previous.time_position + 1, fix_time)
    sample_times = F.when(
        last_sample_time >= min_time,
        F.sequence(last_sample_time, min_time, F.lit(-every_s)),
    )
    samples = with_previous_fix(
        deduplicate_fixes(flights, "baro_altitude").drop("seq"), max_gap_s
    ).withColumn("at_time", F.explode(sample_times))

    fraction = (at_time - previous.time_position) / (fix_time - previous.time_position)
    lon_delta = F.col("longitude") - previous.longitude
    altitude_delta = finite_or_null("baro_altitude") - finite_or_null(
        previous.baro_altitude
    )
    interpolated_cols = {
        "latitude": previous.latitude
        + fraction * (F.col("latitude") - previous.latitude),
        "longitude": F.when(
            F.abs(lon_delta) <= 180, previous.longitude + fraction * lon_delta
        ).otherwise(
            wrap_degrees(previous.longitude + fraction * wrap_degrees(lon_delta))
        ),
        "baro_altitude": previous.baro_altitude + fraction * altitude_delta,
    }
    is_interpolated = at_time != fix_time
    return samples.select(
        "icao24",
        "at_time",
        *(
            F.when(is_interpolated, value).otherwise(F.col(name)).alias(name)
            for name, value in interpolated_cols.items()
        ),
        is_interpolated.alias("interpolated"),
    )


def extrapolate_positions(flights: DataFrame, ahead_s: float) -> DataFrame:
    """Return airborne records with a usable course, adding ``ahead_lat`` and ``ahead_lon`` by dead reckoning."""
    position = point_from_columns()
    is_moving = (
        ~F.col("on_ground")
        & F.col("velocity").between(0, 400)
        & is_finite("true_track")
    )
    distance_deg = F.col("velocity") * ahead_s / _METRES_PER_DEGREE
    course = F.radians("true_track")
    return flights.filter(
        is_moving & position.located & (F.abs(position.lat) <= 85)
    ).withColumns(
        {
            "ahead_lat": position.lat + distance_deg * F.cos(course),
            "ahead_lon": wrap_degrees(
                position.lon
                + distance_deg * F.sin(course) / F.cos(F.radians(position.lat))
            ),
        }
    )


def find_holding_patterns(
    flights: DataFrame, window_s: int = 600, max_gap_s: int = 120
) -> DataFrame:
    """Find runs of consecutive fixes at which an aircraft had turned a full circle within the trailing window."""
    fixes = deduplicate_fixes(flights, "on_ground", "true_track")
    airborne = fixes.filter(~F.col("on_ground") & F.col("true_track").between(0, 360))
    track_window = track_range_window()
    heading = F.floor("true_track")
    within_max_gap = (
        seconds_between(F.lag("time_position").over(track_window), "time_position")
        <= max_gap_s
    )
    is_circling = F.abs("turned") >= 360
    # Detecting the start of a run requires a full lookback window for the previous fix too.
    marked = (
        add_overlap_rows(airborne, back_s=2 * window_s + max_gap_s)
        .withColumn(
            "turn",
            F.when(
                within_max_gap,
                wrap_degrees(heading - F.lag(heading).over(track_window)),
            ).otherwise(0),
        )
        .withColumn(
            "turned", F.sum("turn").over(track_window.rangeBetween(1 - window_s, 0))
        )
        .withColumn(
            "start",
            F.when(
                ~F.lag(is_circling, 1, False).over(track_window), F.col("time_position")
            ),
        )
    )
    circling_fixes = materialize(
        drop_overlap_rows(marked)
        .filter(is_circling)
        .select("icao24", "time_position", "latitude", "longitude", "turned", "start")
    )
    timeline = Timeline.of(circling_fixes, ["icao24"], ["time_position"])
    return (
        timeline.scan(circling_fixes, earlier_start=last_before(F.col("start")))
        .groupBy("icao24", F.coalesce("start", "earlier_start").alias("started_at"))
        .agg(
            F.max("time_position").alias("ended_at"),
            F.count("*").alias("fixes"),
            F.min_by("latitude", "time_position").alias("latitude"),
            F.min_by("longitude", "time_position").alias("longitude"),
            F.when(F.min_by("turned", "time_position") > 0, "right")
            .otherwise("left")
            .alias("direction"),
        )
    )


def is_jump(km: Column, seconds: Column) -> Column:
    """Return whether a step is physically impossible for an aircraft."""
    return (km > JUMP_KM) & (km > JUMP_KM_PER_S * seconds)


def count_gaps_per_cell(
    flights: DataFrame, silence_s: int, max_gap_s: int
) -> DataFrame:
    """Count the plausible airborne steps and the coverage gaps that start in each one-degree cell.

    ``gaps`` are steps longer than ``silence_s``. Intervals over ``max_gap_s`` may span two flights, so they count as
    ``long_gaps`` instead of steps. ``never_returned`` counts final fixes more than ``silence_s`` before the feed ends.
    """
    fixes = materialize(deduplicate_fixes(flights, "on_ground").drop("seq"))
    feed_end_time = F.lit(fixes.agg(F.max("time_position")).first()[0])
    fix = F.struct("time_position", "latitude", "longitude", "on_ground")
    steps = Timeline.of(fixes, ["icao24"], ["time_position"]).scan(
        fixes, next=next_value(fix)
    )

    seconds = seconds_between("time_position", "next.time_position")
    is_long_gap = seconds > max_gap_s
    is_step = (
        ~is_long_gap
        & ~F.col("next.on_ground")
        & ~is_jump(
            distance_km(point_from_columns(), point_from_struct("next")), seconds
        )
    )
    is_gap = is_step & (seconds > silence_s)
    is_lost = F.isnull("next") & (
        seconds_between("time_position", feed_end_time) > silence_s
    )
    total_gap_s = F.zeroifnull(F.sum(F.when(is_gap, seconds)))
    return (
        steps.filter(~F.col("on_ground") & (is_step | is_long_gap | is_lost))
        .groupBy(*alias_columns(map_cell_columns(point_from_columns())))
        .agg(
            F.count_if(is_step).alias("steps"),
            F.count_if(is_gap).alias("gaps"),
            F.count_if(is_long_gap).alias("long_gaps"),
            F.count_if(is_lost).alias("never_returned"),
            F.count_distinct(
                F.when(is_gap | is_long_gap | is_lost, F.col("icao24"))
            ).alias("aircraft_lost"),
            total_gap_s.alias("unseen_s"),
            F.try_divide(total_gap_s, F.sum(F.when(is_step, seconds))).alias(
                "unseen_share"
            ),
        )
    )


def find_addresses_with_jumps(flights: DataFrame, min_jumps: int = 10) -> DataFrame:
    """Find addresses with jumps, flagging one as ``shared`` if its jumps reach ``min_jumps`` and 10% of its steps."""
    fixes = materialize(deduplicate_fixes(flights, "callsign").drop("seq"))
    timeline = Timeline.of(fixes, ["icao24"], ["time_position"])
    steps = timeline.scan(
        fixes, previous=last_before(F.struct("time_position", "latitude", "longitude"))
    )
    jump_km = F.when(is_jump(F.col("km"), step_seconds()), F.col("km"))
    jumps = F.col("jumps")
    return (
        steps.withColumn(
            "km", distance_km(point_from_struct("previous"), point_from_columns())
        )
        .groupBy("icao24")
        .agg(
            F.count("km").alias("steps"),
            F.count(jump_km).alias("jumps"),
            F.max(jump_km).alias("longest_jump_km"),
            F.count_distinct(F.nullif("callsign", F.lit(""))).alias("callsigns"),
        )
        .filter(jumps > 0)
        .withColumn("shared", (jumps >= min_jumps) & (jumps * 10 >= F.col("steps")))
    )
