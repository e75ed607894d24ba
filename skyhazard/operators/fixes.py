"""Position fixes and skew-resistant windows over them.

A *fix* is a record with valid coordinates, an ICAO address and a position time, deduplicated by address and second.
This limits a six-hour time bucket to 21,600 rows, even for an address shared by many aircraft. Windows are
partitioned by address and bucket, and fixes near a boundary are copied to the adjacent bucket as overlap rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.numbers import clamp
from skyhazard.functions.times import HOUR_S, MAX_EPOCH_S, seconds_between
from skyhazard.operators.keys import earliest_per_key
from skyhazard.operators.timeline import Timeline

_TIME_BUCKET_S = 6 * HOUR_S


def filter_timed_positions(flights: DataFrame) -> DataFrame:
    """Return the records with valid coordinates, an ICAO address and a position time."""
    return flights.filter(
        F.isnotnull("icao24")
        & F.isnotnull("time_position")
        & point_from_columns().located
    )


def deduplicate_fixes(flights: DataFrame, *columns: str) -> DataFrame:
    """Keep the first record received per ICAO address and second, with its position and the given columns."""
    positions = filter_timed_positions(flights).select(
        "icao24", "time_position", "seq", "latitude", "longitude", *columns
    )
    return earliest_per_key(positions, ["icao24", "time_position"], "seq")


def add_overlap_rows(fixes: DataFrame, back_s: int, ahead_s: int = 0) -> DataFrame:
    """Replicate fixes across time buckets so ``track_window`` covers at least the given lookback and lookahead."""
    replicated = fixes.withColumn(
        "_stretch", F.explode(F.sequence(_stretch(-ahead_s), _stretch(back_s)))
    )
    return replicated.withColumn(
        "_bounded_time", clamp(F.col("time_position"), -MAX_EPOCH_S, MAX_EPOCH_S)
    )


def track_window() -> WindowSpec:
    """Return a time-ordered window per aircraft, for use between ``add_overlap_rows`` and ``drop_overlap_rows``."""
    return Window.partitionBy("icao24", "_stretch").orderBy("time_position")


def track_range_window() -> WindowSpec:
    """Return ``track_window`` ordered by clamped time, so range frames in seconds cannot overflow on extreme values."""
    return track_window().orderBy("_bounded_time")


def drop_overlap_rows(fixes: DataFrame) -> DataFrame:
    """Drop the copies created by ``add_overlap_rows``, leaving one row per fix."""
    return fixes.filter(F.col("_stretch") == _stretch(0)).drop(
        "_stretch", "_bounded_time"
    )


def with_previous_fix(
    fixes: DataFrame, max_gap_s: int, drop_repeats: bool = False
) -> DataFrame:
    """Add ``previous``: the aircraft's preceding fix, or null if there is none within ``max_gap_s``.

    With ``drop_repeats``, the input may contain duplicates per address and second. Only the first received is kept.
    """
    bucketed = add_overlap_rows(fixes, max_gap_s)
    if drop_repeats:
        is_duplicate = F.lag("time_position").over(
            track_window().orderBy("time_position", "seq")
        ) == F.col("time_position")
        bucketed = (
            bucketed.withColumn("_repeat", F.coalesce(is_duplicate, F.lit(False)))
            .filter(~F.col("_repeat"))
            .drop("_repeat")
        )
    previous_fix = F.lag(
        F.struct(*(name for name in fixes.columns if name != "icao24"))
    ).over(track_window())
    paired = drop_overlap_rows(bucketed.withColumn("previous", previous_fix))
    return paired.withColumn(
        "previous", F.when(step_seconds() <= max_gap_s, F.col("previous"))
    )


def pair_consecutive_fixes(flights: DataFrame, max_gap_s: int) -> DataFrame:
    """The ``position_fixes``, each ``with_previous_fix``, for one shuffle of most rows instead of two.

    Repeats are dropped in the sort that pairs the fixes. Only an address with more than a task's share of the rows is
    reduced to its fixes beforehand, so that it cannot overload its stretches.
    """
    is_hot_key = F.xxhash64("icao24").isin(
        list(Timeline.of(flights, ["icao24"], []).hot_hashes)
    )
    hot_key_fixes = deduplicate_fixes(flights.filter(is_hot_key))
    positions = hot_key_fixes.unionByName(
        filter_timed_positions(flights.filter(~is_hot_key)).select(
            *hot_key_fixes.columns
        )
    )
    return with_previous_fix(positions, max_gap_s, drop_repeats=True)


def step_seconds() -> Column:
    """Return the seconds elapsed since the fix in ``previous``."""
    return seconds_between("previous.time_position", "time_position")


def _stretch(offset_s: int) -> Column:
    return F.floor((F.col("time_position").cast("double") + offset_s) / _TIME_BUCKET_S)
