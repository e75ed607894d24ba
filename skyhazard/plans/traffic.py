"""Traffic analytics: tracks, flights and movements from the stored flight table."""

from pyspark.sql import DataFrame, SparkSession

from skyhazard.operators import legs, summaries, tracks, updates
from skyhazard.operators.proximity import find_close_approaches
from skyhazard.operators.simplification import split_tracks, simplify_tracks
from skyhazard.operators.untangling import assign_track_ids
from skyhazard.sources.sinks import DailyTable
from skyhazard.sources.tables import read_table, write_table
from skyhazard.sources.workspace import resolve_output_dir


def track_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each update's change in time, altitude, speed and position from the aircraft's previous state."""
    return updates.compute_update_deltas(read_table(spark, data_dir, "flights"))


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in each aircraft's updates."""
    return updates.forward_fill(read_table(spark, data_dir, "flights"))


def airspace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time traffic snapshots at five-minute intervals, for replay and incident review."""
    return updates.build_traffic_snapshots(read_table(spark, data_dir, "flights"))


def flight_legs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each aircraft's positions into flight legs, with times, distance flown and maximum altitude."""
    leg_summaries = legs.summarize_legs(read_table(spark, data_dir, "flights"))
    return write_table(leg_summaries, f"{resolve_output_dir(spark, output_dir)}/legs")


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings from the on-ground flag, with the time since the previous movement."""
    return legs.find_takeoffs_and_landings(read_table(spark, data_dir, "flights"))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and median duration for each origin-destination pair."""
    return legs.summarize_routes(
        legs.find_trips(read_table(spark, data_dir, "flights"))
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular tracks to whole minutes, so that aircraft can be compared at the same instant."""
    return tracks.resample_tracks(read_table(spark, data_dir, "flights"))


def track_simplification(
    spark: SparkSession, data_dir: str, tolerance_deg: float = 0.01
) -> DataFrame:
    """Simplify tracks to fewer points while preserving their shape, for maps and long-term storage."""
    return simplify_tracks(
        split_tracks(read_table(spark, data_dir, "flights")), tolerance_deg
    )


def detect_holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft in holding patterns, a common indicator of weather delays."""
    return tracks.find_holding_patterns(read_table(spark, data_dir, "flights"))


def proximity_events(
    spark: SparkSession,
    data_dir: str,
    within_km: float = 9.26,
    within_m: float = 300,
    within_s: int = 30,
) -> DataFrame:
    """Find close approaches between airborne aircraft, by default within 5 NM horizontally and 300 m vertically."""
    return find_close_approaches(
        read_table(spark, data_dir, "flights"), within_km, within_m, within_s
    )


def find_reception_gaps(
    spark: SparkSession, data_dir: str, silence_s: int = 300, max_gap_s: int = 3600
) -> DataFrame:
    """Find where airborne aircraft drop out of the feed and therefore cannot be checked against hazards.

    A gap lasts over ``silence_s`` and up to ``max_gap_s``, and is attributed to the one-degree cell where it began.
    Longer gaps and aircraft that never reappear are counted in separate columns.
    """
    return tracks.count_gaps_per_cell(
        read_table(spark, data_dir, "flights"), silence_s, max_gap_s
    )


def find_shared_address_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses with implausible position jumps, which indicate a shared address or bad position data."""
    return tracks.find_addresses_with_jumps(read_table(spark, data_dir, "flights"))


def split_shared_address_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the positions of each suspected shared address into separate, physically plausible tracks."""
    flights = read_table(spark, data_dir, "flights")
    return assign_track_ids(
        flights,
        tracks.find_addresses_with_jumps(flights).filter("shared").select("icao24"),
    )


def build_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic by day and country of registration, with subtotals and a grand total."""
    return summaries.roll_up_traffic(read_table(spark, data_dir, "flights"))


def estimate_distinct_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct aircraft per area and day from stored sketches, which merge without rereading positions.

    Each run overwrites the sketches for the days in its input. The totals also include previously stored days.
    """
    sketches = summaries.build_aircraft_sketches(read_table(spark, data_dir, "flights"))
    table = DailyTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/aircraft_sketches",
        sketches.schema,
    )
    table.replace_days(sketches.hint("rebalance", "ingest_day"))
    return summaries.merge_aircraft_sketches(table.read())
