"""Operators on aircraft records in arrival order: deltas, forward fill, deduplication and historical snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import distance_km, point_from_columns, point_from_struct
from skyhazard.functions.numbers import finite_or_null
from skyhazard.functions.times import utc_day
from skyhazard.operators.keys import latest_per_key
from skyhazard.operators.timeline import Timeline, last_before
from skyhazard.schemas import FLIGHT


def compute_update_deltas(flights: DataFrame) -> DataFrame:
    """Compute each record's deltas from the previous record for the same address, in arrival order."""
    state_cols = [
        "seq",
        "ingestion_timestamp",
        "baro_altitude",
        "velocity",
        "latitude",
        "longitude",
    ]
    rows = flights.select("icao24", *state_cols)
    with_previous = Timeline.of(rows, ["icao24"], ["seq"]).scan(
        rows, previous=last_before(F.struct(*state_cols))
    )

    def delta(name: str) -> Column:
        return finite_or_null(name) - finite_or_null(f"previous.{name}")

    position = point_from_columns()
    previous_position = point_from_struct("previous")
    return with_previous.select(
        "seq",
        "icao24",
        F.col("previous.seq").alias("previous_seq"),
        delta("ingestion_timestamp").alias("elapsed_s"),
        delta("baro_altitude").alias("climb_m"),
        delta("velocity").alias("speed_change"),
        F.when(
            position.located & previous_position.located,
            distance_km(previous_position, position),
        ).alias("distance_km"),
    )


def forward_fill(flights: DataFrame) -> DataFrame:
    """Fill missing values with the last known value for the same address, dropping records without an address."""
    position = F.struct("latitude", "longitude", F.col("seq").alias("position_seq"))
    fill_cols = {
        "callsign": F.nullif("callsign", F.lit("")),
        "position": F.when(point_from_columns().located, position),
        "baro_altitude": finite_or_null("baro_altitude"),
        "velocity": finite_or_null("velocity"),
    }
    rows = (
        flights.filter(F.isnotnull("icao24"))
        .withColumns(fill_cols)
        .select("seq", "icao24", *fill_cols)
    )
    last_known = {f"earlier_{name}": last_before(F.col(name)) for name in fill_cols}
    return (
        Timeline.of(rows, ["icao24"], ["seq"])
        .scan(rows, **last_known)
        .withColumns({name: F.coalesce(name, f"earlier_{name}") for name in fill_cols})
        .select("seq", "icao24", "callsign", "position.*", "baro_altitude", "velocity")
    )


def deduplicate_states(flights: DataFrame) -> DataFrame:
    """Deduplicate polled states, keeping the first arrival with the number of ``copies`` and the last ingestion time."""
    dedup_keys = [name for name in FLIGHT.names if name != "ingestion_timestamp"]
    states = flights.groupBy(*dedup_keys).agg(
        F.min("seq").alias("seq"),
        F.min_by("ingestion_timestamp", "seq").alias("ingestion_timestamp"),
        F.max("ingestion_timestamp").alias("last_ingested_at"),
        F.count("*").alias("copies"),
    )
    day = utc_day("ingestion_timestamp").alias("ingest_day")
    return states.select("seq", *FLIGHT.names, "last_ingested_at", "copies", day)


def build_traffic_snapshots(
    flights: DataFrame, every_s: int = 300, ttl_ticks: int = 3
) -> DataFrame:
    """Snapshot each aircraft's latest position at regular intervals. A position expires after ``ttl_ticks`` snapshots."""
    output_cols = [
        "seq",
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
        "on_ground",
    ]
    keys = ["icao24", "tick"]
    sort_key = F.struct("ingestion_timestamp", "seq")
    rows = flights.filter(F.isnotnull("icao24") & point_from_columns().located).select(
        "icao24",
        F.ceil(F.col("ingestion_timestamp") / every_s).alias("tick"),
        "ingestion_timestamp",
        *output_cols,
    )
    # Only the latest record per tick can appear in a snapshot, so deduplicate before exploding.
    ticks = F.array(*(F.try_add("tick", F.lit(offset)) for offset in range(ttl_ticks)))
    carried_forward = latest_per_key(rows, keys, sort_key).withColumn(
        "tick", F.explode(ticks)
    )
    at_time = F.try_multiply("tick", F.lit(every_s)).alias("at_time")
    return latest_per_key(carried_forward, keys, sort_key).select(
        at_time, "icao24", *output_cols
    )
