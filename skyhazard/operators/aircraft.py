"""Aircraft state tracking, based on each aircraft's latest record in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.operators.keys import null_safe_join, composite_sort_key, latest_per_key

# Maps each state column to its source flight column. ``last_contact`` is ingestion time, not event time.
STATE_SOURCES = {
    "icao24": "icao24",
    "lat": "latitude",
    "lon": "longitude",
    "alt": "baro_altitude",
    "velocity": "velocity",
    "last_contact": "ingestion_timestamp",
}


def project_aircraft_state(
    flights: DataFrame, key_columns: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Select each flight record's ``key_columns``, followed by the aircraft state columns."""
    return flights.select(
        *key_columns,
        *(F.col(source).alias(name) for name, source in STATE_SOURCES.items())
    )


def track_aircraft_state(
    flights: DataFrame, order_columns: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Return the latest state and ``messages`` count per ICAO address, for batch or streaming input.

    Records are ordered by arrival, not event time: a late-arriving record overwrites a newer one, and its nulls
    overwrite non-null values.
    """
    states = project_aircraft_state(flights, order_columns)
    return latest_per_key(
        states, ["icao24"], composite_sort_key(order_columns), messages=F.count("*")
    )


def compute_state_upserts(
    stored: DataFrame, incoming: DataFrame, order_columns: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Return the incoming states that are new or arrived after the stored ones, with their upsert ``action``."""
    existing = stored.select("icao24", F.struct(*order_columns).alias("stored_arrival"))
    is_new = F.isnull("stored_arrival")
    return (
        null_safe_join(incoming, existing, ["icao24"], "left")
        .filter(is_new | (F.struct(*order_columns) > F.col("stored_arrival")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
    )
