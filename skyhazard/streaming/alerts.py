"""Alerts for aircraft entering or leaving turbulence zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyhazard.functions.geo import point_from_columns
from skyhazard.operators.enrichment import summarize_zones
from skyhazard.operators.keys import latest_per_key
from skyhazard.operators.timeline import Timeline, last_before
from skyhazard.operators.worst_zone import with_worst_zone
from skyhazard.operators.zones import zone_spans, zone_updates
from skyhazard.schemas import (
    BOOLEAN,
    DOUBLE,
    INPUT_TABLES,
    INT,
    LONG,
    STRING,
    make_schema,
)
from skyhazard.sources.sinks import AppendTable, KeyedTable
from skyhazard.sources.workspace import cached, materialize
from skyhazard.streaming.known_zones import ZoneVersionStore
from skyhazard.streaming.ordered import start_ordered_stream

_ALERT = make_schema(
    seq=LONG, icao24=STRING, alert=STRING, zones=INT, latitude=DOUBLE, longitude=DOUBLE
)


def hazard_alerts(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the alerts table. Alerts for each aircraft alternate between ``enter`` and ``clear``."""
    return AppendTable(spark, f"{output_dir}/hazard_alerts", _ALERT)


def start_hazard_alerts(
    spark: SparkSession,
    flights: str,
    reports: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert when an aircraft enters turbulence zones and another when it has left all of them."""
    alerts_table = hazard_alerts(spark, output_dir)
    zone_store = ZoneVersionStore(spark, f"{output_dir}/alert_zones")
    state_table = KeyedTable(
        spark,
        f"{output_dir}/alert_aircraft",
        make_schema(icao24=STRING, exposed=BOOLEAN),
        ["icao24"],
    )

    def emit_alerts(new_flights: DataFrame, new_reports: DataFrame, step: int) -> None:
        zone_store.remember(zone_updates(new_reports), step)
        positions = new_flights.filter(
            F.isnotnull("icao24") & point_from_columns().usable
        ).select("seq", "icao24", *point_from_columns())
        spans = zone_spans(
            zone_store.versions_around(positions), F.lit(1).alias("grade")
        )
        # One matching zone is enough to detect exposure. Count all matches only for the few rows that raise an alert.
        with cached(with_worst_zone(positions, spans)) as labelled:
            transitions = materialize(
                _find_exposure_transitions(labelled, state_table.read(before=step))
            )
        alerts_table.append(
            summarize_zones(transitions, spans, zones=F.count("grade").cast("int")),
            step,
        )
        latest_alerts = latest_per_key(alerts_table.read_batch(step), ["icao24"], "seq")
        state_table.upsert(
            latest_alerts.withColumn("exposed", F.col("alert") == "enter"), step
        )

    source_schemas = {
        flights: INPUT_TABLES["flights"],
        reports: INPUT_TABLES["turbulence_reports"],
    }
    return start_ordered_stream(
        spark, source_schemas, emit_alerts, output_dir, "alerts", interval
    )


def _find_exposure_transitions(
    positions: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return the positions where exposure changes. Aircraft missing from ``previous_state`` start as clear."""
    is_exposed = F.isnotnull("worst")
    with_previous = Timeline.of(positions, ["icao24"], ["seq"]).scan(
        positions, was_exposed=last_before(is_exposed)
    )
    return (
        with_previous.filter(~is_exposed.eqNullSafe(F.col("was_exposed")))
        .join(previous_state, "icao24", "left")
        .filter(is_exposed != F.coalesce("was_exposed", "exposed", F.lit(False)))
        .withColumn("alert", F.when(is_exposed, "enter").otherwise("clear"))
    )
