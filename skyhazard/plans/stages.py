"""Intermediate ingest and enrichment stages, each exposed as its own table.

The loaders and the processor run these stages as one pipeline. To debug an incorrect record, use these jobs to
inspect each stage's output, filtering by ``poll_id`` and ``item_index``, or by ``seq``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import box_from_columns, point_from_columns
from skyhazard.operators import aircraft, messages, pilot_reports, zones
from skyhazard.operators.advisory_feeds import decode_advisory_polls
from skyhazard.operators.feeds import (
    GAIRMET,
    ISIGMET,
    PIREP,
    STATE,
    Feed,
    item,
    explode_items,
)
from skyhazard.operators.state_vectors import decode_state_polls
from skyhazard.schemas import ADVISORY, AIRCRAFT_STATE, FLIGHT, POLL_ITEM, REPORT, ZONE
from skyhazard.sources.tables import read_repartitioned, read_table


def state_vector_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the state feed's responses as JSON text."""
    return _items(spark, data_dir, STATE)


def pilot_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the pilot report feed's responses as JSON text."""
    return _items(spark, data_dir, PIREP)


def international_advisory_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the international advisory feed's responses as JSON text."""
    return _items(spark, data_dir, ISIGMET)


def graphical_advisory_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the graphical advisory feed's responses, from a top-level array or ``features``."""
    return _items(spark, data_dir, GAIRMET)


def typed_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state vector, including rejected ones, with the fields that parsed successfully."""
    vectors = decode_state_polls(
        read_repartitioned(spark, data_dir, STATE.table)
    ).filter(item().present)
    return vectors.select(*POLL_ITEM.names, *FLIGHT.names, "reason")


def cleaned_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned callsign of every accepted state vector."""
    accepted = decode_state_polls(
        read_repartitioned(spark, data_dir, STATE.table)
    ).filter("accepted")
    return accepted.select(
        *POLL_ITEM.names, item()[1].text.alias("sent_callsign"), "callsign"
    )


def unwrapped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every pilot report, whether it is a flat object or a GeoJSON feature."""
    return _read_pilot_reports(spark, data_dir).select(
        *POLL_ITEM.names, pilot_reports.fields().json.alias("fields")
    )


def filtered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each pilot report passes the turbulence filter, with a rejection reason if it is malformed."""
    return _read_pilot_reports(spark, data_dir).select(
        *POLL_ITEM.names, "accepted", "reason"
    )


def normalized_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every well-formed pilot report in the report schema, whether or not it passes the filter."""
    return (
        _read_pilot_reports(spark, data_dir)
        .filter(F.isnull("reason"))
        .select(*POLL_ITEM.names, *REPORT.names)
    )


def isigmet_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisories parsed from the international feed."""
    return _read_advisories(spark, data_dir, ISIGMET, from_features=False)


def gairmet_feature_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisories parsed from the graphical feed's GeoJSON features."""
    return _read_advisories(spark, data_dir, GAIRMET, from_features=True)


def gairmet_list_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisories parsed from the graphical feed's flat lists."""
    return _read_advisories(spark, data_dir, GAIRMET, from_features=False)


def decoded_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid telemetry messages as typed flight records."""
    return messages.usable(
        messages.decode_flights(
            read_repartitioned(spark, data_dir, "telemetry_messages")
        )
    )


def decoded_turbulence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid turbulence messages as typed reports."""
    return messages.usable(
        messages.decode_turbulence(
            read_repartitioned(spark, data_dir, "turbulence_messages")
        )
    )


def aircraft_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project stored flight records to aircraft states, flagging positions that are valid for zone checks."""
    states = aircraft.project_aircraft_state(read_table(spark, data_dir, "flights"))
    return states.withColumn(
        "usable_position", point_from_columns("lat", "lon").usable.eqNullSafe(True)
    )


def latest_aircraft_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each aircraft in the stored flights, by arrival order."""
    return aircraft.track_aircraft_state(read_table(spark, data_dir, "flights")).select(
        *AIRCRAFT_STATE.names
    )


def report_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone ID, hazard type and bounding box derived from each stored report."""
    updates = zones.zone_updates(read_table(spark, data_dir, "turbulence_reports"))
    return zones.buffer_report_zones(updates).select(
        "seq", "zone_id", "hazard_type", *box_from_columns()
    )


def latest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each zone as of its latest stored report."""
    updates = zones.zone_updates(read_table(spark, data_dir, "turbulence_reports"))
    return zones.upsert_hazard_zones(updates).select(*ZONE.names)


def _items(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    items = explode_items(read_repartitioned(spark, data_dir, feed.table), feed).filter(
        item().present
    )
    return items.select(*POLL_ITEM.names, "fetched_at", item().json.alias("item"))


def _read_pilot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot_reports.decode_pirep_polls(
        read_repartitioned(spark, data_dir, PIREP.table)
    ).filter(item().present)


def _read_advisories(
    spark: SparkSession, data_dir: str, feed: Feed, from_features: bool
) -> DataFrame:
    decoded = decode_advisory_polls(
        read_repartitioned(spark, data_dir, feed.table), feed
    )
    predicate = F.col("accepted") & (F.col("wrapped") == from_features)
    return decoded.filter(predicate).select(*POLL_ITEM.names, *ADVISORY.names)
