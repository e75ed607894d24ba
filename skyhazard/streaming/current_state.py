"""Current-state tables for aircraft and zones, maintained by streaming aggregations over the topics.

Spark's state store holds one row per key, and each micro-batch upserts only the keys that changed.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skyhazard.functions.geo import Box
from skyhazard.operators.aircraft import STATE_SOURCES, track_aircraft_state
from skyhazard.operators.messages import decode_flights, decode_turbulence, usable
from skyhazard.operators.zones import (
    HALF_WIDTH,
    ZONE_SOURCE_COLUMNS,
    buffer_report_zones,
    message_zone_updates,
    upsert_hazard_zones,
)
from skyhazard.schemas import (
    AIRCRAFT_STATE,
    DOUBLE,
    LONG,
    TOPIC_ORDER,
    TOPIC_POSITION,
    ZONE,
    concat_schemas,
    make_schema,
)
from skyhazard.sources.sinks import KeyedTable
from skyhazard.sources.topics import open_topic
from skyhazard.streaming.runner import start_stream

_MESSAGES = make_schema(messages=LONG)
_SQUARE = make_schema(
    **dict.fromkeys(Box._fields, DOUBLE),
    corners=ArrayType(make_schema(lon=DOUBLE, lat=DOUBLE)),
)


def current_aircraft(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the latest state per ICAO address, by arrival order."""
    return KeyedTable(
        spark,
        f"{output_dir}/current_aircraft",
        concat_schemas(AIRCRAFT_STATE, _MESSAGES),
        ["icao24"],
    )


def current_zones(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding each zone's state as of its latest report."""
    return KeyedTable(
        spark,
        f"{output_dir}/current_zones",
        concat_schemas(ZONE, _SQUARE, _MESSAGES),
        ["zone_id"],
    )


def start_aircraft_tracker(
    spark: SparkSession,
    telemetry: str,
    output_dir: str,
    interval: str | None = None,
    start_at: str = "earliest",
) -> StreamingQuery:
    """Upsert the most recently received telemetry state for each ICAO address into ``current_aircraft``."""
    messages = open_topic(spark, telemetry).stream(
        start_at, f"{output_dir}/bookmarks/aircraft"
    )
    states = track_aircraft_state(
        usable(decode_flights(messages, STATE_SOURCES.values())), TOPIC_ORDER
    )
    return start_stream(
        states,
        current_aircraft(spark, output_dir).upsert,
        output_dir,
        "aircraft",
        interval,
        "update",
    )


def start_zone_tracker(
    spark: SparkSession,
    turbulence: str,
    output_dir: str,
    interval: str | None = None,
    half_width: float = HALF_WIDTH,
) -> StreamingQuery:
    """Maintain ``current_zones``, starting from the earliest retained message on the turbulence topic."""
    reports = usable(
        decode_turbulence(open_topic(spark, turbulence).stream(), ZONE_SOURCE_COLUMNS)
    )
    zones = buffer_report_zones(
        upsert_hazard_zones(message_zone_updates(reports), TOPIC_POSITION.names),
        half_width,
    )
    return start_stream(
        zones,
        current_zones(spark, output_dir).upsert,
        output_dir,
        "zones",
        interval,
        "update",
    )
