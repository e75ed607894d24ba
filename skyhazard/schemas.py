"""Explicit record schemas. The library never infers a schema from its input."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, preserving order."""
    return StructType([field for schema in schemas for field in schema])


# ``seq`` is the arrival sequence number. It is unique within a table and comparable across tables.
ARRIVAL = make_schema(seq=LONG)

# On a live topic ``seq`` is a timestamp that many messages can share. Ties are broken by ``lane`` (a partition or
# a poll) and the ``offset`` within it. Both are 0 when ``seq`` is already unique.
TOPIC_POSITION = make_schema(lane=LONG, offset=LONG)
TOPIC_ORDER = ("seq", *TOPIC_POSITION.names)

# Lineage columns: a record's source poll and its index in the raw response.
POLL_ITEM = make_schema(poll_id=LONG, item_index=INT)

POLL = make_schema(
    poll_id=LONG, poller_id=LONG, fetched_at=DOUBLE, http_status=INT, body=STRING
)

MESSAGE = make_schema(seq=LONG, value=STRING)

FLIGHT = make_schema(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    geo_altitude=DOUBLE,
    ingestion_timestamp=DOUBLE,
)

REPORT = make_schema(
    raw_text=STRING,
    aircraft_type=STRING,
    time_observed=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude_ft_msl=DOUBLE,
    turbulence_intensity=STRING,
    turbulence_type=STRING,
    ingestion_timestamp=DOUBLE,
)

ADVISORY = make_schema(
    type=STRING, geometry=STRING, properties=STRING, source=STRING, ingested_at=DOUBLE
)

AIRCRAFT_STATE = make_schema(
    icao24=STRING,
    seq=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    alt=DOUBLE,
    velocity=DOUBLE,
    last_contact=DOUBLE,
)

ZONE = make_schema(
    zone_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    hazard_type=STRING,
    first_seq=LONG,
    last_seq=LONG,
)

INPUT_TABLES = {
    "flights": concat_schemas(ARRIVAL, FLIGHT),
    "turbulence_reports": concat_schemas(ARRIVAL, REPORT),
    "advisories": concat_schemas(ARRIVAL, ADVISORY),
    "telemetry_messages": MESSAGE,
    "turbulence_messages": MESSAGE,
    "state_polls": POLL,
    "pirep_polls": POLL,
    "isigmet_polls": POLL,
    "gairmet_polls": POLL,
}
