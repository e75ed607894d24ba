"""Shared SQL fragments for the DuckDB reference queries.

The queries favour easy verification over performance: they use no grid indexing, slicing or salting.
"""


def _json_as(value: str, sql_type: str, json_types: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string({value}, '$') AS {sql_type})"
    return f"CASE WHEN json_type({value}) IN ({json_types}) THEN {cast_expr} END"


def json_text(value: str) -> str:
    """Build SQL that extracts a JSON string, or null for any other type."""
    return _json_as(value, "VARCHAR", "'VARCHAR'")


def json_text_or_digits(value: str) -> str:
    """Build SQL that extracts a JSON string or integer as text, or null for any other type."""
    return _json_as(value, "VARCHAR", "'VARCHAR', 'BIGINT', 'UBIGINT'")


def json_integer(value: str) -> str:
    """Build SQL that extracts a JSON integer that fits in 64 bits, or null otherwise."""
    return _json_as(value, "BIGINT", "'BIGINT', 'UBIGINT'")


def json_number(value: str) -> str:
    """Build SQL that extracts a JSON number, or null for any other type."""
    return _json_as(value, "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")


def json_boolean(value: str) -> str:
    """Build SQL that extracts a JSON boolean, or null for any other type."""
    return _json_as(value, "BOOLEAN", "'BOOLEAN'")


def json_text_or_default(value: str, default: str) -> str:
    """Like ``json_text``, with a default for a missing key."""
    return f"CASE WHEN json_type({value}) IS NULL THEN '{default}' ELSE {json_text(value)} END"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL that computes the great-circle distance between two positions."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return (
        f"(2 * 6371 * atan2(sqrt({haversine}), sqrt(greatest(1 - ({haversine}), 0))))"
    )


def finite_or_null(value: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def floor_to(value: str, step: int) -> str:
    """Build SQL that rounds a value down to a multiple of ``step``."""
    return f"(floor({value} / {step})::BIGINT * {step})"


def wrapped(angle: str) -> str:
    """Build SQL that normalizes an angle to [-180, 180)."""
    return f"(({angle}) - 360 * floor((({angle}) + 180) / 360))"


def in_square(lat: str, lon: str, report_alias: str) -> str:
    """Build a predicate that checks whether a position is strictly inside a report's square bounding box."""
    return (
        f"({lat} > {report_alias}.latitude - 0.5 AND {lat} < {report_alias}.latitude + 0.5"
        f" AND {lon} > {report_alias}.longitude - 0.5 AND {lon} < {report_alias}.longitude + 0.5)"
    )


def zone_valid_at(seq: str, zone_alias: str) -> str:
    """Build a predicate that checks whether a ``ZONES_CTE`` row is valid as of ``seq``."""
    return f"({zone_alias}.seq < {seq} AND {seq} <= {zone_alias}.replaced_at)"


def parse_strict_json(text: str) -> str:
    """Build SQL that parses strict JSON, or returns null for invalid input.

    DuckDB accepts NaN, Infinity and trailing commas, so these are rejected explicitly.
    """
    masked_text = f"""regexp_replace({text}, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        f"regexp_matches({masked_text}, '(?i)nan|inf|,\\s*[\\]}}]')"
    )
    return f"CASE WHEN NOT {has_nonstandard_syntax} THEN TRY_CAST({text} AS JSON) END"


def _polls(feed: str, success_condition: str, items_expr: str) -> str:
    return f"""
    {feed}_responses AS (
        SELECT '{feed}' AS feed, poll_id, poller_id, fetched_at, coalesce({success_condition}, false) AS answered,
               CASE WHEN {success_condition} THEN {parse_strict_json("body")} END AS response
        FROM {feed}_polls
    ),
    {feed}_items AS (
        SELECT feed, poll_id, poller_id, fetched_at, json_type(response) = 'OBJECT' AS wrapped,
               (generate_subscripts(items, 1) - 1)::INT AS item_index, unnest(items) AS item
        FROM (SELECT *, {items_expr} AS items FROM {feed}_responses)
    )"""


def _messages(topic: str) -> str:
    return f"""
    {topic}_objects AS (
        SELECT seq, value, message,
               list_reverse(json_keys(message)) AS names, list_reverse(json_extract(message, '$.*')) AS members
        FROM (SELECT *, {parse_strict_json("value")} AS message FROM {topic}_messages)
    )"""


def json_member(key: str) -> str:
    """Build SQL that looks up the last value of a key in a ``telemetry_objects`` or ``turbulence_objects`` row."""
    return f"members[list_position(names, '{key}')]"


HAS_USABLE_POSITION = "latitude <> 0 AND longitude <> 0"
COORDINATES_IN_RANGE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
HAS_VALID_POSITION = f"{HAS_USABLE_POSITION} AND {COORDINATES_IN_RANGE}"
INTENSITY_SCALE = "['NEG', 'LGT', 'LGT-MOD', 'MOD', 'MOD-SEV', 'SEV', 'EXTRM']"
IS_MODERATE_OR_GREATER = "coalesce(upper(trim(turbulence_intensity, ' ')) IN ('MOD', 'MOD-SEV', 'SEV', 'EXTRM'), false)"
ZONE_ID = "coalesce(turbulence_type, 'None') || '_' || coalesce(time_observed, 'None')"
SQUARE_BOUNDS = "longitude - 0.5 AS west, latitude - 0.5 AS south, longitude + 0.5 AS east, latitude + 0.5 AS north"
INGEST_DAY = "(DATE '1970-01-01' + floor(ingestion_timestamp / 86400)::INT)::VARCHAR"
STATE_COLUMNS = "latitude AS lat, longitude AS lon, baro_altitude AS alt, velocity, ingestion_timestamp AS last_contact"

OBSERVED_AT = r"""CASE
    WHEN regexp_full_match(time_observed, '[0-9]+') THEN TRY_CAST(time_observed AS BIGINT)
    WHEN regexp_full_match(time_observed, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN epoch(TRY_CAST(time_observed AS TIMESTAMPTZ))::BIGINT END"""

STATE_ITEMS_CTE = _polls(
    "state", "http_status < 400", "json_extract(response, '$.states[*]')"
)
PIREP_ITEMS_CTE = _polls("pirep", "http_status = 200", "json_extract(response, '$[*]')")
ISIGMET_ITEMS_CTE = _polls(
    "isigmet", "http_status < 400", "json_extract(response, '$[*]')"
)
GAIRMET_ITEMS_CTE = _polls(
    "gairmet",
    "http_status < 400",
    "json_extract(response, '$[*]') || json_extract(response, '$.features[*]')",
)

TELEMETRY_CTE = f"""{_messages("telemetry")},
    telemetry AS (
        SELECT seq,
               {json_text(json_member("icao24"))} AS icao24,
               {json_text(json_member("callsign"))} AS callsign,
               {json_text(json_member("origin_country"))} AS origin_country,
               {json_integer(json_member("time_position"))} AS time_position,
               {json_integer(json_member("last_contact"))} AS last_contact,
               {json_number(json_member("longitude"))} AS longitude,
               {json_number(json_member("latitude"))} AS latitude,
               {json_number(json_member("baro_altitude"))} AS baro_altitude,
               {json_boolean(json_member("on_ground"))} AS on_ground,
               {json_number(json_member("velocity"))} AS velocity,
               {json_number(json_member("true_track"))} AS true_track,
               {json_number(json_member("vertical_rate"))} AS vertical_rate,
               {json_number(json_member("geo_altitude"))} AS geo_altitude,
               if('ingestion_timestamp' IN names, {json_number(json_member("ingestion_timestamp"))}, 0)
                   AS ingestion_timestamp
        FROM telemetry_objects WHERE 'icao24' IN names
    )"""

TURBULENCE_CTE = f"""{_messages("turbulence")},
    turbulence AS (
        SELECT seq,
               {json_text(json_member("raw_text"))} AS raw_text,
               {json_text(json_member("aircraft_type"))} AS aircraft_type,
               {json_text_or_digits(json_member("time_observed"))} AS time_observed,
               {json_number(json_member("latitude"))} AS latitude,
               {json_number(json_member("longitude"))} AS longitude,
               {json_number(json_member("altitude_ft_msl"))} AS altitude_ft_msl,
               {json_text(json_member("turbulence_intensity"))} AS turbulence_intensity,
               {json_text(json_member("turbulence_type"))} AS turbulence_type,
               {json_number(json_member("ingestion_timestamp"))} AS ingestion_timestamp
        FROM turbulence_objects WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    )"""

# One row per zone update, with the seq of the update that supersedes it.
ZONES_CTE = f"""
    zones AS (
        SELECT *, lead(seq, 1, 9223372036854775807) OVER arrivals AS replaced_at, min(seq) OVER arrivals AS first_seq
        FROM (SELECT *, {ZONE_ID} AS zone_id FROM turbulence_reports WHERE isfinite(latitude) AND isfinite(longitude))
        WINDOW arrivals AS (PARTITION BY zone_id ORDER BY seq)
    )"""

ZONE_HITS_CTE = f"""{ZONES_CTE},
    hits AS (
        SELECT f.seq, z.zone_id, z.first_seq, z.turbulence_intensity, z.ingestion_timestamp AS set_at
        FROM (FROM flights WHERE {HAS_USABLE_POSITION}) f
        JOIN zones z ON {in_square("f.latitude", "f.longitude", "z")} AND {zone_valid_at("f.seq", "z")}
    )"""

REPORTS_CTE = """
    reports AS (
        SELECT *, seq AS report_id FROM turbulence_reports
        QUALIFY seq = min(seq) OVER (
            PARTITION BY raw_text, aircraft_type, time_observed, latitude, longitude, altitude_ft_msl,
                         turbulence_intensity, turbulence_type
        )
    )"""

FIXES_CTE = f"""
    fixes AS (
        FROM flights WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {HAS_VALID_POSITION}
        QUALIFY seq = min(seq) OVER (PARTITION BY icao24, time_position)
    )"""

TRACK_WINDOW = "PARTITION BY icao24 ORDER BY time_position"

STEPS_CTE = f"""{FIXES_CTE},
    steps AS (
        SELECT *, time_position - previous.time_position AS gap,
               {distance_km("previous.latitude", "previous.longitude", "latitude", "longitude")} AS km
        FROM (SELECT *, lag(fixes) OVER ({TRACK_WINDOW}) AS previous FROM fixes)
    )"""

PROJECTED_CTE = f"""
    projected AS (
        SELECT *, velocity * 600 / 111195 AS reach, latitude + reach * cos(radians(true_track)) AS ahead_lat,
               {wrapped("longitude + reach * sin(radians(true_track)) / cos(radians(latitude))")} AS ahead_lon
        FROM flights
        WHERE NOT on_ground AND {HAS_VALID_POSITION} AND abs(latitude) <= 85 AND velocity BETWEEN 0 AND 400
            AND isfinite(true_track)
    )"""
