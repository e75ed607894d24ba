"""DuckDB SQL equivalents of the ingest jobs."""

from skyhazard.plans.common_sql import (
    GAIRMET_ITEMS_CTE,
    ISIGMET_ITEMS_CTE,
    OBSERVED_AT,
    PIREP_ITEMS_CTE,
    STATE_ITEMS_CTE,
    finite_or_null,
    json_boolean,
    json_integer,
    json_number,
    json_text,
    json_text_or_default,
    json_text_or_digits,
)
from skyhazard.schemas import DOUBLE, FLIGHT, REPORT

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _cast_quoted(json_expr: str, pattern: str, sql_type: str) -> str:
    text = json_text(json_expr)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def _integer_slot(json_expr: str) -> str:
    return f"coalesce({json_integer(json_expr)}, {_cast_quoted(json_expr, '[+-]?[0-9]+', 'BIGINT')})"


def _number_slot(json_expr: str) -> str:
    return f"coalesce({json_number(json_expr)}, {_cast_quoted(json_expr, _NUMBER_PATTERN, 'DOUBLE')})"


FLIGHT_COLUMNS = ", ".join(FLIGHT.names)
REPORT_COLUMNS = ", ".join(REPORT.names)

_INVALID_SLOTS = ", ".join(
    f"CASE WHEN {name} IS NULL AND json_type(item -> {slot}) <> 'NULL' THEN {slot} END"
    for slot, name in zip(
        [*range(12), 13], ["icao24", "sent_callsign", *FLIGHT.names[2:]]
    )
)

VECTORS_CTE = rf"""{STATE_ITEMS_CTE},
    slots AS (
        SELECT poll_id, item_index, item,
               CASE WHEN json_type(item) = 'ARRAY' THEN json_array_length(item)::INT END AS slot_count,
               {json_text("item -> 0")} AS icao24,
               {json_text("item -> 1")} AS sent_callsign,
               {json_text("item -> 2")} AS origin_country,
               {_integer_slot("item -> 3")} AS time_position,
               {_integer_slot("item -> 4")} AS last_contact,
               {_number_slot("item -> 5")} AS longitude,
               {_number_slot("item -> 6")} AS latitude,
               {_number_slot("item -> 7")} AS baro_altitude,
               {json_boolean("item -> 8")} AS on_ground,
               {_number_slot("item -> 9")} AS velocity,
               {_number_slot("item -> 10")} AS true_track,
               {_number_slot("item -> 11")} AS vertical_rate,
               {_number_slot("item -> 13")} AS geo_altitude,
               fetched_at AS ingestion_timestamp
        FROM state_items
    ),
    vectors AS (
        SELECT *,
               regexp_replace(nullif(sent_callsign, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS callsign,
               CASE WHEN slot_count >= 14 THEN coalesce({_INVALID_SLOTS}) END AS bad_slot,
               CASE WHEN slot_count IS NULL THEN 'not_array'
                    WHEN slot_count < 14 THEN 'too_short'
                    WHEN bad_slot IS NOT NULL THEN 'bad_slot' END AS reason
        FROM slots
    )"""

PILOT_REPORTS_CTE = f"""{PIREP_ITEMS_CTE},
    pilot_reports AS (
        SELECT *,
               CASE WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
                    WHEN json_type(fields) <> 'OBJECT' THEN 'bad_properties'
                    WHEN json_type(item -> 'geometry') <> 'OBJECT' THEN 'bad_geometry'
                    WHEN json_array_length(coordinates) < 2 THEN 'bad_coordinates' END AS reason,
               list_has_any(json_keys(fields), ['turb', 'turb-int']) AS about_turbulence,
               reason IS NULL AND about_turbulence AS accepted,
               {json_text("fields -> 'raw_text'")} AS raw_text,
               {json_text("fields -> 'ac_type'")} AS aircraft_type,
               {json_text_or_digits("fields -> 'obs_time'")} AS time_observed,
               if(coordinates IS NULL, 0, {json_number("coordinates -> 1")}) AS latitude,
               if(coordinates IS NULL, 0, {json_number("coordinates -> 0")}) AS longitude,
               {json_number("fields -> 'alt_ft_msl'")} AS altitude_ft_msl,
               {json_text_or_default("fields -> 'turb_int'", "Unknown")} AS turbulence_intensity,
               {json_text_or_default("fields -> 'turb_type'", "Unknown")} AS turbulence_type,
               fetched_at AS ingestion_timestamp
        FROM (
            SELECT *, coalesce(item -> 'properties', item) AS fields, item -> '$.geometry.coordinates' AS coordinates
            FROM pirep_items
        )
    )"""

ADVISORY_ITEMS_CTE = rf"""{ISIGMET_ITEMS_CTE}, {GAIRMET_ITEMS_CTE},
    tokenized AS (
        SELECT *, upper(feed) AS source, {json_text("item -> 'points'")} AS points,
               if(points IS NULL, 'latlonpairs', 'points') AS encoding,
               regexp_extract_all(coalesce(points, {json_text("item -> 'latlonpairs'")}), '[^\s\v\x85\pZ]+') AS tokens
        FROM (FROM isigmet_items UNION ALL FROM gairmet_items)
        WHERE json_type(item) = 'OBJECT'
    ),
    paired AS (
        SELECT *, CASE WHEN points IS NOT NULL THEN tokens
                  ELSE [tokens[2 * i + 1] || ',' || tokens[2 * i + 2] FOR i IN range(len(tokens) // 2)] END AS pairs
        FROM tokenized
    ),
    ringed AS (
        SELECT *,
               CASE WHEN len(pairs) >= 3 AND list_bool_and([regexp_full_match(p, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}') FOR p IN pairs])
                    THEN [TRY_CAST(string_split(p, ',') AS DOUBLE[]) FOR p IN pairs] END AS ring
        FROM paired
    ),
    normalized AS (
        SELECT source, poll_id, item_index, wrapped,
               {json_text_or_default("item -> 'hazard'", "UNKNOWN")} AS type,
               if(ring IS NULL, 'null', json_object('type', 'Polygon', 'coordinates', [ring])::VARCHAR) AS geometry,
               item::VARCHAR AS properties, fetched_at AS ingested_at, coalesce(len(ring), 0)::INT AS vertex_count
        FROM ringed WHERE NOT wrapped
        UNION ALL
        SELECT source, poll_id, item_index, wrapped,
               {json_text_or_default("item -> '$.properties.hazard'", "UNKNOWN")},
               coalesce((item -> 'geometry')::VARCHAR, 'null'), coalesce((item -> 'properties')::VARCHAR, 'null'),
               fetched_at,
               if((item ->> '$.geometry.type') = 'Polygon', len(item -> '$.geometry.coordinates[0][*]'), 0)::INT
        FROM ringed WHERE wrapped AND coalesce(json_type(item -> 'properties'), 'OBJECT') = 'OBJECT'
    )"""

FLIGHT_INGEST = f"WITH {VECTORS_CTE} SELECT poll_id, item_index, {FLIGHT_COLUMNS} FROM vectors WHERE reason IS NULL"

TURBULENCE_INGEST = f"""
WITH {PILOT_REPORTS_CTE}
SELECT poll_id, item_index, {REPORT_COLUMNS} FROM pilot_reports WHERE accepted
"""

ADVISORY_INGEST = (
    f"WITH {ADVISORY_ITEMS_CTE} SELECT * EXCLUDE (wrapped) FROM normalized"
)

ADVISORY_RING_VERTICES = f"""
WITH {ADVISORY_ITEMS_CTE}
SELECT source, poll_id, item_index, (generate_subscripts(ring, 1) - 1)::INT AS vertex_index, encoding,
       unnest(ring)[1] AS lat, unnest(ring)[2] AS lon
FROM ringed WHERE NOT wrapped
"""

_PUBLISHED_COLUMNS = ", ".join(
    f"{finite_or_null(f.name)} AS {f.name}" if f.dataType == DOUBLE else f.name
    for f in FLIGHT
)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in FLIGHT.names)

TELEMETRY_PUBLISH = f"""
SELECT seq, to_json(struct_pack({FLIGHT_COLUMNS}))::VARCHAR AS value, icao24, origin_country, latitude, longitude,
       ingestion_timestamp, 14 AS key_count, {_NULL_COUNT} AS null_count
FROM (SELECT seq, {_PUBLISHED_COLUMNS} FROM flights)
"""

POLLS_TO_HISTORY = f"""
WITH {VECTORS_CTE}, {PILOT_REPORTS_CTE}, {ADVISORY_ITEMS_CTE},
    arrivals AS (
        SELECT row_number() OVER arrival - 1 AS seq, feed, poll_id, item_index
        FROM (FROM state_items UNION ALL FROM pirep_items UNION ALL FROM isigmet_items UNION ALL FROM gairmet_items)
        WINDOW arrival AS (
            ORDER BY fetched_at, list_position(['state', 'pirep', 'isigmet', 'gairmet'], feed), poll_id, item_index
        )
    ),
    stored AS (
        SELECT 'state' AS feed, poll_id, item_index FROM vectors WHERE reason IS NULL
        UNION ALL SELECT feed, poll_id, item_index FROM pilot_reports WHERE accepted
        UNION ALL SELECT lower(source), poll_id, item_index FROM normalized
    )
FROM arrivals SEMI JOIN stored USING (feed, poll_id, item_index)
"""

FLIGHTS_IN_BOX = """
SELECT seq, icao24, callsign, time_position, latitude, longitude, baro_altitude FROM flights
WHERE latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -124.848974 AND -66.885444
"""

RECENT_REPORTS_IN_BOX = f"""
SELECT seq, {OBSERVED_AT} AS observed_at, ingestion_timestamp - observed_at AS age_s,
       latitude, longitude, turbulence_intensity, turbulence_type
FROM turbulence_reports
WHERE age_s BETWEEN 0 AND 3600 AND latitude BETWEEN 45.83 AND 47.80 AND longitude BETWEEN 5.99 AND 10.49
"""
