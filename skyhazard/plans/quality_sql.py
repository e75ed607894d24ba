"""DuckDB SQL equivalents of the data quality jobs."""

from skyhazard.plans.common_sql import (
    GAIRMET_ITEMS_CTE,
    COORDINATES_IN_RANGE,
    ISIGMET_ITEMS_CTE,
    PIREP_ITEMS_CTE,
    REPORTS_CTE,
    INTENSITY_SCALE,
    STATE_ITEMS_CTE,
    TELEMETRY_CTE,
    TURBULENCE_CTE,
    ZONE_ID,
    distance_km,
)
from skyhazard.plans.ingest_sql import (
    ADVISORY_ITEMS_CTE,
    PILOT_REPORTS_CTE,
    VECTORS_CTE,
)

_RESPONSES = """(
    FROM state_responses UNION ALL FROM pirep_responses
    UNION ALL FROM isigmet_responses UNION ALL FROM gairmet_responses
)"""
_WEATHER_ITEMS = (
    "FROM pirep_items UNION ALL FROM isigmet_items UNION ALL FROM gairmet_items"
)

INGEST_COUNTS = f"""
WITH {VECTORS_CTE}, {PILOT_REPORTS_CTE}, {ADVISORY_ITEMS_CTE},
    offered AS (SELECT feed, poll_id, count(*) AS n FROM (FROM state_items UNION ALL {_WEATHER_ITEMS}) GROUP BY ALL),
    delivered AS (
        SELECT 'state' AS feed, poll_id, count(*) AS n FROM vectors WHERE reason IS NULL GROUP BY ALL
        UNION ALL SELECT 'pirep', poll_id, count(*) FROM pilot_reports WHERE accepted GROUP BY ALL
        UNION ALL SELECT lower(source), poll_id, count(*) FROM normalized GROUP BY ALL
    )
SELECT feed, poll_id,
       CASE WHEN NOT answered THEN 'failed' WHEN response IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome,
       coalesce(offered.n, 0) AS items, coalesce(delivered.n, 0) AS accepted
FROM {_RESPONSES} LEFT JOIN offered USING (feed, poll_id) LEFT JOIN delivered USING (feed, poll_id)
"""

STATE_VECTOR_REJECTS = f"""
WITH {VECTORS_CTE} SELECT poll_id, item_index, reason, bad_slot, slot_count FROM vectors WHERE reason IS NOT NULL
"""

MESSAGE_DEAD_LETTERS = f"""
WITH {TELEMETRY_CTE}, {TURBULENCE_CTE},
    refused AS (
        SELECT *, 'telemetry' AS topic, 'no_icao24' AS lacking FROM telemetry_objects ANTI JOIN telemetry USING (seq)
        UNION ALL
        SELECT *, 'turbulence', 'no_position' FROM turbulence_objects ANTI JOIN turbulence USING (seq)
    )
SELECT topic, seq,
       CASE WHEN message IS NULL THEN 'invalid_json' WHEN json_type(message) = 'NULL' THEN 'empty'
            WHEN json_type(message) <> 'OBJECT' THEN 'not_object' WHEN len(names) = 0 THEN 'empty'
            ELSE lacking END AS reason,
       value
FROM refused
"""

FEED_OUTAGES = f"""
WITH {STATE_ITEMS_CTE}, {PIREP_ITEMS_CTE}, {ISIGMET_ITEMS_CTE}, {GAIRMET_ITEMS_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY feed, poller_id ORDER BY fetched_at, poll_id) AS nth FROM {_RESPONSES}
    )
SELECT feed, poller_id, lag(poll_id) OVER polls AS from_poll_id, poll_id AS to_poll_id,
       lag(fetched_at) OVER polls AS started_at, fetched_at AS ended_at, nth - lag(nth) OVER polls - 1 AS bad_polls
FROM numbered WHERE response IS NOT NULL
WINDOW polls AS (PARTITION BY feed, poller_id ORDER BY nth)
QUALIFY ended_at - started_at > 3 * CASE feed WHEN 'state' THEN 10 WHEN 'pirep' THEN 120 ELSE 60 END
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {PIREP_ITEMS_CTE}, {ISIGMET_ITEMS_CTE}, {GAIRMET_ITEMS_CTE},
    objects AS (
        SELECT *, if(json_type(item -> 'properties') = 'OBJECT', item -> 'properties', item) AS fields
        FROM ({_WEATHER_ITEMS}) WHERE json_type(item) = 'OBJECT'
    ),
    members AS (
        SELECT feed, poll_id, item_index, fetched_at, unnest(json_keys(fields)) AS field,
               unnest(json_type(fields, '$.*')) AS json_kind, generate_subscripts(json_keys(fields), 1) AS nth
        FROM objects
    )
SELECT feed, field,
       CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN json_kind = 'VARCHAR' THEN 'string'
            ELSE lower(json_kind) END AS kind,
       count(*) AS items, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (FROM members QUALIFY nth = max(nth) OVER (PARTITION BY feed, poll_id, item_index, field))
GROUP BY ALL
"""

TURBULENCE_FILTER_AUDIT = f"""
WITH {PILOT_REPORTS_CTE},
    audited AS (
        SELECT poller_id, json_type(fields) = 'OBJECT' AND coordinates IS NULL AS unplaced,
               list_has_all(json_keys(fields), ['lat', 'lon']) AS has_own_position,
               CASE WHEN json_type(fields) <> 'OBJECT' THEN 'malformed'
                    WHEN json_exists(fields, 'turb_int') THEN if(about_turbulence, 'kept', 'dropped_with_intensity')
                    ELSE if(about_turbulence, 'kept_as_unknown', 'not_turbulence') END AS outcome
        FROM pilot_reports
    )
SELECT poller_id, outcome, count(*) AS items, count(*) FILTER (unplaced) AS without_position,
       count(*) FILTER (unplaced AND has_own_position) AS with_own_position
FROM audited GROUP BY ALL
"""

ZONE_ID_COLLISIONS = f"""
WITH placed AS (
    SELECT {ZONE_ID} AS zone_id, [latitude, longitude] AS place,
           lag(place) OVER (PARTITION BY zone_id ORDER BY seq) AS before
    FROM turbulence_reports WHERE {COORDINATES_IN_RANGE}
)
SELECT zone_id, count(*) AS reports, count(DISTINCT place) AS places, count(*) FILTER (place <> before) AS moves,
       max({distance_km("before[1]", "before[2]", "place[1]", "place[2]")}) AS longest_move_km
FROM placed GROUP BY zone_id HAVING places > 1
"""

REPORT_INTENSITY_RECOVERY = rf"""
WITH {REPORTS_CTE},
    worded AS (
        SELECT *, regexp_split_to_array(split_part(split_part(upper(raw_text), '/TB', 2), '/', 1), '[\s\v]+') AS words
        FROM reports WHERE turbulence_intensity IS NULL OR turbulence_intensity = 'Unknown'
    )
SELECT report_id, turbulence_intensity AS stored_intensity,
       [word FOR word IN {INTENSITY_SCALE} IF list_contains(words, word)][-1] AS recovered_intensity
FROM worded
"""
