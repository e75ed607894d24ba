"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from skyhazard.plans.advisories_sql import RINGS_CTE, points_in_advisories
from skyhazard.plans.common_sql import (
    HAS_VALID_POSITION,
    REPORTS_CTE,
    IS_MODERATE_OR_GREATER,
    SQUARE_BOUNDS,
    STATE_COLUMNS,
    TELEMETRY_CTE,
    TURBULENCE_CTE,
    HAS_USABLE_POSITION,
    ZONE_HITS_CTE,
    ZONE_ID,
    finite_or_null,
    floor_to,
    in_square,
)
from skyhazard.plans.enrichment_sql import labelled_positions
from skyhazard.plans.ingest_sql import (
    ADVISORY_ITEMS_CTE,
    PILOT_REPORTS_CTE,
    VECTORS_CTE,
)

_CELL_COLUMNS = "floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell"

FLIGHT_INGEST_STREAM = f"""
WITH {VECTORS_CTE}
SELECT poll_id, count(*) AS rows_stored, count(DISTINCT icao24) AS aircraft,
       count(longitude + latitude) AS with_position, max(last_contact) AS newest_contact
FROM vectors WHERE reason IS NULL GROUP BY poll_id
"""

TURBULENCE_PUBLISH_STREAM = f"""
WITH {PILOT_REPORTS_CTE}
SELECT poll_id, count(*) AS messages, count(*) FILTER (turbulence_intensity = 'Unknown') AS unknown_intensity,
       count(*) FILTER (latitude = 0 AND longitude = 0) AS at_origin
FROM pilot_reports WHERE accepted GROUP BY poll_id
"""

ADVISORY_INGEST_STREAM = f"""
WITH {ADVISORY_ITEMS_CTE}
SELECT source, type, count(*) AS rows_stored, count(DISTINCT poll_id) AS polls,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM normalized GROUP BY ALL
"""

READ_TELEMETRY_STREAM = "SELECT seq, value FROM telemetry_messages"

READ_TURBULENCE_STREAM = "SELECT seq, value FROM turbulence_messages"

AIRCRAFT_STATE_STREAM = f"""
WITH {TELEMETRY_CTE}
SELECT icao24, seq, {STATE_COLUMNS}, count(*) OVER aircraft AS messages
FROM telemetry WINDOW aircraft AS (PARTITION BY icao24) QUALIFY seq = max(seq) OVER aircraft
"""

HAZARD_ZONE_STREAM = f"""
WITH {TURBULENCE_CTE}
SELECT {ZONE_ID} AS zone_id, turbulence_intensity AS hazard_type, {SQUARE_BOUNDS},
       min(seq) OVER same_id AS first_seq, seq AS last_seq, count(*) OVER same_id AS messages
FROM turbulence WINDOW same_id AS (PARTITION BY {ZONE_ID}) QUALIFY seq = max(seq) OVER same_id
"""

HAZARD_ENRICHMENT_STREAM = f"WITH {TELEMETRY_CTE}, {TURBULENCE_CTE} {labelled_positions('telemetry', 'turbulence')}"

HAZARD_ALERT_STREAM = f"""
WITH {ZONE_HITS_CTE},
    counted AS (
        SELECT seq, icao24, latitude, longitude, count(zone_id)::INT AS around
        FROM flights LEFT JOIN hits USING (seq) WHERE icao24 IS NOT NULL AND {HAS_USABLE_POSITION} GROUP BY ALL
    )
SELECT seq, icao24, if(around > 0, 'enter', 'clear') AS alert, around AS zones, latitude, longitude
FROM counted QUALIFY (around > 0) <> lag(around > 0, 1, false) OVER (PARTITION BY icao24 ORDER BY seq)
"""

ADVISORY_ENRICHMENT_STREAM = f"""
WITH {RINGS_CTE},
    labels AS (SELECT seq, coalesce(type, 'null') AS label FROM ({points_in_advisories("flights")}) JOIN rings USING (advisory_id))
SELECT seq, icao24, count(label)::INT AS advisories,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS advisory_types
FROM flights LEFT JOIN labels USING (seq) GROUP BY ALL
"""

REPORT_DEDUP_STREAM = f"WITH {REPORTS_CTE} SELECT * EXCLUDE (report_id) FROM reports"

TURBULENCE_HOTSPOT_STREAM = f"""
WITH {REPORTS_CTE}
SELECT window_start, {_CELL_COLUMNS}, count(*) AS reports, count(*) FILTER ({IS_MODERATE_OR_GREATER}) AS rough_reports
FROM (SELECT *, {floor_to("ingestion_timestamp", 600)} - unnest(range(0, 3600, 600)) AS window_start FROM reports)
WHERE {HAS_VALID_POSITION} GROUP BY ALL HAVING rough_reports >= 3
"""

REPORT_WITNESS_STREAM = f"""
WITH {REPORTS_CTE}
SELECT report_id, icao24, count(*) AS positions, min(f.seq) AS first_seq, max(f.seq) AS last_seq
FROM (FROM flights WHERE icao24 IS NOT NULL AND {HAS_USABLE_POSITION}) f
JOIN (FROM reports WHERE {IS_MODERATE_OR_GREATER} AND {HAS_USABLE_POSITION}) r ON {in_square("f.latitude", "f.longitude", "r")}
WHERE abs(f.ingestion_timestamp - r.ingestion_timestamp) <= 600 GROUP BY ALL
"""

TRAFFIC_DENSITY_STREAM = f"""
SELECT {floor_to("time_position", 300)} AS window_start, {_CELL_COLUMNS},
       count(*) AS positions, count(DISTINCT icao24) AS aircraft, avg({finite_or_null("velocity")}) AS mean_velocity
FROM flights WHERE NOT on_ground AND time_position IS NOT NULL AND {HAS_VALID_POSITION} GROUP BY ALL
"""

SIGNAL_LOSS_STREAM = """
WITH contacts AS (
    FROM flights WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY icao24, last_contact)
)
SELECT icao24, last_contact AS lost_at, lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact)
       AS resumed_at,
       latitude, longitude, baro_altitude
FROM contacts QUALIFY NOT on_ground AND coalesce(resumed_at, max(last_contact) OVER ()) - last_contact > 600
"""
