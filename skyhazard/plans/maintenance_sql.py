"""DuckDB SQL equivalents of the merge and compaction jobs."""

from skyhazard.plans.advisories_sql import CATALOG_CTE
from skyhazard.plans.common_sql import (
    INGEST_DAY,
    STATE_COLUMNS,
    TELEMETRY_CTE,
    TURBULENCE_CTE,
    ZONE_ID,
)

AIRCRAFT_STATE_MERGE = f"""
WITH {TELEMETRY_CTE}
SELECT icao24, seq, {STATE_COLUMNS},
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY icao24) THEN 'updated' ELSE 'inserted' END
           AS action
FROM (SELECT *, true AS stored FROM flights UNION ALL SELECT *, false FROM telemetry)
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC, stored DESC) = 1
"""

HAZARD_ZONE_MERGE = f"""
WITH {TURBULENCE_CTE},
    records AS (
        SELECT *, true AS stored FROM turbulence_reports WHERE isfinite(latitude) AND isfinite(longitude)
        UNION ALL SELECT *, false FROM turbulence
    ),
    merged AS (
        SELECT {ZONE_ID} AS zone_id, min(seq) AS first_seq, max(seq) AS last_seq,
               first(records ORDER BY seq DESC, stored DESC) AS after, arg_max(records, seq) FILTER (stored) AS before
        FROM records GROUP BY ALL
    )
SELECT zone_id, after.latitude, after.longitude, after.turbulence_intensity AS hazard_type, first_seq, last_seq,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN after.latitude <> before.latitude OR after.longitude <> before.longitude THEN 'moved'
            WHEN after.turbulence_intensity IS DISTINCT FROM before.turbulence_intensity THEN 'relabelled'
            ELSE 'kept' END AS action
FROM merged
"""

ADVISORY_CATALOG_MERGE = (
    f"WITH {CATALOG_CTE} SELECT * EXCLUDE (geometry, properties) FROM catalog"
)

FLIGHTS_COMPACTION = f"""
SELECT seq, icao24, time_position, last_contact, ingestion_timestamp,
       max(ingestion_timestamp) OVER state AS last_ingested_at, count(*) OVER state AS copies,
       {INGEST_DAY} AS ingest_day
FROM flights
WINDOW state AS (
    PARTITION BY icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
                 baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude
)
QUALIFY seq = min(seq) OVER state
"""
