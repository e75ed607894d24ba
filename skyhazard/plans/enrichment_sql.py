"""DuckDB reference queries for the batch enrichment jobs."""

from skyhazard.plans.advisories_sql import RINGS_CTE, points_in_advisories
from skyhazard.plans.common_sql import (
    INTENSITY_SCALE,
    SQUARE_BOUNDS,
    STATE_COLUMNS,
    ZONE_HITS_CTE,
    ZONE_ID,
    ZONES_CTE,
    in_square,
    json_text,
)
from skyhazard.plans.ingest_sql import PILOT_REPORTS_CTE, VECTORS_CTE
from skyhazard.plans.traffic_sql import LEG_FIXES

_LABELS = """
    coalesce(string_agg(coalesce(turbulence_intensity, 'null'), ',' ORDER BY first_seq)
        FILTER (first_seq IS NOT NULL), '')
        AS active_hazards,
    count(first_seq)::INT AS hazard_count"""


def labelled_positions(positions: str, reports: str, key_columns: str = "seq") -> str:
    """Build a query that adds hazard labels to positions. Both relations must share one arrival order, ``seq``."""
    return f"""
    SELECT p.* EXCLUDE (arrival), {_LABELS}
    FROM (SELECT {key_columns}, icao24, {STATE_COLUMNS}, seq AS arrival FROM {positions}) p
    LEFT JOIN (
        SELECT *, lead(seq, 1, 9223372036854775807) OVER arrivals AS replaced_at, min(seq) OVER arrivals AS first_seq
        FROM {reports} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        WINDOW arrivals AS (PARTITION BY {ZONE_ID} ORDER BY seq)
    ) z ON {in_square("nullif(p.lat, 0)", "nullif(p.lon, 0)", "z")} AND z.seq < p.arrival AND p.arrival <= z.replaced_at
    GROUP BY ALL
    """


HAZARD_ENRICHMENT_BACKFILL = labelled_positions(
    "flights",
    "(FROM turbulence_reports WHERE isfinite(latitude) AND isfinite(longitude))",
)

POLLS_TO_HAZARDS = f"""
WITH {VECTORS_CTE}, {PILOT_REPORTS_CTE},
    arrivals AS (
        SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, is_report, poll_id, item_index) AS seq
        FROM (
            SELECT *, false AS is_report FROM vectors WHERE reason IS NULL
            UNION ALL BY NAME
            SELECT *, true AS is_report FROM pilot_reports WHERE accepted
        )
    ),
    positions AS (FROM arrivals WHERE NOT is_report),
    reports AS (FROM arrivals WHERE is_report)
{labelled_positions("positions", "reports", "poll_id, item_index")}
"""

HAZARD_ZONE_HISTORY = f"""
WITH {ZONES_CTE},
    changes AS (
        SELECT *, struct_pack(latitude, longitude, turbulence_intensity) AS content,
               content IS DISTINCT FROM lag(content) OVER (PARTITION BY zone_id ORDER BY seq) AS changed
        FROM zones
    ),
    numbered AS (SELECT *, (count_if(changed) OVER (PARTITION BY zone_id ORDER BY seq))::INT AS version FROM changes)
SELECT zone_id, version, min(seq) AS valid_from,
       lead(min(seq)) OVER (PARTITION BY zone_id ORDER BY version) AS valid_to,
       turbulence_intensity AS hazard_type, {SQUARE_BOUNDS}, count(*) AS reports
FROM numbered GROUP BY zone_id, version, turbulence_intensity, latitude, longitude
"""

FLIGHT_HAZARD_DEBRIEF = f"""
WITH {LEG_FIXES}, {ZONE_HITS_CTE}, {RINGS_CTE},
    airborne AS (
        SELECT *, if(time_position = started_at, 0, gap)::DOUBLE AS seconds FROM leg_fixes WHERE NOT on_ground
    ),
    met AS (
        SELECT seq, 'zone' AS hazard_kind, zone_id AS hazard_id, turbulence_intensity AS label,
               coalesce(list_position({INTENSITY_SCALE}, upper(trim(turbulence_intensity, ' '))), 0) AS severity
        FROM hits
        UNION ALL
        SELECT seq, 'advisory', advisory_id::VARCHAR, type,
               coalesce(list_position({INTENSITY_SCALE}, upper(trim({json_text("details -> 'severity'")}, ' '))), 4)
        FROM ({points_in_advisories("airborne")}) JOIN rings USING (advisory_id)
    ),
    visits AS (
        SELECT icao24, started_at, hazard_kind, hazard_id,
               first(label ORDER BY severity DESC, label DESC NULLS LAST) AS label, max(severity) AS severity,
               min(time_position) AS entered_at, max(time_position) AS last_inside_at, sum(seconds) AS seconds_inside
        FROM airborne JOIN met USING (seq) GROUP BY ALL
    )
SELECT *, count(hazard_id) OVER (PARTITION BY icao24, started_at) AS leg_hazards,
       first(hazard_id) OVER worst AS worst_hazard_id, first(label) OVER worst AS worst_label,
       first(severity) OVER worst AS worst_severity
FROM (SELECT icao24, started_at, max(nullif(callsign, '')) AS callsign FROM airborne GROUP BY ALL)
LEFT JOIN visits USING (icao24, started_at)
WINDOW worst AS (PARTITION BY icao24, started_at ORDER BY severity DESC, seconds_inside DESC, hazard_id DESC)
"""
