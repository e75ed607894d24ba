"""DuckDB SQL reference queries for the individual pipeline stages."""

from skyhazard.plans.common_sql import (
    GAIRMET_ITEMS_CTE,
    ISIGMET_ITEMS_CTE,
    PIREP_ITEMS_CTE,
    SQUARE_BOUNDS,
    STATE_COLUMNS,
    STATE_ITEMS_CTE,
    TELEMETRY_CTE,
    TURBULENCE_CTE,
    HAS_USABLE_POSITION,
    ZONES_CTE,
)
from skyhazard.plans.ingest_sql import (
    ADVISORY_ITEMS_CTE,
    FLIGHT_COLUMNS,
    PILOT_REPORTS_CTE,
    REPORT_COLUMNS,
    VECTORS_CTE,
)

_ITEM_COLUMNS = "poll_id, item_index, fetched_at, item::VARCHAR AS item"
_ADVISORIES_QUERY = f"""
WITH {ADVISORY_ITEMS_CTE} SELECT poll_id, item_index, type, geometry, properties, source, ingested_at FROM normalized"""

STATE_VECTOR_ITEMS = f"WITH {STATE_ITEMS_CTE} SELECT {_ITEM_COLUMNS} FROM state_items"

PILOT_REPORT_ITEMS = f"WITH {PIREP_ITEMS_CTE} SELECT {_ITEM_COLUMNS} FROM pirep_items"

INTERNATIONAL_ADVISORY_ITEMS = (
    f"WITH {ISIGMET_ITEMS_CTE} SELECT {_ITEM_COLUMNS} FROM isigmet_items"
)

GRAPHICAL_ADVISORY_ITEMS = (
    f"WITH {GAIRMET_ITEMS_CTE} SELECT {_ITEM_COLUMNS} FROM gairmet_items"
)

TYPED_STATE_VECTORS = f"WITH {VECTORS_CTE} SELECT poll_id, item_index, {FLIGHT_COLUMNS}, reason FROM vectors"

CLEANED_CALLSIGNS = f"""
WITH {VECTORS_CTE}
SELECT poll_id, item_index, sent_callsign, callsign FROM vectors WHERE reason IS NULL
"""

UNWRAPPED_REPORTS = f"WITH {PILOT_REPORTS_CTE} SELECT poll_id, item_index, fields::VARCHAR AS fields FROM pilot_reports"

FILTERED_REPORTS = f"WITH {PILOT_REPORTS_CTE} SELECT poll_id, item_index, accepted, reason FROM pilot_reports"

NORMALIZED_REPORTS = f"""
WITH {PILOT_REPORTS_CTE} SELECT poll_id, item_index, {REPORT_COLUMNS} FROM pilot_reports WHERE reason IS NULL
"""

ISIGMET_ADVISORIES = f"{_ADVISORIES_QUERY} WHERE source = 'ISIGMET'"

GAIRMET_FEATURE_ADVISORIES = f"{_ADVISORIES_QUERY} WHERE source = 'GAIRMET' AND wrapped"

GAIRMET_LIST_ADVISORIES = (
    f"{_ADVISORIES_QUERY} WHERE source = 'GAIRMET' AND NOT wrapped"
)

DECODED_TELEMETRY = f"WITH {TELEMETRY_CTE} FROM telemetry"

DECODED_TURBULENCE = f"WITH {TURBULENCE_CTE} FROM turbulence"

AIRCRAFT_STATES = f"SELECT seq, icao24, {STATE_COLUMNS}, ({HAS_USABLE_POSITION}) IS TRUE AS usable_position FROM flights"

LATEST_AIRCRAFT_STATES = f"""
SELECT icao24, seq, {STATE_COLUMNS} FROM flights QUALIFY seq = max(seq) OVER (PARTITION BY icao24)
"""

REPORT_ZONES = f"WITH {ZONES_CTE} SELECT seq, zone_id, turbulence_intensity AS hazard_type, {SQUARE_BOUNDS} FROM zones"

LATEST_ZONES = f"""
WITH {ZONES_CTE}
SELECT zone_id, latitude, longitude, turbulence_intensity AS hazard_type, first_seq, seq AS last_seq
FROM zones QUALIFY seq = max(seq) OVER (PARTITION BY zone_id)
"""
