"""DuckDB SQL equivalents of the turbulence jobs."""

from skyhazard.plans.common_sql import (
    FIXES_CTE,
    COORDINATES_IN_RANGE,
    INGEST_DAY,
    HAS_VALID_POSITION,
    OBSERVED_AT,
    PROJECTED_CTE,
    REPORTS_CTE,
    IS_MODERATE_OR_GREATER,
    INTENSITY_SCALE,
    SQUARE_BOUNDS,
    STEPS_CTE,
    HAS_USABLE_POSITION,
    ZONE_HITS_CTE,
    ZONE_ID,
    ZONES_CTE,
    distance_km,
    floor_to,
    in_square,
    zone_valid_at,
)


def _connected_components_sql(nodes: str) -> str:
    """Build CTEs that label each node with the minimum ``id`` in its component, using ``links (a, b)`` as edges."""
    return f"""
    reached (id, root) AS (
        SELECT id, id FROM {nodes} ANTI JOIN links ON a = id AND b < a
        UNION
        SELECT b, root FROM reached JOIN links ON a = id
    ),
    roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""


def _axis_overlap_sql(axis: str) -> str:
    """Build SQL for the interval where a track segment, parameterized from 0 to 1, overlaps a zone on one axis."""
    origin, centre = f"s.previous.{axis}", f"z.{axis}"
    return f"""CASE
        WHEN s.{axis} <> {origin}
        THEN list_sort([(side - {origin}) / (s.{axis} - {origin}) FOR side IN [{centre} - 0.5, {centre} + 0.5]])
        WHEN {origin} > {centre} - 0.5 AND {origin} < {centre} + 0.5 THEN [0, 1] ELSE [0, 0] END"""


_FLIGHT_REPORT_MATCHES = f"""{REPORTS_CTE},
    flown_through AS (
        SELECT f.seq, f.icao24, f.baro_altitude, r.* EXCLUDE (seq)
        FROM (FROM flights WHERE {HAS_USABLE_POSITION}) f
        JOIN (SELECT *, {OBSERVED_AT} AS observed_at FROM reports) r ON {in_square("f.latitude", "f.longitude", "r")}
        WHERE f.time_position::HUGEINT - r.observed_at BETWEEN 0 AND 3600
    )"""

HAZARD_ENCOUNTERS = f"""
WITH {ZONE_HITS_CTE},
    exposure AS (
        SELECT seq, icao24, ingestion_timestamp, seq IN (SELECT seq FROM hits) AS exposed
        FROM flights WHERE icao24 IS NOT NULL AND {HAS_USABLE_POSITION}
    ),
    linked AS (
        SELECT *, lag(exposed) OVER arrivals
                  AND abs(ingestion_timestamp - lag(ingestion_timestamp) OVER arrivals) <= 900 AS continues
        FROM exposure WINDOW arrivals AS (PARTITION BY icao24 ORDER BY seq)
    ),
    runs AS (
        SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY icao24 ORDER BY seq) AS run FROM linked
        WHERE exposed
    )
SELECT icao24, min(seq) AS first_seq, max(seq) AS last_seq, min(ingestion_timestamp) AS started_at,
       max(ingestion_timestamp) AS ended_at, count(DISTINCT seq) AS positions, count(DISTINCT zone_id) AS zones
FROM runs JOIN hits USING (seq) GROUP BY icao24, run
"""

ZONE_TRAFFIC_IMPACT = f"""
WITH {ZONE_HITS_CTE}
SELECT zone_id, count(seq) AS positions, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (ingestion_timestamp - set_at > 3600) AS stale_positions,
       rank() OVER (ORDER BY count(DISTINCT icao24) DESC) AS impact_rank
FROM (SELECT DISTINCT zone_id FROM zones) LEFT JOIN hits USING (zone_id) LEFT JOIN flights USING (seq)
GROUP BY zone_id
"""

ZONE_EXPIRY_TRADEOFF = f"""
WITH {ZONE_HITS_CTE},
    aged AS (
        SELECT seq, {INGEST_DAY} AS ingest_day, ingestion_timestamp - set_at AS age,
               unnest([900, 1800, 3600, 7200, 10800, 21600, 43200, 86400]) AS lifetime_s
        FROM hits JOIN flights USING (seq)
    )
SELECT ingest_day, lifetime_s, count(*) FILTER (age <= lifetime_s) AS labels, labels / count(*) AS label_share,
       count(DISTINCT seq) FILTER (age <= lifetime_s) AS labelled_positions,
       labelled_positions / count(DISTINCT seq) AS position_share
FROM aged GROUP BY ingest_day, lifetime_s
"""

OPERATOR_HAZARD_EXPOSURE = f"""
WITH {ZONE_HITS_CTE}
SELECT if(regexp_matches(callsign, '^[A-Za-z]{{3}}'), upper(callsign[:3]), NULL) AS operator,
       {INGEST_DAY} AS ingest_day,
       count(*) AS positions, count(rough) AS hazard_positions, count(*) FILTER (rough) AS rough_positions,
       count(DISTINCT icao24) FILTER (rough) AS rough_aircraft, count(rough) / count(*) AS hazard_share
FROM flights LEFT JOIN (SELECT seq, bool_or({IS_MODERATE_OR_GREATER}) AS rough FROM hits GROUP BY seq) USING (seq)
WHERE NOT on_ground GROUP BY ALL
"""

RIDE_QUALITY_BY_INTENSITY = f"""
WITH {ZONE_HITS_CTE},
    worst AS (
        SELECT seq, coalesce({INTENSITY_SCALE}[max(list_position({INTENSITY_SCALE}, upper(trim(turbulence_intensity, ' '))))], 'OTHER')
               AS word
        FROM hits GROUP BY seq
    )
SELECT coalesce(word, 'NO_ZONE') AS intensity, count(*) AS positions,
       avg(abs(vertical_rate)) AS mean_abs_rate, stddev_pop(vertical_rate) AS stddev_rate
FROM flights LEFT JOIN worst USING (seq)
WHERE NOT on_ground AND {HAS_USABLE_POSITION} AND vertical_rate BETWEEN -5 AND 5 GROUP BY ALL
"""

HAZARD_LOOKAHEAD = f"""
WITH {ZONES_CTE}, {PROJECTED_CTE}
SELECT f.seq, icao24, ahead_lat, ahead_lon, count(*)::INT AS zones_ahead, arg_min(zone_id, first_seq) AS zone_id
FROM projected f JOIN zones z ON {in_square("ahead_lat", "ahead_lon", "z")} AND {zone_valid_at("f.seq", "z")}
WHERE NOT {in_square("f.latitude", "f.longitude", "z")} GROUP BY ALL
"""

TRACK_ZONE_CROSSINGS = f"""
WITH {ZONES_CTE}, {STEPS_CTE},
    passes AS (
        SELECT s.icao24, s.previous.seq AS from_seq, s.seq AS to_seq, z.zone_id, s.gap,
               {_axis_overlap_sql("latitude")} AS in_lat, {_axis_overlap_sql("longitude")} AS in_lon
        FROM steps s
        JOIN zones z ON z.longitude BETWEEN s.longitude - 3 AND s.longitude + 3
                    AND z.latitude BETWEEN s.latitude - 3 AND s.latitude + 3 AND {zone_valid_at("s.seq", "z")}
        WHERE s.gap <= 900 AND abs(s.latitude - s.previous.latitude) < 2 AND abs(s.longitude - s.previous.longitude) < 2
          AND NOT {in_square("s.latitude", "s.longitude", "z")}
          AND NOT {in_square("s.previous.latitude", "s.previous.longitude", "z")}
    )
SELECT icao24, from_seq, to_seq, zone_id, share * gap AS seconds_inside
FROM (SELECT *, least(in_lat[2], in_lon[2], 1) - greatest(in_lat[1], in_lon[1], 0) AS share FROM passes)
WHERE share > 1e-9
"""

FRESH_HAZARD_ENRICHMENT = f"""
WITH {_FLIGHT_REPORT_MATCHES},
    matches AS (
        SELECT seq, count(*)::INT AS found, first(report_id ORDER BY observed_at DESC, report_id DESC)
               AS newest_report_id
        FROM flown_through WHERE report_id < seq AND abs(round(baro_altitude / 0.3048) - altitude_ft_msl) <= 4000
        GROUP BY seq
    )
SELECT f.seq, icao24, coalesce(found, 0) AS reports, newest_report_id, turbulence_intensity AS intensity
FROM flights f LEFT JOIN matches USING (seq) LEFT JOIN reports ON report_id = newest_report_id
"""

SMOOTHER_FLIGHT_LEVELS = f"""
WITH {_FLIGHT_REPORT_MATCHES},
    levels AS (
        SELECT seq, feet::INT AS feet, count(*) FILTER (abs(feet - altitude_ft_msl) <= 2000) AS found
        FROM (SELECT *, unnest(range(0, 61000, 1000)) AS feet FROM flown_through WHERE report_id < seq AND {IS_MODERATE_OR_GREATER})
        WHERE altitude_ft_msl BETWEEN 0 AND 60000 GROUP BY ALL
    ),
    airborne AS (
        SELECT seq, icao24, round(round(baro_altitude / 0.3048) / 1000) * 1000 AS own FROM flights
        WHERE NOT on_ground AND round(baro_altitude / 0.3048) BETWEEN 0 AND 60000
    )
SELECT seq, icao24, own::INT AS level_ft, max(found) FILTER (feet = own) AS rough_reports,
       min(feet) FILTER (found = 0 AND feet > own AND feet BETWEEN 5000 AND 45000) AS climb_to_ft,
       max(feet) FILTER (found = 0 AND feet < own AND feet BETWEEN 5000 AND 45000) AS descend_to_ft
FROM airborne JOIN levels USING (seq) GROUP BY ALL HAVING rough_reports > 0
"""

MISSED_HAZARDS = f"""
WITH {_FLIGHT_REPORT_MATCHES}
SELECT report_id, observed_at, floor(ingestion_timestamp - observed_at)::BIGINT AS delay_s,
       count(*) AS positions, count(DISTINCT icao24) AS aircraft
FROM flown_through WHERE seq <= report_id GROUP BY ALL
"""

NEAREST_TURBULENCE_REPORT = f"""
WITH {REPORTS_CTE},
    airborne AS (FROM flights WHERE NOT on_ground AND {HAS_VALID_POSITION}),
    nearest AS (
        SELECT f.seq, report_id, {distance_km("f.latitude", "f.longitude", "r.latitude", "r.longitude")} AS distance_km,
               turbulence_intensity AS intensity
        FROM airborne f JOIN (FROM reports WHERE {HAS_VALID_POSITION}) r
          ON r.ingestion_timestamp BETWEEN f.ingestion_timestamp - 3600 AND f.ingestion_timestamp AND report_id < f.seq
        WHERE distance_km <= 100
        QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY distance_km, report_id DESC) = 1
    )
SELECT seq, icao24, report_id, distance_km, intensity FROM airborne LEFT JOIN nearest USING (seq)
"""

TURBULENCE_HEATMAP = f"""
WITH {REPORTS_CTE},
    events AS (
        SELECT latitude, longitude, altitude_ft_msl AS feet, {IS_MODERATE_OR_GREATER} AS rough FROM reports
        UNION ALL
        SELECT latitude, longitude, round(baro_altitude / 0.3048), NULL FROM flights WHERE NOT on_ground
    )
SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, floor(feet / 5000)::INT * 5000 AS band_ft,
       count(rough) AS reports, count(*) FILTER (rough) AS rough_reports, count(*) - count(rough) AS positions,
       1000 * rough_reports / nullif(positions, 0) AS rough_per_1000
FROM events WHERE {HAS_VALID_POSITION} AND feet BETWEEN 0 AND 60000 GROUP BY 1, 2, 3 HAVING count(rough) > 0
"""

UNREPORTED_TURBULENCE = f"""
WITH {FIXES_CTE}, {REPORTS_CTE},
    passages AS (
        SELECT icao24, {floor_to("time_position", 3600)} AS hour_start, floor(latitude)::INT AS lat_cell,
               floor(longitude)::INT AS lon_cell, round(stddev_pop(vertical_rate), 9) AS scatter, count(*) < 4 AS brief
        FROM fixes WHERE NOT on_ground AND vertical_rate BETWEEN -5 AND 5 GROUP BY ALL
    ),
    shaken AS (
        SELECT hour_start, lat_cell, lon_cell, count(*) AS aircraft,
               count(*) FILTER (scatter >= 0.75 AND NOT brief) AS shaken_aircraft,
               count(*) FILTER (brief) AS brief_passages,
               count(*) FILTER (scatter >= 0.75 AND brief) AS briefly_shaken, max(scatter) AS max_scatter
        FROM passages GROUP BY ALL HAVING shaken_aircraft + briefly_shaken > 0
    ),
    reported AS (
        SELECT {floor_to(f"coalesce({OBSERVED_AT}, ingestion_timestamp)", 3600)} AS hour_start,
               floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(*) AS found
        FROM reports WHERE {HAS_VALID_POSITION} AND {IS_MODERATE_OR_GREATER} GROUP BY ALL
    )
SELECT shaken.*, coalesce(found, 0) AS rough_reports, found IS NULL AS unreported
FROM shaken LEFT JOIN reported USING (hour_start, lat_cell, lon_cell)
"""

TURBULENCE_REGIONS = f"""
WITH RECURSIVE
    squares AS (
        SELECT seq AS id, {ZONE_ID} AS zone_id, {SQUARE_BOUNDS} FROM turbulence_reports WHERE {COORDINATES_IN_RANGE}
        QUALIFY seq = max(seq) OVER (PARTITION BY zone_id)
    ),
    links AS (
        SELECT p.id AS a, q.id AS b FROM squares p
        JOIN squares q ON p.west < q.east AND q.west < p.east AND p.south < q.north AND q.south < p.north
    ),
    {_connected_components_sql("squares")}
SELECT zone_id, root AS region_id, count(*) OVER region AS zones,
       min(west) OVER region AS region_west, min(south) OVER region AS region_south,
       max(east) OVER region AS region_east, max(north) OVER region AS region_north
FROM squares JOIN roots USING (id) WINDOW region AS (PARTITION BY root)
"""

TURBULENCE_CLUSTERS = f"""
WITH RECURSIVE {REPORTS_CTE},
    rough AS (FROM reports WHERE {HAS_VALID_POSITION} AND {IS_MODERATE_OR_GREATER}),
    near AS (
        SELECT p.report_id AS a, q.report_id AS b FROM rough p
        JOIN rough q ON q.ingestion_timestamp BETWEEN p.ingestion_timestamp - 3600 AND p.ingestion_timestamp + 3600
        WHERE {distance_km("p.latitude", "p.longitude", "q.latitude", "q.longitude")} <= 50
    ),
    cores AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 4),
    links AS (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
    {_connected_components_sql("cores")}
SELECT a AS report_id, count(*) AS neighbours,
       CASE WHEN count(*) >= 4 THEN 'core' WHEN count(root) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(root) AS cluster_id
FROM near LEFT JOIN roots ON id = b GROUP BY a
"""
