"""DuckDB SQL reference queries for the traffic jobs."""

from skyhazard.plans.common_sql import (
    FIXES_CTE,
    INGEST_DAY,
    HAS_VALID_POSITION,
    STEPS_CTE,
    TRACK_WINDOW,
    HAS_USABLE_POSITION,
    distance_km,
    finite_or_null,
    floor_to,
    wrapped,
)

LEG_FIXES = f"""{STEPS_CTE},
    sessions AS (SELECT *, count(*) FILTER (gap > 900) OVER ({TRACK_WINDOW}) AS session FROM steps),
    marked AS (
        SELECT *, gap IS NULL OR gap > 900 OR nullif(callsign, '') <> lag(nullif(callsign, '') IGNORE NULLS)
                  OVER (PARTITION BY icao24, session ORDER BY time_position) AS starts_leg
        FROM sessions
    ),
    leg_fixes AS (SELECT *, max(time_position) FILTER (starts_leg) OVER ({TRACK_WINDOW}) AS started_at FROM marked)"""

_GROUND_STEPS = f"""{FIXES_CTE},
    ground_steps AS (
        SELECT *, lag(on_ground) OVER track AS was_on_ground, time_position - lag(time_position) OVER track AS gap
        FROM fixes WHERE on_ground IS NOT NULL WINDOW track AS ({TRACK_WINDOW})
    )"""

TRACK_DELTAS = f"""
WITH states AS (
    SELECT seq, icao24, ingestion_timestamp, {finite_or_null("baro_altitude")} AS altitude, {finite_or_null("velocity")} AS speed,
           if({HAS_VALID_POSITION}, latitude, NULL) AS lat, if({HAS_VALID_POSITION}, longitude, NULL) AS lon
    FROM flights
)
SELECT seq, icao24, previous.seq AS previous_seq, ingestion_timestamp - previous.ingestion_timestamp AS elapsed_s,
       altitude - previous.altitude AS climb_m, speed - previous.speed AS speed_change,
       {distance_km("previous.lat", "previous.lon", "lat", "lon")} AS distance_km
FROM (SELECT *, lag(states) OVER (PARTITION BY icao24 ORDER BY seq) AS previous FROM states)
"""

LAST_KNOWN_VALUES = f"""
SELECT seq, icao24,
       last_value(nullif(callsign, '') IGNORE NULLS) OVER arrivals AS callsign,
       last_value(if({HAS_VALID_POSITION}, latitude, NULL) IGNORE NULLS) OVER arrivals AS latitude,
       last_value(if({HAS_VALID_POSITION}, longitude, NULL) IGNORE NULLS) OVER arrivals AS longitude,
       last_value(if({HAS_VALID_POSITION}, seq, NULL) IGNORE NULLS) OVER arrivals AS position_seq,
       last_value({finite_or_null("baro_altitude")} IGNORE NULLS) OVER arrivals AS baro_altitude,
       last_value({finite_or_null("velocity")} IGNORE NULLS) OVER arrivals AS velocity
FROM flights WHERE icao24 IS NOT NULL WINDOW arrivals AS (PARTITION BY icao24 ORDER BY seq)
"""

AIRSPACE_SNAPSHOTS = f"""
SELECT at_time, icao24, seq, callsign, latitude, longitude, baro_altitude, on_ground
FROM (SELECT *, {floor_to("ingestion_timestamp", 300)} + unnest([0, 300, 600, 900]) AS at_time FROM flights)
WHERE icao24 IS NOT NULL AND {HAS_VALID_POSITION} AND ingestion_timestamp > at_time - 900 AND ingestion_timestamp <= at_time
QUALIFY row_number() OVER (PARTITION BY at_time, icao24 ORDER BY ingestion_timestamp DESC, seq DESC) = 1
"""

FLIGHT_LEGS = f"""
WITH {LEG_FIXES}
SELECT icao24, started_at, max(time_position) AS ended_at, min(nullif(callsign, '')) AS callsign, count(*) AS fixes,
       max({finite_or_null("baro_altitude")}) AS max_altitude, sum(if(starts_leg, 0, km)) AS distance_km
FROM leg_fixes GROUP BY ALL
"""

TAKEOFFS_LANDINGS = f"""
WITH {_GROUND_STEPS}
SELECT seq, icao24, if(on_ground, 'landing', 'takeoff') AS movement, time_position, latitude, longitude,
       if(on_ground <> lag(on_ground) OVER track, time_position - lag(time_position) OVER track, NULL)
           AS since_previous_s
FROM ground_steps WHERE on_ground <> was_on_ground AND gap <= 600 WINDOW track AS ({TRACK_WINDOW})
"""

ROUTE_FLOWS = f"""
WITH {_GROUND_STEPS},
    counted AS (
        SELECT icao24, time_position, on_ground, floor(latitude * 2)::INT AS lat_cell,
               floor(longitude * 2)::INT AS lon_cell,
               row_number() OVER track AS nth, count(*) FILTER (gap > 1800) OVER track AS gaps
        FROM ground_steps WINDOW track AS ({TRACK_WINDOW})
    ),
    stops AS (SELECT *, lag(counted) OVER ({TRACK_WINDOW}) AS origin FROM counted WHERE on_ground)
SELECT origin.lat_cell AS from_lat_cell, origin.lon_cell AS from_lon_cell, lat_cell AS to_lat_cell,
       lon_cell AS to_lon_cell,
       count(*) AS trips, count(DISTINCT icao24) AS aircraft,
       median(time_position - origin.time_position) AS median_duration_s
FROM stops WHERE nth > origin.nth + 1 AND gaps = origin.gaps GROUP BY ALL
"""

TRACK_RESAMPLE = f"""
WITH {STEPS_CTE},
    between_fixes AS (
        SELECT *, (at_time - previous.time_position) / gap AS share, longitude - previous.longitude AS eastward
        FROM (
            SELECT *, {floor_to("time_position", 60)} - unnest(range(0, 360, 60)) AS at_time FROM steps WHERE gap <= 300
        )
        WHERE at_time > previous.time_position AND at_time < time_position
    )
SELECT icao24, time_position AS at_time, latitude, longitude, baro_altitude, false AS interpolated
FROM fixes WHERE time_position % 60 = 0
UNION ALL
SELECT icao24, at_time, previous.latitude + share * (latitude - previous.latitude),
       CASE WHEN abs(eastward) <= 180 THEN previous.longitude + share * eastward
            ELSE {wrapped("previous.longitude + share * (eastward - sign(eastward) * 360.0)")} END,
       {finite_or_null("previous.baro_altitude")} * (1 - share) + {finite_or_null("baro_altitude")} * share, true
FROM between_fixes
"""

HOLDING_PATTERNS = f"""
WITH {FIXES_CTE},
    turns AS (
        SELECT *, row_number() OVER track AS nth,
               if(time_position - lag(time_position) OVER track <= 120,
                  (floor(true_track) - floor(lag(true_track) OVER track) + 540) % 360 - 180, 0) AS turn
        FROM fixes WHERE NOT on_ground AND true_track BETWEEN 0 AND 360 WINDOW track AS ({TRACK_WINDOW})
    ),
    totals AS (SELECT *, sum(turn) OVER ({TRACK_WINDOW} RANGE 599 PRECEDING) AS turned FROM turns),
    circling AS (SELECT *, nth - row_number() OVER ({TRACK_WINDOW}) AS run FROM totals WHERE abs(turned) >= 360)
SELECT icao24, min(time_position) AS started_at, max(time_position) AS ended_at, count(*) AS fixes,
       arg_min(latitude, nth) AS latitude, arg_min(longitude, nth) AS longitude,
       if(arg_min(turned, nth) > 0, 'right', 'left') AS direction
FROM circling GROUP BY icao24, run
"""

PROXIMITY_EVENTS = f"""
WITH {FIXES_CTE},
    airborne AS (FROM fixes WHERE NOT on_ground AND isfinite(baro_altitude)),
    pairs AS (
        SELECT a.icao24 AS first_icao24, b.icao24 AS second_icao24, least(a.time_position, b.time_position) AS earlier,
               {distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
        FROM airborne a JOIN airborne b ON b.time_position BETWEEN a.time_position - 30 AND a.time_position + 30
        WHERE least(a.icao24, b.icao24) <> b.icao24 AND abs(a.baro_altitude - b.baro_altitude) < 300
    )
SELECT first_icao24, second_icao24, {floor_to("earlier", 3600)} AS hour_start,
       count(*) AS close_pairs, min(km) AS min_distance_km, min(earlier) AS first_time
FROM pairs WHERE km < 9.26 GROUP BY ALL
"""

RECEPTION_GAPS = f"""
WITH {STEPS_CTE},
    outcomes AS (
        SELECT icao24, previous.latitude, previous.longitude, gap FROM steps
        WHERE NOT previous.on_ground AND (gap > 3600 OR NOT on_ground AND (km <= 5 OR km <= 0.5 * gap))
        UNION ALL
        SELECT icao24, latitude, longitude, NULL FROM fixes
        QUALIFY NOT on_ground AND time_position = max(time_position) OVER (PARTITION BY icao24)
            AND max(time_position) OVER () - time_position > 300
    )
SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(*) FILTER (gap <= 3600) AS steps,
       count(*) FILTER (gap BETWEEN 301 AND 3600) AS gaps, count(*) FILTER (gap > 3600) AS long_gaps,
       count(*) FILTER (gap IS NULL) AS never_returned,
       count(DISTINCT icao24) FILTER (gap > 300 OR gap IS NULL) AS aircraft_lost,
       sum(if(gap BETWEEN 301 AND 3600, gap, 0))::DOUBLE AS unseen_s,
       unseen_s / sum(gap) FILTER (gap <= 3600) AS unseen_share
FROM outcomes GROUP BY 1, 2
"""

SHARED_ADDRESS_SUSPECTS = f"""
WITH {STEPS_CTE}
SELECT icao24, count(km) AS steps, count(jump) AS jumps, max(jump) AS longest_jump_km,
       count(DISTINCT nullif(callsign, '')) AS callsigns, count(jump) >= 10 AND count(jump) * 10 >= count(km) AS shared
FROM (SELECT *, if(km > 5 AND km > 0.5 * gap, km, NULL) AS jump FROM steps)
GROUP BY icao24 HAVING count(jump) > 0
"""

TRAFFIC_ROLLUP = f"""
SELECT ['day_country', 'day', 'country', 'total'][grouping(ingest_day, origin_country) + 1] AS level,
       ingest_day, origin_country, count(*) AS positions, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (NOT on_ground) AS airborne, count(*) FILTER (({HAS_USABLE_POSITION}) IS NOT TRUE) AS without_position,
       avg({finite_or_null("velocity")}) FILTER (NOT on_ground) AS mean_velocity
FROM (SELECT *, {INGEST_DAY} AS ingest_day FROM flights) GROUP BY CUBE (ingest_day, origin_country)
"""
