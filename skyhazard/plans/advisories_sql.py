"""DuckDB reference queries for the advisory jobs."""

from skyhazard.plans.common_sql import (
    PROJECTED_CTE,
    REPORTS_CTE,
    IS_MODERATE_OR_GREATER,
    HAS_USABLE_POSITION,
    json_number,
    json_text,
    parse_strict_json,
)


def _distance_to_edge(x: str, y: str, edge: str) -> str:
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    fraction = f"least(greatest(({px} * {dx} + {py} * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0), 0), 1)"
    return f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"


def _ray_crosses(x: str, y: str, edge: str) -> str:
    """Build a predicate that checks whether a ray cast due north from the point crosses the edge."""
    intersection_y = f"{edge}.y1 + ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1) / ({edge}.x2 - {edge}.x1)"
    return f"(({edge}.x1 > {x}) <> ({edge}.x2 > {x}) AND {y} < {intersection_y})"


def _straddles_edge(edge: str, other_edge: str) -> str:
    length = f"nullif(sqrt(pow({edge}.x2 - {edge}.x1, 2) + pow({edge}.y2 - {edge}.y1, 2)), 0)"
    start_distance, end_distance = (
        f"(({edge}.x2 - {edge}.x1) * ({other_edge}.y{endpoint} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({other_edge}.x{endpoint} - {edge}.x1)) / {length}"
        for endpoint in (1, 2)
    )
    return f"(least({start_distance}, {end_distance}) < -1e-9 AND greatest({start_distance}, {end_distance}) > 1e-9)"


_EDGES_CROSS = f"({_straddles_edge('a', 'b')} AND {_straddles_edge('b', 'a')})"

CATALOG_CTE = """
    catalog AS (
        SELECT min(seq) AS advisory_id, source, type, geometry, properties,
               min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS times_seen
        FROM advisories GROUP BY ALL
    )"""

RINGS_CTE = f"""{CATALOG_CTE},
    shapes AS (
        SELECT *, json_extract(shape, '$.coordinates[0][*]') AS pairs,
               coalesce({json_text("details -> 'points'")}, {json_text("details -> 'latlonpairs'")}) IS NOT NULL
                   AS from_text
        FROM (SELECT *, {parse_strict_json("geometry")} AS shape, {parse_strict_json("properties")} AS details FROM catalog)
        WHERE {json_text("shape -> 'type'")} = 'Polygon'
    ),
    numeric_shapes AS (
        SELECT *, [[{json_number("n")} FOR n IN json_extract(pair, '$[*]')] FOR pair IN pairs] AS numbers FROM shapes
    ),
    rings AS (
        SELECT advisory_id, source, type, details, first_seen, last_seen,
               [n[if(from_text, 2, 1)] FOR n IN numbers] AS xs, [n[if(from_text, 1, 2)] FOR n IN numbers] AS ys
        FROM numeric_shapes
        WHERE len(numbers) >= 3 AND list_bool_and([len(n) = 2 AND list_count(n) = 2 FOR n IN numbers])
    ),
    edges AS (
        SELECT advisory_id, i, xs[i] AS x1, ys[i] AS y1, xs[i % len(xs) + 1] AS x2, ys[i % len(xs) + 1] AS y2
        FROM (SELECT *, generate_subscripts(xs, 1) AS i FROM rings)
    ),
    extents AS (
        SELECT advisory_id, type, first_seen, last_seen,
               list_min(xs) AS west, list_min(ys) AS south, list_max(xs) AS east, list_max(ys) AS north
        FROM rings
    )"""


def points_in_advisories(points: str) -> str:
    """Build a query that pairs each point's ``seq`` with the ``advisory_id`` of each active advisory containing it."""
    return f"""
    SELECT p.seq, advisory_id
    FROM (FROM {points} WHERE {HAS_USABLE_POSITION}) p
    JOIN extents ON p.longitude BETWEEN west AND east AND p.latitude BETWEEN south AND north
                AND p.ingestion_timestamp BETWEEN first_seen AND last_seen
    JOIN edges e USING (advisory_id)
    GROUP BY ALL
    HAVING count_if({_ray_crosses("p.longitude", "p.latitude", "e")}) % 2 = 1
       AND min({_distance_to_edge("p.longitude", "p.latitude", "e")}) > 1e-9"""


POSITIONS_IN_ADVISORIES = f"""
WITH {RINGS_CTE}
SELECT seq, advisory_id, icao24, source, type
FROM ({points_in_advisories("flights")}) JOIN flights USING (seq) JOIN rings USING (advisory_id)
"""

ADVISORY_TRAFFIC_IMPACT = f"""
WITH {RINGS_CTE},
    airborne AS (SELECT *, round(baro_altitude / 0.3048) AS feet FROM flights WHERE NOT on_ground),
    traffic AS (
        SELECT advisory_id, type, seq, icao24,
               feet IS NOT NULL AND coalesce(feet >= {json_number("details -> 'base_ft'")}, true)
                                AND coalesce(feet <= {json_number("details -> 'top_ft'")}, true) AS inside
        FROM rings LEFT JOIN ({points_in_advisories("airborne")}) USING (advisory_id) LEFT JOIN airborne USING (seq)
    )
SELECT advisory_id, type, count(seq) AS positions, count(*) FILTER (inside) AS in_layer,
       count(DISTINCT icao24) FILTER (inside) AS aircraft_in_layer
FROM traffic GROUP BY ALL
"""

ADVISORY_LOOKAHEAD = f"""
WITH {RINGS_CTE}, {PROJECTED_CTE},
    ahead AS (SELECT seq, ingestion_timestamp, ahead_lat AS latitude, ahead_lon AS longitude FROM projected),
    entered AS (({points_in_advisories("ahead")}) EXCEPT ({points_in_advisories("projected")}))
SELECT seq, icao24, advisory_id, type,
       feet IS NOT NULL AND coalesce(feet >= {json_number("details -> 'base_ft'")}, true)
                        AND coalesce(feet <= {json_number("details -> 'top_ft'")}, true) AS in_layer,
       ahead_lat, ahead_lon
FROM entered JOIN rings USING (advisory_id)
JOIN (SELECT *, round(baro_altitude / 0.3048) AS feet FROM projected) USING (seq)
"""

ADVISORY_VERIFICATION = f"""
WITH {RINGS_CTE}, {REPORTS_CTE},
    cover AS (
        SELECT seq, count(*)::INT AS covering, min(first_seen) AS issued_at
        FROM ({points_in_advisories("reports")}) JOIN rings USING (advisory_id) WHERE type ILIKE 'TURB%' GROUP BY seq
    )
SELECT report_id, coalesce(covering, 0) AS advisories, floor(ingestion_timestamp - issued_at)::BIGINT AS lead_s,
       if({IS_MODERATE_OR_GREATER}, if(covering > 0, 'hit', 'miss'), if(covering > 0, 'false_alarm', 'quiet')) AS outcome
FROM reports LEFT JOIN cover USING (seq) WHERE {HAS_USABLE_POSITION}
"""

ADVISORY_OVERLAPS = f"""
WITH {RINGS_CTE},
    candidates AS (
        SELECT p.advisory_id AS first_id, q.advisory_id AS second_id, p.type AS first_type, q.type AS second_type,
               greatest(p.first_seen, q.first_seen) AS from_time, least(p.last_seen, q.last_seen) AS to_time
        FROM extents p JOIN extents q
          ON p.first_seen <= q.last_seen AND q.first_seen <= p.last_seen AND p.advisory_id <> q.advisory_id
         AND p.west < q.east + 1e-6 AND q.west < p.east + 1e-6 AND p.south < q.north + 1e-6 AND q.south < p.north + 1e-6
    ),
    contacts AS (
        SELECT least(first_id, second_id) AS low_id, greatest(first_id, second_id) AS high_id
        FROM candidates JOIN edges a ON a.advisory_id = first_id JOIN edges b ON b.advisory_id = second_id
        GROUP BY first_id, second_id, a.i
        HAVING count_if({_ray_crosses("a.x1", "a.y1", "b")}) % 2 = 1
            OR min({_distance_to_edge("a.x1", "a.y1", "b")}) <= 1e-9 OR bool_or({_EDGES_CROSS})
    )
FROM candidates SEMI JOIN contacts ON first_id = low_id AND second_id = high_id
"""

ADVISORY_GEOMETRY_AUDIT = f"""
WITH {RINGS_CTE},
    measures AS (
        SELECT advisory_id, greatest(count_if(x1 <> x2 OR y1 <> y2), 1)::INT AS corners,
               bool_or(abs(x1) > 180 OR abs(y1) > 90) AS out_of_range, bool_or(abs(x2 - x1) > 180) AS torn,
               abs(sum(x1 * y2 - x2 * y1)) / 2 AS area
        FROM edges GROUP BY ALL
    ),
    crossing AS (SELECT advisory_id FROM edges a JOIN edges b USING (advisory_id) WHERE {_EDGES_CROSS})
SELECT advisory_id, coalesce(corners, 0) AS vertices, verdict, CASE WHEN verdict = 'ok' THEN area END AS area_sq_deg
FROM (
    SELECT *, CASE WHEN corners IS NULL THEN 'no_ring' WHEN out_of_range THEN 'out_of_range' WHEN torn THEN 'torn'
                   WHEN advisory_id IN (FROM crossing) THEN 'self_crossing'
                   WHEN area < 1e-9 THEN 'flat' ELSE 'ok' END AS verdict
    FROM catalog LEFT JOIN measures USING (advisory_id)
)
"""

ADVISORY_GEOJSON_EXPORT = f"""
WITH {RINGS_CTE},
    merged AS (
        SELECT advisory_id, list([x1, y1] ORDER BY i) AS corners, sum(x1 * y2 - x2 * y1) / 2 AS area
        FROM edges WHERE x1 <> x2 OR y1 <> y2 GROUP BY ALL
    ),
    oriented AS (
        SELECT advisory_id, corners[:1] || if(area < 0, list_reverse(corners[2:]), corners[2:]) || corners[:1] AS ring
        FROM merged WHERE abs(area) >= 1e-9
    )
SELECT advisory_id, (generate_subscripts(ring, 1) - 1)::INT AS vertex_index, unnest(ring)[1] AS lon,
       unnest(ring)[2] AS lat
FROM oriented
"""

ADVISORY_GRID_COVERAGE = f"""
WITH {RINGS_CTE},
    covered AS (
        SELECT type, lat_cell::INT AS lat_cell, lon_cell::INT AS lon_cell, advisory_id, first_seen, last_seen
        FROM extents
        JOIN (SELECT range AS lat_cell, range / 2 + 0.25 AS y FROM range(-180, 180)) ON y BETWEEN south AND north
        JOIN (SELECT range AS lon_cell, range / 2 + 0.25 AS x FROM range(-360, 360)) ON x BETWEEN west AND east
        JOIN edges e USING (advisory_id)
        GROUP BY ALL
        HAVING count_if({_ray_crosses("x", "y", "e")}) % 2 = 1 AND min({_distance_to_edge("x", "y", "e")}) > 1e-9
    ),
    ordered AS (
        SELECT *, max(last_seen) OVER (
            PARTITION BY type, lat_cell, lon_cell ORDER BY first_seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
        FROM covered
    )
SELECT type, lat_cell, lon_cell, count(*) AS advisories,
       sum(greatest(last_seen - greatest(first_seen, covered_until), 0)) AS covered_s
FROM ordered GROUP BY ALL
"""
