"""Compare jobs that have no reference SQL with brute-force Python, on sample and adversarial tables."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from skyhazard.plans import advisories, quality, traffic, turbulence
from skyhazard.plans.advisories_sql import RINGS_CTE
from skyhazard.plans.common_sql import (
    FIXES_CTE,
    INGEST_DAY,
    HAS_VALID_POSITION,
    OBSERVED_AT,
    REPORTS_CTE,
    IS_MODERATE_OR_GREATER,
    HAS_USABLE_POSITION,
    floor_to,
)
from tests.hostile import make_adversarial_tables
from tests.records import (
    T0,
    advisory,
    flight,
    make_poll,
    rectangle,
    report,
    write_tables,
)
from tests.support import column, sample_dir, splitting_everything, fetch_sql_rows

KM_PER_DEGREE = math.radians(6371)


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        yield sample_dir("sf0.01")
    else:
        with splitting_everything():
            yield write_tables(tmp_path / "hostile", make_adversarial_tables(seed=1))


def fixes_by_aircraft(data_dir):
    fixes = fetch_sql_rows(
        data_dir, f"WITH {FIXES_CTE} FROM fixes ORDER BY icao24, time_position"
    )
    return [list(track) for _, track in groupby(fixes, lambda fix: fix["icao24"])]


def douglas_peucker(track):
    def to_point(fix):
        return complex(fix["longitude"], fix["latitude"])

    def distance_to_chord(fix):
        chord = to_point(track[-1]) - to_point(track[0])
        offset = to_point(fix) - to_point(track[0])
        return round(
            abs(
                offset - (min(max((offset / chord).real, 0), 1) * chord if chord else 0)
            ),
            9,
        )

    pivot = max(
        range(1, len(track) - 1),
        key=lambda index: distance_to_chord(track[index]),
        default=0,
    )
    if distance_to_chord(track[pivot]) <= 0.01:
        return {track[0]["seq"], track[-1]["seq"]}
    return douglas_peucker(track[: pivot + 1]) | douglas_peucker(track[pivot:])


def brute_force_simplify_tracks(data_dir):
    tracks = []
    for fixes in fixes_by_aircraft(data_dir):
        tracks.append(fixes[:1])
        for a, b in pairwise(fixes):
            delta_degrees = max(
                abs(a[axis] - b[axis]) for axis in ("latitude", "longitude")
            )
            if delta_degrees >= 2 or b["time_position"] - a["time_position"] > 900:
                tracks.append([])
            tracks[-1].append(b)
    return sorted(
        (seq, track[0]["time_position"])
        for track in tracks
        for seq in douglas_peucker(track)
    )


def test_simplification_matches_brute_force(spark, data_dir):
    simplified_df = traffic.track_simplification(spark, data_dir).select(
        "seq", "track_start"
    )
    assert sorted(simplified_df.collect()) == brute_force_simplify_tracks(data_dir)


def test_simplification_of_multi_day_tracks(spark, tables, either_way):
    wavy = [
        flight(step, 40 + math.sin(step / 40) / 2, 1 + step / 100, at=800 * step)
        for step in range(400)
    ]
    straight = [
        flight(1000 + step, 40.0, 1 + step / 64, at=800 * step, icao24="straight")
        for step in range(200)
    ]
    data = tables(flights=wavy + straight)
    assert sorted(
        traffic.track_simplification(spark, data).select("seq", "track_start").collect()
    ) == brute_force_simplify_tracks(data)


def test_diversion_routes_match_brute_force(spark, data_dir, output_dir):
    def to_cell(row):
        return math.floor(row["latitude"] * 2), math.floor(row["longitude"] * 2)

    locations_sql = f"""SELECT DISTINCT latitude, longitude FROM turbulence_reports
                 WHERE {IS_MODERATE_OR_GREATER} AND {HAS_USABLE_POSITION} AND isfinite(latitude + longitude)"""
    turbulence_counts = Counter(map(to_cell, fetch_sql_rows(data_dir, locations_sql)))
    tracks = fixes_by_aircraft(data_dir)
    transitions = {
        (to_cell(a), to_cell(b))
        for track in tracks
        for a, b in pairwise(track)
        if b["time_position"] - a["time_position"] <= 300
    }
    edges = {
        (a, b) for a, b in transitions if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1
    }
    best = {
        to_cell(fix): (0, 0) for track in tracks for fix in track if fix["on_ground"]
    }
    previous_best = None
    while best != previous_best:
        previous_best = dict(best)
        for a, b in edges:
            if b in best:
                candidate = (best[b][0] + 1 + turbulence_counts[b], best[b][1] + 1)
                best[a] = min(candidate, best.get(a, candidate))

    routes = turbulence.find_safest_diversion_routes(
        spark, data_dir, output_dir
    ).collect()

    visited_cells = {to_cell(fix) for track in tracks for fix in track}
    assert sorted(routes) == sorted(
        (*cell, *best.get(cell, (None, None))) for cell in visited_cells
    )
    for row in (
        spark.read.parquet(f"{output_dir}/diversion_routes")
        .filter("hops > 0")
        .collect()
    ):
        next_cell = (row.next_lat_cell, row.next_lon_cell)
        assert ((row.lat_cell, row.lon_cell), next_cell) in edges
        assert best[next_cell] == (
            row.cost - 1 - turbulence_counts[next_cell],
            row.hops - 1,
        )


def union_area_km2(rings):
    """Compute the area of the rings' union by integrating over thin latitude bands, split at every vertex."""
    vertex_lats = np.clip(np.concatenate([ring["ys"] for ring in rings]), -90, 90)
    band_edges = np.unique(
        np.concatenate(
            [
                np.linspace(low, high, 40)
                for low, high in pairwise([vertex_lats.min(), *np.unique(vertex_lats)])
            ]
        )
    )
    lat = (band_edges[1:, None] + band_edges[:-1, None]) / 2
    lows = []
    highs = []
    for ring in rings:
        x, y = np.array(ring["xs"]), np.array(ring["ys"])
        with np.errstate(all="ignore"):
            crossing = x + (np.roll(x, -1) - x) * (lat - y) / (np.roll(y, -1) - y)
        crossing = np.sort(
            np.where(
                (y > lat) != (np.roll(y, -1) > lat), np.clip(crossing, -180, 180), 180
            ),
            axis=1,
        )
        lows.append(crossing[:, 0:-1:2])
        highs.append(crossing[:, 1::2])
    low = np.sort(np.hstack(lows), axis=1)
    high = np.sort(np.hstack(highs), axis=1)
    width = (high - np.maximum(low, np.c_[low[:, :1], high[:, :-1]])).sum(axis=1)
    return (
        float((width * np.diff(band_edges) * np.cos(np.radians(lat[:, 0]))).sum())
        * KM_PER_DEGREE**2
    )


def assert_areas(spark, data_dir):
    active_rings = defaultdict(list)
    for ring in fetch_sql_rows(data_dir, f"WITH {RINGS_CTE} FROM rings"):
        for hour in range(
            math.ceil(ring["first_seen"] / 3600),
            math.floor(ring["last_seen"] / 3600) + 1,
        ):
            active_rings[hour * 3600, ring["type"]].append(ring)

    actual = advisories.advisory_covered_area(spark, data_dir).collect()

    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rings)) for key, rings in active_rings.items()
    )
    for row in actual:
        assert row.area_km2 == pytest.approx(
            union_area_km2(active_rings[row.at_time, row.type]), rel=0.02, abs=100
        ), row


def test_covered_area_matches_brute_force(spark, data_dir):
    assert_areas(spark, data_dir)


def test_covered_area_of_edge_case_polygons(spark, tables):
    shapes = {
        "sliver": rectangle(-170, 10.001, 170, 10.004),
        "bow tie": [(0, 0), (30, 0.04), (0, 0.04), (30, 0)],
        "thin arm": [(0, 0), (90, 0), (90, 0.013), (0.2, 0.013), (0.2, 5), (0, 5)],
        "beyond the map": rectangle(-400, -1000, 400, 1000),
        "wound twice": rectangle(0, 0.01, 10, 10.01) + rectangle(0, 0.03, 10, 10.01),
    }
    assert_areas(
        spark,
        tables(
            advisories=[
                advisory(seq, ring, hazard=name)
                for seq, (name, ring) in enumerate(shapes.items())
            ]
        ),
    )


def test_covered_area_sums_many_tiny_polygons(spark, tables):
    squares = [rectangle(step / 2, 40.0, step / 2 + 0.03, 40.03) for step in range(100)]
    slivers = [
        rectangle(-170, 10 + step / 997, 170, 10.000002 + step / 997)
        for step in range(60)
    ]
    rings = [("squares", ring) for ring in squares] + [
        ("hairs", ring) for ring in slivers
    ]
    assert_areas(
        spark,
        tables(
            advisories=[
                advisory(seq, ring, hazard=name)
                for seq, (name, ring) in enumerate(rings)
            ]
        ),
    )


def shoelace(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring)) / 2


def test_dissolved_outlines_are_closed_oriented_and_match_reported_area(
    spark, data_dir
):
    for part in advisories.hazard_outline_dissolve(
        spark, data_dir, pixels_per_degree=8
    ).collect():
        shell, *holes = rings = json.loads(part.geometry)["coordinates"]
        assert all(
            ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
            for ring in rings
        )
        assert shoelace(shell) > 0 and all(shoelace(hole) < 0 for hole in holes)
        equal_area_rings = [
            [(math.radians(x), math.sin(math.radians(y))) for x, y in ring]
            for ring in rings
        ]
        assert part.area_km2 == pytest.approx(
            6371**2 * sum(map(shoelace, equal_area_rings)), rel=1e-4
        )


def test_dissolve_merges_polygons_and_preserves_holes(spark, tables):
    frame_rings = [
        rectangle(10, 40, 14, 41),
        rectangle(10, 43, 14, 44),
        rectangle(10, 40, 11, 44),
        rectangle(13, 40, 14, 44),
    ]
    advisory_rows = [
        advisory(seq, ring, hazard="turb-lo") for seq, ring in enumerate(frame_rings)
    ]
    advisory_rows.append(
        advisory(9, [(179, 1), (-179, 1), (-179, 2), (179, 2)], at=60, hazard="ICE")
    )
    reports = [
        report(1, 40.5, 14.25),
        report(2, 50.0, 50.0, "NEG"),
        report(3, 0.0, 0.0),
    ]
    data = tables(advisories=advisory_rows, turbulence_reports=reports)

    parts = (
        advisories.hazard_outline_dissolve(spark, data)
        .orderBy("hazard", "west")
        .collect()
    )

    assert [(part.hazard, part.west, part.east) for part in parts] == [
        ("ICE", -180, -179),
        ("ICE", 179, 180),
        ("TURB", 10, 14.75),
    ]
    shell, hole = json.loads(parts[2].geometry)["coordinates"]
    assert set(map(tuple, shell)) == {
        (10, 40),
        (14.75, 40),
        (14.75, 41),
        (14, 41),
        (14, 44),
        (10, 44),
    }
    assert set(map(tuple, hole)) == set(rectangle(11, 41, 13, 43))
    assert column(
        advisories.hazard_outline_dissolve(spark, data, at_time=T0), "hazard", "hazard"
    ) == ["TURB"]


def test_thin_hazard_dissolves_to_single_covering_polygon(spark, tables):
    horizontal = rectangle(-100, 40.03, -90, 40.07)
    diagonal = [(0, -9), (20, 11), (20, 11.01), (0, -8.99)]
    data = tables(
        advisories=[
            advisory(1, horizontal, hazard="ICE"),
            advisory(2, diagonal, hazard="TS"),
        ]
    )

    ice, storm = (
        advisories.hazard_outline_dissolve(spark, data).orderBy("hazard").collect()
    )

    assert json.loads(ice.geometry)["coordinates"] == [
        [[-100, 40], [-90, 40], [-90, 40.1], [-100, 40.1], [-100, 40]]
    ]
    assert (storm.west, storm.south, storm.east, storm.north) == (0, -9, 20, 11.05)
    (ring,) = json.loads(storm.geometry)["coordinates"]
    assert shoelace(ring) == pytest.approx(800 / 20**2)


def json_values(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(text):
        return float(text) + 0.0

    try:
        items = json.loads(
            body,
            parse_constant=reject_constant,
            parse_int=parse_number,
            parse_float=parse_number,
        )
    except (TypeError, ValueError):
        return None
    if not isinstance(items, list):
        return None
    return {
        json.dumps(item, sort_keys=True) for item in items if isinstance(item, dict)
    }


def test_feed_changes_match_brute_force(spark, data_dir, output_dir):
    expected, latest_by_poller = [], {}
    for row in fetch_sql_rows(
        data_dir,
        "FROM isigmet_polls WHERE http_status < 400 ORDER BY fetched_at, poll_id",
    ):
        if (current := json_values(row["body"])) is not None:
            previous_id, previous = latest_by_poller.get(
                row["poller_id"], (None, set())
            )
            expected.append(
                (
                    row["poll_id"],
                    row["poller_id"],
                    previous_id,
                    len(current),
                    len(current - previous),
                    len(previous - current),
                )
            )
            latest_by_poller[row["poller_id"]] = (row["poll_id"], current)

    assert sorted(
        quality.advisory_feed_changes(spark, data_dir, output_dir).collect()
    ) == sorted(expected)
    change_counts = dict(
        spark.read.parquet(f"{output_dir}/advisory_changes")
        .groupBy("change")
        .count()
        .collect()
    )
    assert change_counts == {
        "issued": sum(row[4] for row in expected),
        "withdrawn": sum(row[5] for row in expected),
    }


def test_feed_changes_compare_parsed_values_not_raw_json(spark, tables):
    bodies = [
        '[{"a": 100, "b": [17000000, 0.0001, 0], "c": "é 1.0,"}]',
        '[{"c": "\\u00e9 1.0,", "b": [1.7e7, 1E-4, -0.0], "a": 1e2}, '
        '{"a": 100.0, "b": [17000000, 0.00010, 0], "c": "é 1.0,"}]',
        '[{"a": 100, "b": [17000000, 0.0001, 0], "c": "é 1,"}]',
    ]
    changes_df = quality.advisory_feed_changes(
        spark,
        tables(isigmet_polls=[make_poll(n, body) for n, body in enumerate(bodies)]),
    )
    assert changes_df.orderBy("poll_id").select(
        "listed", "issued", "withdrawn"
    ).collect() == [(1, 1, 0), (1, 0, 0), (1, 1, 1)]


def assert_sketches_within_bounds(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""SELECT {INGEST_DAY} AS day, {floor_to("latitude", 5)} AS y, {floor_to("longitude", 5)} AS x,
                   count(*) AS positions, count(DISTINCT icao24) AS aircraft
            FROM flights WHERE icao24 IS NOT NULL AND {HAS_VALID_POSITION}
            GROUP BY GROUPING SETS ((day, y, x), (day), (y, x), ())""",
    )
    estimates = {
        row[1:4]: row
        for row in traffic.estimate_distinct_aircraft(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for group in exact_counts:
        actual = estimates[group["day"], group["y"], group["x"]]
        assert actual.positions == group["positions"]
        assert actual.aircraft == pytest.approx(group["aircraft"], rel=0.05, abs=2)

    hour_expr = floor_to("ingestion_timestamp", 3600)
    counts_sql = f"SELECT {hour_expr} AS hour, icao24, count(*) AS n FROM flights WHERE icao24 IS NOT NULL GROUP BY ALL"
    heavy_hitters = {
        row[:2]: row for row in quality.frequent_addresses(spark, data_dir).collect()
    }
    for group in fetch_sql_rows(
        data_dir,
        f"SELECT *, sum(n) OVER (PARTITION BY hour)::BIGINT AS total FROM ({counts_sql})",
    ):
        actual, fraction = (
            heavy_hitters.pop((group["hour"], group["icao24"]), None),
            group["n"] / group["total"],
        )
        assert fraction >= 0.015 if actual else fraction < 0.02
        if actual:
            assert actual.hour_rows == group["total"]
            assert actual.estimated_rows == pytest.approx(
                group["n"], abs=0.005 * group["total"]
            )
    assert not heavy_hitters

    latencies = fetch_sql_rows(
        data_dir,
        f"""WITH {REPORTS_CTE}
            SELECT feed, {hour_expr} AS hour, list_sort(list(ingestion_timestamp - happened)) AS latencies FROM (
                SELECT 'flights' AS feed, ingestion_timestamp, time_position AS happened FROM flights
                UNION ALL SELECT 'turbulence', ingestion_timestamp, {OBSERVED_AT} FROM reports
            ) WHERE happened IS NOT NULL GROUP BY ALL""",
    )
    quantiles = {
        row[:2]: row
        for row in quality.ingest_latency_quantiles(spark, data_dir).collect()
    }
    assert len(quantiles) == len(latencies)
    for group in latencies:
        actual, values = quantiles[group["feed"], group["hour"]], group["latencies"]
        assert (actual.latencies, actual.max_s) == (len(values), values[-1])
        for fraction, value in [
            (0.5, actual.p50_s),
            (0.9, actual.p90_s),
            (0.99, actual.p99_s),
        ]:
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - fraction * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_sketches_are_within_error_bounds(spark, data_dir):
    assert_sketches_within_bounds(spark, data_dir)


def test_sketches_over_capacity_stay_within_error_bounds(spark, tables):
    rng = random.Random(2)
    addresses = (
        [f"{number:06x}" for number in range(60_000)]
        + ["flood"] * 1300
        + ["border"] * 1100
        + ["busy"] * 900
    )
    rng.shuffle(addresses)
    flights = [
        flight(seq, icao24=address, ingestion_timestamp=T0 + rng.expovariate(0.1))
        for seq, address in enumerate(addresses)
    ]
    original_data = tables(flights=flights)
    duplicated_data = tables(
        flights=flights + [{**row, "seq": -1 - row["seq"]} for row in flights[::3]]
    )

    assert_sketches_within_bounds(spark, original_data)
    estimates = [
        column(traffic.estimate_distinct_aircraft(spark, data), "aircraft", "level")
        for data in (original_data, duplicated_data)
    ]
    assert estimates[0] == estimates[1]
