"""Boundary tests on both sides of each job's thresholds, with hand-calculated expected results."""

import math

from skyhazard.plans import (
    advisories,
    enrichment,
    ingest,
    quality,
    streams,
    traffic,
    turbulence,
)
from tests.records import T0, advisory, flight, make_poll, rectangle, report
from tests.support import assert_same_tuples, column

KM_PER_DEGREE = math.radians(6371)
SQUARE = rectangle(10, 40, 12, 42)


def assert_rows(result_df, *expected):
    assert_same_tuples(result_df.collect(), expected)


def make_advisory_listings(seq, ring, start, end, **kwargs):
    """Build the first-seen and last-seen records of an advisory."""
    return [
        advisory(seq, ring, start, **kwargs),
        advisory(seq + 1000, ring, end, **kwargs),
    ]


def test_legs_split_on_gap_over_900_seconds_or_callsign_change(spark, tables):
    callsigns = {0: "A", 900: "", 1801: None, 1802: "B", 1803: None, 1804: "C"}
    flights = [
        flight(seq, 40.0 + seq, at=offset_s, callsign=callsign)
        for seq, (offset_s, callsign) in enumerate(callsigns.items())
    ]
    flights[-1]["baro_altitude"] = math.inf
    assert_rows(
        traffic.flight_legs(
            spark, tables(flights=[*flights, flight(9, at=900, callsign="REPEAT")])
        ),
        ("a1b2c3", T0, T0 + 900, "A", 2, 10000.0, KM_PER_DEGREE),
        ("a1b2c3", T0 + 1801, T0 + 1803, "B", 3, 10000.0, 2 * KM_PER_DEGREE),
        ("a1b2c3", T0 + 1804, T0 + 1804, "C", 1, None, 0.0),
    )


def test_trips_allow_1800_second_gaps_and_are_directional(spark, tables):
    def make_trip(aircraft_id, duration_s, origin=40.2, destination=41.7):
        fixes = [
            (0, origin, True),
            (5, origin, None),
            (10, 41.0, False),
            (duration_s, destination, True),
        ]
        return [
            flight(
                10 * aircraft_id + i,
                latitude,
                at=offset_s,
                on_ground=on_ground,
                icao24=str(aircraft_id),
            )
            for i, (offset_s, latitude, on_ground) in enumerate(fixes)
        ]

    flights = [
        *make_trip(1, 1810),
        *make_trip(2, 1811),
        *make_trip(3, 501),
        *make_trip(4, 100, 41.7, 40.2),
    ]
    assert_rows(
        traffic.route_flows(spark, tables(flights=flights)),
        (80, -200, 83, -200, 2, 2, 1155.5),
        (83, -200, 80, -200, 1, 1, 100.0),
    )


def test_holding_pattern_requires_full_circle_within_600_seconds(spark, tables):
    def make_track(aircraft_id, headings, step_s):
        return [
            flight(
                10 * aircraft_id + i,
                at=step_s * i,
                true_track=float(heading),
                icao24=str(aircraft_id),
            )
            for i, heading in enumerate(headings)
        ]

    full_circle = [0, 72, 144, 216, 288, 0]
    flights = [
        *make_track(1, full_circle, 120),
        *make_track(2, full_circle, 121),
        *make_track(3, range(0, 361, 60), 120),
    ]
    flights += [
        *make_track(4, [0, 120, 240, 359.9], 10),
        *make_track(5, [0, 180, 0, 0], 10),
    ]
    assert_rows(
        traffic.detect_holding_patterns(spark, tables(flights=flights)),
        ("1", T0 + 600, T0 + 600, 1, 40.0, -100.0, "right"),
        ("5", T0 + 20, T0 + 30, 2, 40.0, -100.0, "left"),
    )


def test_movements_require_previous_fix_within_600_seconds(spark, tables):
    on_ground_by_offset = {
        0: True,
        300: None,
        600: False,
        700: True,
        1301: False,
        1400: True,
    }
    flights = [
        flight(seq, at=offset_s, on_ground=on_ground)
        for seq, (offset_s, on_ground) in enumerate(on_ground_by_offset.items())
    ]
    assert_rows(
        traffic.takeoffs_landings(spark, tables(flights=flights)).select(
            "seq", "movement", "since_previous_s"
        ),
        (2, "takeoff", None),
        (3, "landing", 100),
        (5, "landing", None),
    )


def test_resampling_interpolates_across_300_second_gaps_and_antimeridian(spark, tables):
    flights = [
        flight(1, 40.0, 178.0),
        flight(2, 45.0, -177.0, at=300, baro_altitude=None),
        flight(3, at=601),
    ]
    assert_rows(
        traffic.track_resample(spark, tables(flights=flights)).drop("icao24"),
        (T0, 40.0, 178.0, 10000.0, False),
        (T0 + 60, 41.0, 179.0, None, True),
        (T0 + 120, 42.0, -180.0, None, True),
        (T0 + 180, 43.0, -179.0, None, True),
        (T0 + 240, 44.0, -178.0, None, True),
        (T0 + 300, 45.0, -177.0, None, False),
    )


def test_last_position_is_forward_filled_for_three_snapshots(spark, tables):
    flights = [
        flight(1),
        flight(2),
        flight(3, at=-1),
        flight(4, 0.0, at=10),
        flight(5, at=1, icao24="late"),
    ]
    assert_rows(
        traffic.airspace_snapshots(spark, tables(flights=flights)).select(
            "at_time", "seq"
        ),
        *[(T0 + offset_s, 2) for offset_s in (0, 300, 600)],
        *[(T0 + offset_s, 5) for offset_s in (300, 600, 900)],
    )


def test_counts_reception_gaps_of_any_length_and_lost_aircraft(spark, tables):
    flights = [
        flight(seq, at=offset_s)
        for seq, offset_s in enumerate([0, 300, 601, 4201, 7802])
    ]
    flights += [
        flight(7, 50.5, at=7501, icao24="lost"),
        flight(8, 60.5, at=7502, icao24="recent"),
    ]
    assert_rows(
        traffic.find_reception_gaps(
            spark,
            tables(
                flights=[*flights, flight(9, 70.5, icao24="parked", on_ground=True)]
            ),
        ),
        (40, -100, 3, 2, 1, 0, 1, 3901.0, 3901 / 4201),
        (50, -100, 0, 0, 0, 1, 1, 0.0, None),
    )


def test_encounters_end_on_zone_exit_or_absolute_gap_over_900_seconds(spark, tables):
    track = [(40.0, 0), (40.8, 900), (40.0, -1), (45.0, 0), (40.4, 5)]
    flights = [
        flight(10 + i, latitude, at=offset_s)
        for i, (latitude, offset_s) in enumerate(track)
    ]
    data_dir = tables(flights=flights, turbulence_reports=[report(1), report(2, 40.75)])
    assert_rows(
        turbulence.find_hazard_encounters(spark, data_dir).drop("icao24"),
        (10, 11, T0, T0 + 900, 2, 2),
        (12, 12, T0 - 1, T0 - 1, 1, 1),
        (14, 14, T0 + 5, T0 + 5, 1, 2),
    )


def test_tied_zones_share_rank_and_resent_report_refreshes_zone(spark, tables):
    reports = [report(seq, 10.0 * seq) for seq in (1, 2, 3)]
    reports.append({**reports[0], "seq": 20, "ingestion_timestamp": T0 + 5000.0})
    flights = [
        flight(10, 10.0, at=3600),
        flight(20, 10.0, at=3601),
        flight(21, 10.0, at=8600, icao24=None),
    ]
    assert_rows(
        turbulence.zone_traffic_impact(
            spark,
            tables(flights=[*flights, flight(22, 20.0)], turbulence_reports=reports),
        ),
        (f"KIND1_{T0}", 3, 1, 1, 1),
        (f"KIND2_{T0}", 1, 1, 0, 1),
        (f"KIND3_{T0}", 0, 0, 0, 3),
    )


def test_crossing_requires_endpoints_outside_zone_and_interior_intersection(
    spark, tables
):
    def make_segment(aircraft_id, latitude, end_longitude, duration_s):
        endpoints = [(-100.75, 0), (end_longitude, duration_s)]
        return [
            flight(10 * aircraft_id + i, latitude, *endpoint, icao24=str(aircraft_id))
            for i, endpoint in enumerate(endpoints)
        ]

    flights = [
        *make_segment(1, 40.0, -99.25, 900),
        *make_segment(2, 40.0, -99.25, 901),
        *make_segment(3, 40.5, -99.25, 60),
    ]
    flights += [
        *make_segment(4, 40.0, -100.0, 60),
        *make_segment(5, 40.0, -98.75, 60),
        *make_segment(0, 40.0, -99.25, 60),
    ]
    assert_rows(
        turbulence.track_zone_crossings(
            spark, tables(flights=flights, turbulence_reports=[report(1)])
        ),
        ("1", 10, 11, f"KIND1_{T0}", 600.0),
    )


def test_missed_hazard_window_ends_after_one_hour_or_on_report_arrival(spark, tables):
    flights = [
        flight(1, at=-1),
        flight(2),
        flight(3, at=3601),
        flight(4, 40.5),
        flight(9, at=3600),
        flight(10),
    ]
    data_dir = tables(
        flights=flights, turbulence_reports=[report(9, ingestion_timestamp=T0 + 90.9)]
    )
    assert_rows(turbulence.find_missed_hazards(spark, data_dir), (9, T0, 90, 2, 1))


def test_nearest_report_breaks_ties_by_latest_arrival(spark, tables):
    reports = [
        report(-5, 40.5, intensity="LGT"),
        report(-4, 40.5, intensity="SEV"),
        report(3, 40.6),
        report(9, 40.1),
    ]
    flights = [flight(-4), flight(9, at=3600), flight(10, at=3601), flight(11, 42.0)]
    assert_rows(
        turbulence.nearest_turbulence_report(
            spark, tables(flights=flights, turbulence_reports=reports)
        ).drop("icao24"),
        (-4, -5, KM_PER_DEGREE / 2, "LGT"),
        (9, -4, KM_PER_DEGREE / 2, "SEV"),
        (10, None, None, None),
        (11, None, None, None),
    )


def test_zone_history_adds_version_for_reverted_values_but_not_resends(spark, tables):
    updates = [
        (1, 0.0, None),
        (3, 0.0, None),
        (4, math.nan, "SEV"),
        (6, 0.0, "mod"),
        (8, 0.0, None),
    ]
    reports = [
        report(seq, latitude, 180.0, intensity, turbulence_type=None)
        for seq, latitude, intensity in updates
    ]
    bounds = 179.5, -0.5, 180.5, 0.5
    assert_rows(
        enrichment.hazard_zone_history(spark, tables(turbulence_reports=reports)),
        (f"None_{T0}", 1, 1, 6, None, *bounds, 2),
        (f"None_{T0}", 2, 6, 8, "mod", *bounds, 1),
        (f"None_{T0}", 3, 8, None, None, *bounds, 1),
    )


def test_advisory_overlap_includes_spatial_and_temporal_boundaries(spark, tables):
    advisory_rows = [
        *make_advisory_listings(1, SQUARE, 0, 60),
        *make_advisory_listings(2, rectangle(12, 42, 13, 43), 60, 90, hazard="ICE"),
        *make_advisory_listings(3, rectangle(10.5, 40.5, 11, 41), 10, 20, hazard=None),
        *make_advisory_listings(4, rectangle(8, 40, 10 - 1e-8, 42), 0, 60),
        *make_advisory_listings(5, rectangle(11, 39, 11.5, 41), 61, 90),
    ]
    assert_rows(
        advisories.advisory_overlaps(spark, tables(advisories=advisory_rows)),
        (1, 2, "TURB", "ICE", T0 + 60, T0 + 60),
        (1, 3, "TURB", None, T0 + 10, T0 + 20),
    )


def test_reports_verify_only_active_turbulence_advisories(spark, tables):
    advisory_rows = [
        *make_advisory_listings(1, SQUARE, 0, 60, hazard="turb-hi"),
        *make_advisory_listings(2, SQUARE, 30, 60),
    ]
    reports = [
        report(1, 41.0, 11.0, " mod ", at=60),
        report(2, 41.0, 11.0, "SEV", at=61),
    ]
    reports += [
        report(3, 41.0, 11.0, "LGT-MOD"),
        report(4, 40.0, 11.0, None),
        report(5, 0.0, 11.0),
    ]
    data_dir = tables(
        advisories=[
            *advisory_rows,
            *make_advisory_listings(3, SQUARE, 0, 99, hazard="ICE"),
        ],
        turbulence_reports=reports,
    )
    assert_rows(
        advisories.advisory_verification(spark, data_dir),
        (1, 2, 60, "hit"),
        (2, 0, None, "miss"),
        (3, 1, 0, "false_alarm"),
        (4, 0, None, "quiet"),
    )


def test_altitude_limits_apply_in_whole_feet_only_when_numeric(spark, tables):
    altitudes_ft = [999.4, 999.6, 2000.4, 2000.6, None]
    flights = [
        flight(seq, 41.0, 11.0, baro_altitude=feet and feet * 0.3048)
        for seq, feet in enumerate(altitudes_ft)
    ]
    advisory_rows = [
        advisory(1, SQUARE, base_ft=1000, top_ft=2000),
        advisory(2, SQUARE, base_ft="SFC", top_ft="5"),
    ]
    flights.append(flight(9, 41.0, 11.0, on_ground=True))
    data_dir = tables(
        flights=flights, advisories=[*advisory_rows, advisory(3, SQUARE, at=1)]
    )
    assert_rows(
        advisories.advisory_traffic_impact(spark, data_dir).drop("type"),
        (1, 5, 2, 1),
        (2, 5, 4, 1),
        (3, 0, 0, 0),
    )


def test_grid_coverage_uses_cell_centres_and_merges_overlapping_intervals(
    spark, tables
):
    ring = rectangle(-0.75, 40, 0.25, 40.5)
    advisory_rows = [
        *make_advisory_listings(1, ring, 0, 100),
        *make_advisory_listings(2, ring, 60, 130, top_ft=1),
        advisory(3, ring, 500, top_ft=2),
    ]
    assert_rows(
        advisories.advisory_grid_coverage(
            spark, tables(advisories=[*advisory_rows, advisory(4, ring, hazard=None)])
        ),
        ("TURB", 80, -1, 3, 130.0),
        (None, 80, -1, 1, 0.0),
    )


def test_outage_requires_gap_over_three_poll_intervals(spark, tables):
    state_polls = [
        make_poll(1, {}, at=0),
        make_poll(2, {}, 203, at=30),
        make_poll(3, "{", at=40),
        make_poll(5, [], at=60.5),
    ]
    state_polls += [
        make_poll(6, {}, 500, at=50),
        make_poll(7, None, None, at=999),
        make_poll(8, {}, at=45, poller_id=2),
    ]
    pirep_polls = [
        make_poll(1, [], at=0),
        make_poll(2, [], 203, at=200),
        make_poll(3, [], at=361),
    ]
    assert_rows(
        quality.feed_outages(
            spark, tables(state_polls=state_polls, pirep_polls=pirep_polls)
        ),
        ("state", 1, 2, 5, T0 + 30.0, T0 + 60.5, 2),
        ("pirep", 1, 1, 3, T0 + 0.0, T0 + 361.0, 1),
    )


def test_ingest_and_zone_stream_handle_numbers_exceeding_64_bits(spark, tables):
    messages = [
        {
            "seq": 1,
            "value": f'{{"time_observed": {10**25}, "latitude": 1e999, "longitude": 2}}',
        }
    ]
    data_dir = tables(
        pirep_polls=[make_poll(1, [{"turb": 1, "obs_time": -(2**64)}])],
        turbulence_messages=messages,
    )
    assert column(
        ingest.turbulence_ingest(spark, data_dir), "time_observed", "poll_id"
    ) == [str(-(2**64))]
    assert_rows(
        streams.hazard_zone_stream(spark, data_dir).select("zone_id", "south"),
        (f"None_{10**25}", math.inf),
    )
