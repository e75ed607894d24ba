"""Tests for the aircraft warning and warning coverage jobs, with hand-computed expected results."""

import pytest

from skyhazard.functions.geo import METRES_PER_FOOT
from skyhazard.plans import advisories, traffic, turbulence
from tests.records import advisory, flight, rectangle, report


def test_only_aircraft_about_to_enter_an_advisory_are_warned(spark, tables):
    area = rectangle(-99, 39, -96, 41)
    data_dir = tables(
        advisories=[
            advisory(seq, area, at, base_ft="SFC", top_ft=35000)
            for seq, at in ((1, 0), (2, 100))
        ],
        flights=[
            flight(1),
            flight(2, baro_altitude=12000.0),
            flight(3, baro_altitude=None),
            flight(4, longitude=-98.5),
            flight(5, true_track=270.0),
            flight(6, at=101),
            flight(7, on_ground=True),
        ],
    )

    warning_rows = (
        advisories.advisory_lookahead(spark, data_dir).orderBy("seq").collect()
    )

    assert [(row.seq, row.in_layer) for row in warning_rows] == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert (warning_rows[0].ahead_lat, warning_rows[0].ahead_lon) == pytest.approx(
        (40.0, -98.591), abs=1e-3
    )


def test_finds_nearest_flight_levels_clear_of_significant_turbulence(spark, tables):
    def make_flight_at(seq, altitude_ft):
        return flight(seq, baro_altitude=altitude_ft * METRES_PER_FOOT)

    altitudes_by_seq = {1: 33000.0, 2: 37500.0, 3: 44000.0, 4: 6000.0, 99: 30000.0}
    reports = [
        report(seq, altitude_ft_msl=altitude_ft)
        for seq, altitude_ft in altitudes_by_seq.items()
    ]
    reports += [
        report(5, intensity="LGT", altitude_ft_msl=30000.0),
        report(6, at=-3601, altitude_ft_msl=30000.0),
    ]
    flights = [
        make_flight_at(10, 32600),
        make_flight_at(11, 30000),
        make_flight_at(12, 43000),
        make_flight_at(13, 7000),
    ]

    levels_df = turbulence.find_smoother_flight_levels(
        spark, tables(flights=flights, turbulence_reports=reports)
    )

    assert levels_df.drop("icao24").orderBy("seq").collect() == [
        (10, 33000, 1, 40000, 30000),
        (12, 43000, 1, None, 41000),
        (13, 7000, 1, 9000, None),
    ]


def test_resent_report_renews_zone_lifetime(spark, tables):
    resent_report = {
        **report(1),
        "seq": 3,
        "ingestion_timestamp": report(1)["ingestion_timestamp"] + 2700,
    }
    data_dir = tables(
        turbulence_reports=[report(1), report(2), resent_report],
        flights=[flight(4, at=3600), flight(5, at=5400)],
    )

    tradeoff_rows = (
        turbulence.zone_expiry_tradeoff(spark, data_dir)
        .drop("ingest_day")
        .orderBy("lifetime_s")
        .collect()
    )

    assert tradeoff_rows[:4] == [
        (900, 1, 0.25, 1, 0.5),
        (1800, 1, 0.25, 1, 0.5),
        (3600, 3, 0.75, 2, 1),
        (7200, 4, 1, 2, 1),
    ]


def test_reception_gaps_exclude_jumps_and_ground_stops_and_count_long_gaps_separately(
    spark, tables
):
    track = [
        flight(1, 40.1),
        flight(2, 40.2, at=300),
        flight(3, 41.5, at=1200),
        flight(4, 60.5, at=2100),
        flight(5, 60.6, at=3000, on_ground=True),
        flight(6, 60.7, at=3900),
        flight(7, 60.8, at=7501),
    ]
    assert traffic.find_reception_gaps(spark, tables(flights=track)).collect() == [
        (40, -100, 2, 1, 0, 0, 1, 900, 0.75),
        (60, -100, 0, 0, 1, 0, 1, 0, None),
    ]
