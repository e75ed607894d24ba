"""Tests for point-in-time enrichment of positions with turbulence zones and advisory polygons."""

import json
import random

import pytest

from skyhazard.plans import advisories, enrichment, ingest, streams, turbulence
from tests.hostile import make_adversarial_tables
from tests.records import T0, advisory, flight, message, make_poll, report, vector
from tests.support import assert_same_rows, column


def zone(seq, turbulence_type, latitude, longitude, intensity):
    return report(seq, latitude, longitude, intensity, turbulence_type=turbulence_type)


REPORTS = [
    zone(2, "CAT", 40.0, -100.0, "MOD"),
    zone(5, "CHOP", 40.0, -100.0, "MOD"),
    zone(7, "CAT", 40.0, -100.0, "SEV"),
    zone(9, "CAT", 0.25, 10.0, None),
    zone(10, "CHOP", None, 10.0, "LGT"),
]
POSITIONS = [
    (flight(1), []),
    (flight(2), []),
    (flight(3, 40.25, -100.25), ["MOD"]),
    (flight(4, 40.5), []),
    (flight(6), ["MOD", "MOD"]),
    (flight(7), ["MOD", "MOD"]),
    (flight(8), ["SEV", "MOD"]),
    (flight(11), ["MOD"]),
    (flight(12, 0.125, 10.0), [None]),
    (flight(13, 0.0, 10.0), []),
    (flight(14, None, 10.0), []),
]


def brute_force_labels(flights, reports, half_width):
    """Compute the hazard labels for each position by processing records one at a time in arrival order."""
    zones_by_type, labels = {}, []
    for record in sorted(
        flights + reports, key=lambda record: (record["seq"], "raw_text" in record)
    ):
        lat, lon = record["latitude"], record["longitude"]
        if "raw_text" in record:
            zones_by_type[record["turbulence_type"]] = (
                lat,
                lon,
                record["turbulence_intensity"],
            )
        else:
            matched_labels = [
                label
                for y, x, label in zones_by_type.values()
                if max(abs(y - lat), abs(x - lon)) < half_width
            ]
            labels.append(matched_labels if lat and lon else [])
    return labels


def test_backfill_is_point_in_time_correct(spark, tables, output_dir, either_way):
    data = tables(
        flights=[record for record, _ in POSITIONS], turbulence_reports=REPORTS
    )

    flattened_df = enrichment.hazard_enrichment_backfill(spark, data, output_dir)

    enriched_df = spark.read.parquet(f"{output_dir}/enriched_positions")
    assert column(enriched_df, "active_hazards") == [labels for _, labels in POSITIONS]
    assert column(flattened_df, "active_hazards")[5:10] == [
        "MOD,MOD",
        "SEV,MOD",
        "MOD",
        "null",
        "",
    ]
    assert column(
        spark.read.parquet(f"{output_dir}/quarantine/turbulence_reports"), "seq"
    ) == [10]


@pytest.mark.parametrize("instalments", [1, 4])
def test_stream_is_point_in_time_correct(spark, tables, output_dir, instalments):
    data = tables(
        telemetry_messages=[message(record) for record, _ in POSITIONS],
        turbulence_messages=list(map(message, REPORTS)),
    )
    streams.hazard_enrichment_stream(spark, data, output_dir, instalments)

    enriched_df = spark.read.parquet(f"{output_dir}/enriched_positions")
    assert column(enriched_df, "active_hazards") == [labels for _, labels in POSITIONS]
    assert set(column(enriched_df, "processed_by")) == {"skyhazard"}
    assert column(spark.read.parquet(f"{output_dir}/dead_letters"), "reason") == [
        "no_position"
    ]


@pytest.mark.parametrize("half_width", [0.125, 2.0])
def test_backfill_matches_sequential_processing(spark, tables, output_dir, half_width):
    rng = random.Random(1)

    def sample_position():
        return rng.randint(-12, 12) / 8, 179 + rng.randint(0, 16) / 8

    flights = [
        flight(seq, *sample_position()) for seq in sorted(rng.sample(range(2000), 1200))
    ]
    turbulence_types = ["busy"] * 40 + [f"quiet{number}" for number in range(60)]
    reports = [
        zone(
            seq,
            rng.choice(turbulence_types),
            *sample_position(),
            rng.choice(["LGT", "SEV", None]),
        )
        for seq in rng.sample(range(2000), 900)
    ]

    enrichment.hazard_enrichment_backfill(
        spark,
        tables(flights=flights, turbulence_reports=reports),
        output_dir,
        half_width,
    )

    labels = column(
        spark.read.parquet(f"{output_dir}/enriched_positions"), "active_hazards"
    )
    assert labels == brute_force_labels(flights, reports, half_width)


def test_polls_are_ordered_by_fetch_time_with_positions_first_on_ties(spark, tables):
    def make_pilot_report(turbulence_type, intensity):
        return {
            "turb": 1,
            "turb_type": turbulence_type,
            "turb_int": intensity,
            "geometry": {"coordinates": [-100, 40]},
        }

    states = {"states": [vector(flight(0))]}
    data = tables(
        state_polls=[make_poll(1, states, at=60.5), make_poll(2, states, at=60)],
        pirep_polls=[
            make_poll(
                8,
                [make_pilot_report("CAT", "SEV"), make_pilot_report("CHOP", "NEG")],
                at=60,
            ),
            make_poll(7, [make_pilot_report("CHOP", "LGT")], at=60),
        ],
    )
    assert column(
        enrichment.polls_to_hazards(spark, data), "active_hazards", "poll_id"
    ) == ["NEG,SEV", ""]


def test_backfill_from_poll_history_matches_direct_enrichment(
    spark, tables, output_dir
):
    data = tables(**make_adversarial_tables(seed=3))

    lineage_df = ingest.polls_to_history(spark, data, output_dir, first_seq=1000)
    backfilled_df = enrichment.hazard_enrichment_backfill(
        spark, f"{output_dir}/history"
    )

    direct_df = enrichment.polls_to_hazards(spark, data)
    assert_same_rows(
        backfilled_df.join(lineage_df, "seq").select(*direct_df.columns).toArrow(),
        direct_df.toArrow(),
    )
    assert not direct_df.filter("hazard_count > 1").isEmpty()
    assert lineage_df.filter("seq < 1000").isEmpty()
    assert (
        not advisories.advisory_geometry_audit(spark, f"{output_dir}/history")
        .filter("verdict = 'ok'")
        .isEmpty()
    )


L_SHAPE = [(10, 40), (14, 40), (14, 42), (12, 42), (12, 44), (10, 44)]


def test_containment_is_independent_of_ring_representation(spark, tables):
    rings = [L_SHAPE, L_SHAPE[::-1], L_SHAPE[2:] + L_SHAPE[:3]]
    advisory_rows = [advisory(seq, ring) for seq, ring in enumerate(rings)]
    advisory_rows += [
        advisory(3, [vertex[::-1] for vertex in L_SHAPE], points=""),
        advisory(4, L_SHAPE[:2]),
        advisory(5, L_SHAPE),
    ]
    inside = [(11, 41), (11, 42), (13.999, 41)]
    outside = [(13, 43), (12, 42), (13, 42), (10, 41), (9, 42), (13, 42 - 1e-10)]
    flights = [
        flight(seq, float(lat), float(lon))
        for seq, (lon, lat) in enumerate(inside + outside)
    ]

    matches_df = advisories.positions_in_advisories(
        spark,
        tables(
            flights=[*flights, flight(99, 41.0, 11.0, at=1)], advisories=advisory_rows
        ),
    )

    assert sorted(matches_df.select("seq", "advisory_id").collect()) == [
        (seq, advisory_id) for seq in range(3) for advisory_id in range(4)
    ]


def test_export_writes_standard_geojson(spark, tables, output_dir):
    clockwise_ring = [(40, 10), (44, 10), (44, 10), (40, 14)]
    data = tables(
        advisories=[
            advisory(1, clockwise_ring, points="", top_ft=9),
            advisory(2, [(0, 0), (1, 1), (2, 2)]),
            advisory(3, []),
        ]
    )

    advisories.advisory_geojson_export(spark, data, output_dir)

    (line,) = spark.read.text(f"{output_dir}/advisory_features").collect()
    assert json.loads(line.value) == {
        "type": "Feature",
        "id": 1,
        "geometry": {
            "type": "Polygon",
            "coordinates": [[[10, 40], [14, 40], [10, 44], [10, 40]]],
        },
        "properties": {
            "type": "TURB",
            "source": "GAIRMET",
            "properties": {"points": "", "top_ft": 9},
        },
    }
    excluded_df = spark.read.parquet(f"{output_dir}/advisories_left_out")
    assert column(excluded_df, "reason", "advisory_id") == ["flat", "no_ring"]


def test_debrief_reports_hazard_durations_and_most_severe_label(spark, tables):
    eastbound_track = [
        flight(10 + step, 41.0, 9.1 + step / 4, at=60 * step) for step in range(12)
    ]
    data = tables(
        flights=[*eastbound_track, flight(50, icao24="calm")],
        turbulence_reports=[report(1, 41.0, 9.75, "SEV")],
        advisories=[
            advisory(2, L_SHAPE, hazard="ICE"),
            advisory(3, L_SHAPE, at=3600, hazard="ICE"),
        ],
    )
    columns = [
        "icao24",
        "label",
        "entered_at",
        "seconds_inside",
        "leg_hazards",
        "worst_label",
    ]
    assert sorted(
        enrichment.flight_hazard_debrief(spark, data).select(*columns).collect()
    ) == [
        ("a1b2c3", "ICE", T0 + 240, 480, 2, "SEV"),
        ("a1b2c3", "SEV", T0 + 60, 240, 2, "SEV"),
        ("calm", None, None, None, 0, None),
    ]


def test_detects_unreported_turbulence_from_vertical_rates(spark, tables):
    def make_track(aircraft_id, latitude, vertical_rates):
        return [
            flight(
                10 * aircraft_id + step,
                latitude,
                at=60 * step,
                icao24=str(aircraft_id),
                vertical_rate=rate,
            )
            for step, rate in enumerate(vertical_rates)
        ]

    oscillating = [2.0, -2.0] * 2
    steady_climb = [4.0] * 4
    dive = [0.0, -20.0] * 4
    flights = [
        *make_track(1, 40.5, oscillating),
        *make_track(2, 40.5, steady_climb),
        *make_track(3, 50.5, oscillating),
    ]
    flights += [
        *make_track(4, 60.5, dive),
        *make_track(5, 70.5, [*oscillating[:3], None]),
        *make_track(6, 40.5, [1.0]),
    ]
    data = tables(
        flights=flights,
        turbulence_reports=[report(1, 50.2, at=3599), report(2, 40.2, intensity="LGT")],
    )

    result_df = turbulence.detect_unreported_turbulence(spark, data)

    assert sorted(result_df.collect()) == [
        (T0, 40, -100, 3, 1, 1, 0, 2.0, 0, True),
        (T0, 50, -100, 1, 1, 0, 0, 2.0, 1, False),
        (T0, 70, -100, 1, 0, 1, 1, 1.885618083, 0, True),
    ]
