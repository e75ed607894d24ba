"""Tests for the feed and topic decoding rules. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from skyhazard.functions.times import observed_at
from skyhazard.operators.messages import decode_flights, decode_turbulence
from skyhazard.plans import ingest, quality, stages
from skyhazard.schemas import MESSAGE
from tests.records import T0, flight, make_poll, report, vector
from tests.support import assert_same_rows, column


def replace_at(values: list, index: int, value: object) -> list:
    return [*values[:index], value, *values[index + 1 :]]


def test_invalid_vectors_are_quarantined_and_valid_vectors_load(
    spark, tables, output_dir
):
    valid = vector(flight(1))
    states = [
        valid,
        valid[:13],
        replace_at(valid, 5, "abc"),
        None,
        replace_at(valid, 9, "12.5"),
        replace_at(valid, 12, {}),
        valid,
    ]
    data = tables(
        state_polls=[
            make_poll(1, {"states": states}),
            make_poll(2, '{"states": ['),
            make_poll(3, {}),
            make_poll(4, "busy", 503),
        ]
    )

    ingested_df = ingest.flight_ingest(spark, data, output_dir)

    assert sorted(ingested_df.select("item_index", "velocity").collect()) == [
        (0, 200),
        (4, 12.5),
        (5, 200),
        (6, 200),
    ]
    quarantined_rows = (
        spark.read.parquet(f"{output_dir}/quarantine/state")
        .orderBy("poll_id", "item_index")
        .collect()
    )
    assert [row.reason for row in quarantined_rows] == [
        "too_short",
        "bad_slot",
        "not_array",
        "unreadable_response",
    ]
    assert [json.loads(row.payload) for row in quarantined_rows[:3]] == states[1:4]
    counts_df = spark.read.parquet(f"{output_dir}/poll_counts/state").select(
        "poll_id", "outcome", "items", "accepted"
    )
    assert sorted(counts_df.collect()) == [
        (1, "ok", 7, 4),
        (2, "unreadable", 0, 0),
        (3, "ok", 0, 0),
        (4, "failed", 0, 0),
    ]


def test_ingest_appends_without_deduplicating(spark, tables, output_dir):
    data = tables(
        state_polls=[make_poll(1, {"states": [vector(flight(1))]})],
        isigmet_polls=[make_poll(1, [{}])],
    )
    for job in (ingest.flight_ingest, ingest.advisory_ingest):
        assert [job(spark, data, output_dir).count() for _ in range(2)] == [1, 2]


def test_callsigns_are_trimmed(spark, tables):
    cases = {
        "TST1  ": "TST1",
        "": None,
        "   ": "",
        None: None,
        "\u00a0A B\u2003\n": "A B",
    }
    data = tables(
        state_polls=[
            make_poll(1, {"states": [vector(flight(1, callsign=raw)) for raw in cases]})
        ]
    )
    assert column(
        stages.cleaned_callsigns(spark, data), "callsign", "item_index"
    ) == list(cases.values())


def test_pilot_report_defaults_apply_only_to_missing_keys(spark, tables, output_dir):
    items = [
        {"turb": None},
        {"turb-int": "SEV", "obs_time": T0},
        {"turb_int": "SEV"},
        {"turb": 1, "turb_int": None, "lat": 40, "lon": -100},
        {
            "geometry": {"coordinates": [-100, 40.5, 9]},
            "properties": {"turb": 1, "turb_int": "MOD", "turb_type": 5},
        },
        {"turb": 1, "geometry": None},
        {"turb": 1, "properties": None},
        {"turb": 1, "geometry": {"coordinates": [1]}},
    ]
    published_df = ingest.turbulence_ingest(
        spark,
        tables(pirep_polls=[make_poll(1, items), make_poll(2, items, 203)]),
        output_dir,
    )

    columns = [
        "item_index",
        "turbulence_intensity",
        "turbulence_type",
        "time_observed",
        "latitude",
        "longitude",
    ]
    assert sorted(published_df.select(*columns).collect()) == [
        (0, "Unknown", "Unknown", None, 0, 0),
        (1, "Unknown", "Unknown", str(T0), 0, 0),
        (3, None, "Unknown", None, 0, 0),
        (4, "MOD", None, None, 40.5, -100),
    ]
    payloads = column(spark.read.parquet(f"{output_dir}/turbulence_messages"), "value")
    assert [len(json.loads(payload)) for payload in payloads] == [9] * 4
    reasons = column(
        spark.read.parquet(f"{output_dir}/quarantine/pirep"), "reason", "item_index"
    )
    assert reasons == ["bad_geometry", "bad_properties", "bad_coordinates"]


def test_parses_advisory_rings_from_text(spark, tables):
    pairs = "40 -100 41 -100 41 -99"
    ring = [[40, -100], [41, -100], [41, -99]]
    cases = [
        ({"points": "40,-100\t41,-1e2\n+41.,-99"}, ring),
        ({"points": "40,-100 41,-100"}, None),
        ({"points": "40,-100 41,-100 1,2,3"}, None),
        ({"points": "40,-100 41,-100 nan,1"}, None),
        ({"latlonpairs": pairs + " junk"}, ring),
        ({"latlonpairs": pairs + " junk 1"}, None),
        ({"points": "", "latlonpairs": pairs}, None),
        ({"points": [], "latlonpairs": pairs}, ring),
    ]
    advisories_df = stages.isigmet_advisories(
        spark, tables(isigmet_polls=[make_poll(1, [item for item, _ in cases])])
    )
    geometries = [
        json.loads(text) for text in column(advisories_df, "geometry", "item_index")
    ]
    assert geometries == [
        ring and {"type": "Polygon", "coordinates": [ring]} for _, ring in cases
    ]


def test_long_ring_is_not_truncated(spark, tables):
    points = " ".join(f"{step},{step % 7}" for step in range(50_000))
    vertices_df = ingest.advisory_ring_vertices(
        spark, tables(isigmet_polls=[make_poll(1, [{"points": points}])])
    )
    assert vertices_df.agg(F.count("*"), F.max("lat")).first() == (50_000, 49_999)


def test_advisory_payload_shapes(spark, tables):
    features = {
        "features": [{}, {"properties": None}, {"properties": {"hazard": None}}, 3]
    }
    data = tables(
        isigmet_polls=[make_poll(1, [3, None, {}]), make_poll(2, features)],
        gairmet_polls=[make_poll(1, features)],
    )
    ingested_df = ingest.advisory_ingest(spark, data).select(
        "source", "item_index", "type", "geometry", "properties"
    )
    assert sorted(ingested_df.collect()) == [
        ("GAIRMET", 0, "UNKNOWN", "null", "null"),
        ("GAIRMET", 2, None, "null", '{"hazard":null}'),
        ("ISIGMET", 2, "UNKNOWN", "null", "{}"),
    ]


def test_message_must_be_exactly_one_json_object(spark, tables):
    cases = {
        None: "invalid_json",
        "": "invalid_json",
        "{bad": "invalid_json",
        '{"icao24": "a"} x': "invalid_json",
        '{"icao24": "a"},0]': "invalid_json",
        '{"icao24": NaN}': "invalid_json",
        "null": "empty",
        " { } ": "empty",
        "[1]": "not_object",
        '{"ICAO24": "a"}': "no_icao24",
        '\n{"icao24": null}\n': None,
    }
    data = tables(
        telemetry_messages=[
            {"seq": seq, "value": payload} for seq, payload in enumerate(cases)
        ]
    )
    actual = dict(
        quality.message_dead_letters(spark, data).select("value", "reason").collect()
    )
    assert actual == {payload: reason for payload, reason in cases.items() if reason}


def test_decodes_duplicate_mistyped_and_missing_fields(spark, tables):
    payloads = [
        '{"icao24": "a", "icao24": "b", "latitude": "40", "ingestion_timestamp": 9.5}',
        '{"icao24": 7, "latitude": 40}',
        '{"icao24": "c", "latitude": true, "ingestion_timestamp": null}',
    ]
    data = tables(
        telemetry_messages=[
            {"seq": seq, "value": payload} for seq, payload in enumerate(payloads)
        ]
    )
    decoded_df = (
        stages.decoded_telemetry(spark, data)
        .orderBy("seq")
        .select("icao24", "latitude", "ingestion_timestamp")
    )
    assert decoded_df.collect() == [("b", None, 9.5), (None, 40, 0), ("c", None, None)]


@pytest.mark.parametrize(
    "decode, record", [(decode_flights, flight(1)), (decode_turbulence, report(1))]
)
def test_fast_path_decoding_matches_slow_path(spark, decode, record):
    fields = {key: json.dumps(value) for key, value in record.items() if key != "seq"}
    values = [
        *(
            "null",
            "true",
            "0",
            "-7",
            "01",
            "1.",
            "1.0",
            "2.5e-3",
            "1E999",
            "NaN",
            "9" * 18,
            "9" * 19,
            "9" * 400,
        ),
        *(
            '""',
            '"12"',
            '"NaN"',
            '"\\u00e9\\n\\""',
            '"\\x"',
            '"\t"',
            "'a'",
            "[]",
            '{"a": 1}',
            '1, "latitude": "x"',
        ),
    ]
    payloads = [
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in {**fields, key: value}.items()
        )
        + "}"
        for key in fields
        for value in values
    ]
    unpadded_df = spark.createDataFrame(list(enumerate(payloads)), MESSAGE)
    # Leading whitespace forces every message onto the slow path without changing any values.
    padded_df = unpadded_df.withColumn("value", F.concat(F.lit(" "), "value"))

    assert_same_rows(
        decode(unpadded_df).drop("value").toArrow(),
        decode(padded_df).drop("value").toArrow(),
    )


def test_published_telemetry_round_trips(spark, tables):
    flights = [
        flight(
            1,
            0.1 + 0.2,
            -1e-300,
            origin_country='Zürn "land"\n\U0001f6eb',
            time_position=2**63 - 1,
        ),
        flight(2, None, None, icao24=None, callsign="", on_ground=None),
    ]
    messages = (
        ingest.telemetry_publish(spark, tables(flights=flights))
        .select("seq", "value")
        .toArrow()
        .to_pylist()
    )
    parsed_rows = [{"seq": row["seq"], **json.loads(row["value"])} for row in messages]
    assert sorted(parsed_rows, key=lambda row: row["seq"]) == flights
    decoded_df = stages.decoded_telemetry(spark, tables(telemetry_messages=messages))
    assert decoded_df.orderBy("seq").toArrow().to_pylist() == flights


def test_parses_observation_times(spark):
    cases = {
        "2024-01-01T00:00:00Z": T0,
        "2024-01-01T01:30:00+01:30": T0,
        "2023-12-31T19:00:07-05:00": T0 + 7,
        f"00{T0}": T0,
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01T00:00:00",
                f"{T0}\n",
                "",
                "9" * 20,
            ]
        ),
    }
    input_df = spark.createDataFrame(
        [(text,) for text in cases], "time_observed string"
    )
    assert dict(input_df.select("time_observed", observed_at()).collect()) == cases


def test_bounding_box_and_age_limits_are_inclusive(spark, tables):
    def make_report_with_age(seq, latitude, age_s):
        return report(seq, latitude, 5.99, ingestion_timestamp=T0 + age_s)

    reports = [
        make_report_with_age(1, 45.83, 0.0),
        make_report_with_age(2, 47.8, 3600.0),
        make_report_with_age(3, 46.0, 3600.5),
        make_report_with_age(4, 46.0, -1.0),
        make_report_with_age(5, 47.81, 9.0),
    ]
    data = tables(turbulence_reports=reports)
    assert column(ingest.recent_reports_in_box(spark, data), "seq") == [1, 2]
    assert column(
        ingest.recent_reports_in_box(spark, data, north=48, max_age_s=10), "seq"
    ) == [1, 5]
    with pytest.raises(ValueError, match="south <= north"):
        ingest.flights_in_box(spark, data, south=60)
