"""Tests for the ML jobs: holdout accuracy, data leakage, and detection of synthetic patterns."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from skyhazard.models import altitude, forecast, phases
from skyhazard.models.training import in_top_fraction
from skyhazard.plans import learning, traffic
from skyhazard.plans.common_sql import (
    FIXES_CTE,
    HAS_VALID_POSITION,
    REPORTS_CTE,
    IS_MODERATE_OR_GREATER,
    INTENSITY_SCALE,
    floor_to,
)
from skyhazard.sources.tables import read_table
from tests.records import flight
from tests.support import (
    assert_same_tuples,
    column,
    sample_dir,
    run_sql,
    fetch_sql_rows,
)

KM_PER_DEGREE = math.radians(6371)


def read_sample_rows(table):
    return pq.read_table(f"{sample_dir('sf0.01')}/{table}.parquet").to_pylist()


def held_out(order_by, one_in=5):
    return (
        f"row_number() OVER (ORDER BY {order_by} DESC) <= count(*) OVER () // {one_in}"
    )


def area_under_roc(scored):
    positives, negatives = (
        np.array([score for label, score in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def distance_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize(
    "values",
    [
        [],
        [1, 2, 3, 4],
        list(range(103)),
        [-(2**63), *range(10**6, 10**6 + 500), 2**63 - 1],
    ],
)
def test_holdout_fraction_is_exact(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "seq bigint")
    assert (
        column(df.where(in_top_fraction(df, "seq", one_in=5)), "seq")
        == values[len(values) - len(values) // 5 :]
    )


def test_severity_model_meets_holdout_auc_threshold(spark, output_dir):
    data_dir = sample_dir("sf0.1")
    scored = learning.turbulence_severity_model(spark, data_dir, output_dir).collect()

    is_labelled = (
        f"coalesce(upper(trim(turbulence_intensity, ' ')) IN {INTENSITY_SCALE}, false)"
    )
    expected_sql = f"""WITH {REPORTS_CTE} SELECT report_id, {IS_MODERATE_OR_GREATER} FROM reports WHERE {is_labelled} QUALIFY {held_out("report_id")}
                 UNION ALL SELECT report_id, NULL FROM reports WHERE NOT {is_labelled}"""
    assert_same_tuples(
        (row[:2] for row in scored),
        (row.values() for row in fetch_sql_rows(data_dir, expected_sql)),
    )
    auc = area_under_roc([row[1:] for row in scored])
    assert auc >= 0.70
    assert spark.read.parquet(
        f"{output_dir}/severity/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(f"{output_dir}/severity/model").stages


def test_severity_model_has_no_label_leakage(spark, tables):
    before = learning.turbulence_severity_model(spark, sample_dir("sf0.01")).collect()
    first_holdout_id = min(row.report_id for row in before if row.rough is not None)
    reports = fetch_sql_rows(sample_dir("sf0.01"), f"WITH {REPORTS_CTE} FROM reports")
    flipped_labels = {"MOD": "LGT", "LGT": "MOD", "SEV": "NEG", "NEG": "SEV"}
    for row in reports:
        if row["seq"] >= first_holdout_id:
            row.update(
                raw_text=str(row["seq"]),
                turbulence_intensity=flipped_labels.get(
                    row["turbulence_intensity"], row["turbulence_intensity"]
                ),
            )

    after = learning.turbulence_severity_model(
        spark, tables(turbulence_reports=reports)
    ).collect()

    assert {row.report_id: row.probability for row in after} == pytest.approx(
        {row.report_id: row.probability for row in before}, abs=1e-4
    )


def test_nowcast_meets_holdout_auc_threshold(spark):
    data_dir = sample_dir("sf0.1")
    scored = learning.turbulence_nowcast(spark, data_dir).collect()

    bucket_cols = f"{floor_to('ingestion_timestamp', 3600)} AS hour, floor(latitude)::INT AS y, floor(longitude)::INT AS x"
    expected_sql = f"""
        WITH {REPORTS_CTE}, flown AS (SELECT DISTINCT {bucket_cols} FROM flights WHERE {HAS_VALID_POSITION})
        SELECT *, (hour + 3600, y, x) IN (SELECT {bucket_cols} FROM reports WHERE {HAS_VALID_POSITION} AND {IS_MODERATE_OR_GREATER}) FROM flown
        WHERE hour IN (FROM (SELECT DISTINCT hour FROM flown) QUALIFY {held_out("hour", 4)})"""
    assert_same_tuples(
        (row[:4] for row in scored),
        (row.values() for row in fetch_sql_rows(data_dir, expected_sql)),
    )
    assert area_under_roc([row[3:] for row in scored]) >= 0.75


def test_nowcast_has_no_temporal_leakage(spark, tables):
    before = learning.turbulence_nowcast(spark, sample_dir("sf0.01")).collect()
    first_hour = min(row.hour_start for row in before)
    available_reports = [
        row
        for row in read_sample_rows("turbulence_reports")
        if row["ingestion_timestamp"] < first_hour + 3600
    ]

    after = learning.turbulence_nowcast(
        spark,
        tables(
            flights=read_sample_rows("flights"), turbulence_reports=available_reports
        ),
    ).collect()

    scores = [
        {row[1:3]: row.probability for row in rows if row.hour_start == first_hour}
        for rows in (before, after)
    ]
    assert scores[1] == pytest.approx(scores[0], abs=1e-4)


def test_forecast_outperforms_dead_reckoning_baseline(spark):
    data_dir = sample_dir("sf0.01")
    examples_sql = f"""
        WITH {FIXES_CTE}
        SELECT a.*, b.time_position - a.time_position AS horizon_s, b.latitude AS true_lat, b.longitude AS true_lon
        FROM fixes a ASOF JOIN fixes b ON a.icao24 = b.icao24 AND b.time_position >= a.time_position + 240
        WHERE horizon_s <= 360 AND NOT a.on_ground AND a.velocity BETWEEN 0 AND 400 AND isfinite(a.true_track)
        QUALIFY {held_out("a.seq")}"""
    expected = run_sql(data_dir, examples_sql).to_pandas()
    predicted = learning.position_forecast(spark, data_dir).toPandas()
    joined = expected.merge(predicted, on=["seq", "horizon_s"])
    assert len(joined) == len(expected) == len(predicted)

    distance_deg = joined.velocity * joined.horizon_s / 1000 / KM_PER_DEGREE
    course = np.radians(joined.true_track)
    delta_lat = distance_deg * np.cos(course)
    delta_lon = distance_deg * np.sin(course) / np.cos(np.radians(joined.latitude))
    baseline = joined.latitude + delta_lat, joined.longitude + delta_lon
    median_error_km = distance_km(
        joined.predicted_lat, joined.predicted_lon, joined.true_lat, joined.true_lon
    ).median()
    assert (
        median_error_km
        <= 0.5 * distance_km(*baseline, joined.true_lat, joined.true_lon).median()
    )


def test_altitude_imputation_error_is_within_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    valid_flights_sql = (
        f"flights WHERE {HAS_VALID_POSITION} AND baro_altitude BETWEEN -500 AND 20000"
    )
    expected = f"""SELECT seq, true AS held_out, geo_altitude FROM {valid_flights_sql} AND isfinite(geo_altitude)
                 QUALIFY {held_out("seq")}
                 UNION ALL SELECT seq, false, NULL FROM {valid_flights_sql} AND isfinite(geo_altitude) IS NOT TRUE"""
    expected = run_sql(data_dir, expected).to_pandas()
    estimated = learning.geo_altitude_imputation(spark, data_dir).toPandas()
    joined = expected.merge(estimated, on=["seq", "held_out"])

    assert len(joined) == len(expected) == len(estimated)
    assert np.isfinite(joined.estimated_altitude).all()
    assert (joined.estimated_altitude - joined.geo_altitude).abs().median() <= 25


def test_altitude_imputation_has_no_label_leakage(spark, tables):
    before = learning.geo_altitude_imputation(spark, sample_dir("sf0.01")).collect()
    holdout_seqs = {row.seq for row in before if row.held_out}
    flights = [
        {**row, "geo_altitude": 1.0} if row["seq"] in holdout_seqs else row
        for row in read_sample_rows("flights")
    ]
    assert_same_tuples(
        learning.geo_altitude_imputation(spark, tables(flights=flights)).collect(),
        before,
    )


def test_reloaded_models_reproduce_predictions(spark, output_dir):
    data_dir = sample_dir("sf0.001")
    flights_df = read_table(spark, data_dir, "flights")

    def assert_same_predictions(original_df, rescored_df):
        matched_df = rescored_df.join(original_df.select("seq"), "seq").select(
            *original_df.columns
        )
        assert_same_tuples(matched_df.collect(), original_df.collect())

    estimated_df = learning.geo_altitude_imputation(spark, data_dir, output_dir).drop(
        "held_out"
    )
    model = altitude.load_altitude_model(spark, f"{output_dir}/altitude/model")
    assert_same_predictions(
        estimated_df, altitude.estimate_altitudes(flights_df, model)
    )

    predicted_df = learning.position_forecast(spark, data_dir, output_dir)
    models = forecast.load_forecast_models(spark, f"{output_dir}/forecast/model")
    assert_same_predictions(
        predicted_df,
        forecast.predict_positions(
            forecast.build_forecast_examples(flights_df), *models
        ),
    )

    clustered_df = learning.flight_phase_clusters(spark, data_dir, output_dir)
    assert_same_predictions(
        clustered_df,
        phases.assign_phases(flights_df, pq.read_table(f"{output_dir}/phases/model")),
    )


def test_phase_clusters_use_nearest_centroid_and_have_low_inertia(spark):
    data_dir = sample_dir("sf0.01")
    valid_flights_sql = """FROM flights WHERE NOT on_ground AND baro_altitude BETWEEN -500 AND 20000
                 AND velocity BETWEEN 0 AND 400 AND vertical_rate BETWEEN -100 AND 100 ORDER BY seq"""
    valid_flights = run_sql(data_dir, valid_flights_sql).to_pandas()
    actual = learning.flight_phase_clusters(spark, data_dir).orderBy("seq").toPandas()
    assert list(actual.seq) == list(valid_flights.seq)

    features = valid_flights[["baro_altitude", "velocity", "vertical_rate"]].to_numpy()
    centroids = (
        actual.drop(columns="seq").drop_duplicates().set_index("phase").sort_index()
    )
    squared_distances = (
        ((features[:, None] - centroids.to_numpy()) / features.std(axis=0)) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == actual.phase).all()
    assert squared_distances.min(axis=1).sum() <= 0.35 * features.size


def test_phase_clustering_handles_identical_rows(spark, tables):
    clustered_df = learning.flight_phase_clusters(
        spark, tables(flights=[flight(1), flight(2), flight(3, velocity=None)])
    )
    assert sorted(clustered_df.collect()) == [
        (1, 0, 10000, 200, 0),
        (2, 0, 10000, 200, 0),
    ]


def test_phase_clustering_handles_fewer_distinct_rows_than_clusters(spark, tables):
    flights = [
        flight(
            seq,
            baro_altitude=1000.0 * seq**2,
            velocity=10.0 * seq**3,
            vertical_rate=seq / 2,
        )
        for seq in (1, 2, 3)
    ]
    assert column(
        learning.flight_phase_clusters(spark, tables(flights=flights)), "phase"
    ) == [0, 1, 2]


def make_eastbound_flight(flight_id, bulge_deg=0.0, speed=200.0, swing_m=0.0):
    """Build position fixes for a flight that crosses the antimeridian and deviates ``bulge_deg`` north at its midpoint."""
    rng = random.Random(flight_id)
    return [
        flight(
            100 * flight_id + step,
            40.2
            + (bulge_deg + rng.uniform(-0.01, 0.01)) * math.sin(math.pi * step / 30),
            (178.2 + step * 4 / 30 + 180) % 360 - 180,
            at=60 * step,
            icao24=f"{flight_id:06d}",
            velocity=speed + rng.gauss(0, 3),
            baro_altitude=10000 + swing_m * math.sin(step),
        )
        for step in range(31)
    ]


def test_corridors_separate_paths_with_same_endpoints(spark, tables, output_dir):
    lat_offsets = [0.0] * 12 + [0.8] * 8 + [-0.6] * 5
    data_dir = tables(
        flights=[
            fix
            for flight_id, offset in enumerate(lat_offsets)
            for fix in make_eastbound_flight(flight_id, offset)
        ]
    )

    assigned = (
        learning.route_corridor_clusters(spark, data_dir, output_dir)
        .orderBy("icao24")
        .collect()
    )

    assert [(row.corridor, row.corridor_flights) for row in assigned] == [
        (1, 12)
    ] * 12 + [(2, 8)] * 8 + [(3, 5)] * 5
    assert max(row.deviation_km for row in assigned) < 2
    assert spark.read.parquet(f"{output_dir}/corridors/model").count() == 3


def test_nearby_corridors_are_not_merged_among_many_routes(spark, tables):
    rng = random.Random(0)
    flights = [
        fix
        for flight_id in range(20)
        for fix in make_eastbound_flight(flight_id, flight_id % 2 * 15 / KM_PER_DEGREE)
    ]
    for flight_id in range(20, 260):
        lat_offset = (flight_id - 200.5) / 2 + (flight_id > 200)
        flights += [
            {**fix, "latitude": fix["latitude"] + lat_offset}
            for fix in make_eastbound_flight(flight_id, rng.uniform(-1.5, 1.5))
        ]

    assigned = (
        learning.route_corridor_clusters(spark, tables(flights=flights))
        .orderBy("icao24")
        .collect()
    )

    assert [{row.corridor for row in assigned[parity:20:2]} for parity in (1, 0)] == [
        {1},
        {2},
    ]


def test_every_leg_has_result_or_skip_reason(spark):
    data_dir = sample_dir("sf0.01")
    legs = sorted(
        traffic.flight_legs(spark, data_dir).select("icao24", "started_at").collect()
    )
    assigned = learning.route_corridor_clusters(spark, data_dir).collect()
    scored = learning.track_anomaly_scores(spark, data_dir).collect()

    assert (
        sorted(row[:2] for row in assigned) == sorted(row[:2] for row in scored) == legs
    )
    assert all(
        row.corridor is None if row.unassigned else row.deviation_km <= 10
        for row in assigned
    )
    assert all((row.anomaly_score is None) == bool(row.unscored) for row in scored)


def test_injected_anomalies_score_highest_with_correct_reason(spark, tables):
    normal_fixes = [
        fix for flight_id in range(40) for fix in make_eastbound_flight(flight_id)
    ]
    data_dir = tables(
        flights=normal_fixes
        + make_eastbound_flight(41, bulge_deg=1.6)
        + make_eastbound_flight(42, speed=120.0)
        + make_eastbound_flight(43, swing_m=400.0)
    )

    ranked = (
        learning.track_anomaly_scores(spark, data_dir)
        .orderBy("anomaly_score", ascending=False)
        .collect()
    )

    assert {row.icao24: row.reason for row in ranked[:3]} == {
        "000041": "detour",
        "000042": "speed",
        "000043": "altitude_swings",
    }
    assert len(ranked) == 43 and ranked[2].anomaly_score > 3 > ranked[3].anomaly_score


@pytest.mark.parametrize("keep_callsigns", [True, False])
def test_track_splitting_recovers_aircraft_with_masked_addresses(
    spark, tables, keep_callsigns
):
    identified_rows = [
        row
        for row in read_sample_rows("flights")
        if row["icao24"] not in (None, "000000")
    ]
    ground_truth = {row["seq"]: row["icao24"].lower() for row in identified_rows}
    masked_rows = [
        {
            **row,
            "icao24": "000000",
            "callsign": row["callsign"] if keep_callsigns else None,
        }
        for row in identified_rows
    ]
    data_dir = tables(flights=masked_rows + make_eastbound_flight(1))

    actual = (
        traffic.split_shared_address_tracks(spark, data_dir)
        .orderBy("time_position")
        .collect()
    )

    expected_sql = f"SELECT seq FROM flights WHERE icao24 = '000000' AND time_position IS NOT NULL AND {HAS_VALID_POSITION}"
    assert sorted(row.seq for row in actual) == sorted(
        row["seq"] for row in fetch_sql_rows(data_dir, expected_sql)
    )
    tracks = defaultdict(list)
    for row in actual:
        tracks[row.track_id].append(row)
    for track in tracks.values():
        for a, b in pairwise(track):
            max_distance_km = max(5, 0.5 * (b.time_position - a.time_position))
            assert (
                distance_km(a.latitude, a.longitude, b.latitude, b.longitude)
                <= max_distance_km
            )
    majority_count = sum(
        max(Counter(ground_truth[row.seq] for row in track).values())
        for track in tracks.values()
    )
    assert majority_count / len(actual) >= (0.99 if keep_callsigns else 0.9)
    assert (
        sum(len(track) for track in tracks.values() if len(track) >= 20) / len(actual)
        >= 0.9
    )
