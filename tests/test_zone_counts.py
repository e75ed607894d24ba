"""Tests that bundled zone counts match a brute-force SQL join of positions and zones on dense data with many ties."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyhazard.cli import JOBS
from skyhazard.operators import zone_counts
from skyhazard.sources.workspace import materialize
from tests.records import flight, report
from tests.support import (
    assert_same_rows,
    column,
    recorded_shuffles,
    get_job_sql,
    run_sql,
)


def make_lattice_tables(latitude: float, longitude: float) -> dict[str, list[dict]]:
    """Generate synthetic flights and turbulence reports on a lattice to exercise boundary conditions.

    Many positions lie on a zone edge, share a seq with a report or are exactly one hour apart from one.
    """
    rng = random.Random(7)

    def sample_location() -> tuple[float, float]:
        return latitude + rng.randint(-4, 4) / 4, longitude + rng.randint(-4, 4) / 4

    def sample_time_offset(seq: int) -> int:
        return 900 * (seq // 10 - rng.choice([0, 0, 0, 8]))

    icao_addresses = [
        None,
        "",
        "A00001",
        *["000000"] * 20,
        *(f"a{i:05}" for i in range(40)),
    ]
    flights = [
        flight(
            seq,
            *sample_location(),
            at=sample_time_offset(seq),
            icao24=rng.choice(icao_addresses),
        )
        for seq in range(1200)
    ]
    zone_locations = [sample_location() for _ in range(60)]
    reports = []
    for seq in range(0, 1200, 4):
        zone_index = rng.choice([0, rng.randrange(60), seq // 20])
        location = sample_location() if zone_index < 10 else zone_locations[zone_index]
        reports.append(
            report(
                seq,
                *location,
                at=sample_time_offset(seq),
                turbulence_type="CAT",
                time_observed=str(zone_index),
            )
        )
    return {"flights": flights, "turbulence_reports": reports}


@pytest.mark.parametrize("name", ["zone_traffic_impact", "zone_expiry_tradeoff"])
def test_counts_match_reference_sql_for_dense_data_at_tile_corner(
    spark, tables, either_way, name
):
    data_dir = tables(**make_lattice_tables(40.0, -100.0))
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(), run_sql(data_dir, get_job_sql(name))
    )


@pytest.mark.parametrize("name", ["zone_traffic_impact", "zone_expiry_tradeoff"])
def test_counts_match_reference_sql_for_null_invalid_and_duplicate_values(
    spark, tables, name
):
    # Synthetic records with null or invalid coordinates; each location is reported twice.
    locations = [
        (40.0, -100.0),
        (None, 1.0),
        (0.0, 0.25),
        (0.25, 0.25),
        (math.nan, 1.0),
        (1.0, math.inf),
        (95.0, 620.0),
    ]
    flights = [
        flight(3 * i, *location, icao24=[None, "", "a"][i % 3])
        for i, location in enumerate(locations * 4)
    ]
    reports = [
        report(5 * i, *location, turbulence_type=str(location))
        for i, location in enumerate(locations * 2)
    ]
    reports.append(report(1, turbulence_type=None, time_observed=None))
    data_dir = tables(flights=flights, turbulence_reports=reports)
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(), run_sql(data_dir, get_job_sql(name))
    )


def test_bundled_positions_are_shuffled_once(spark, tables):
    with recorded_shuffles(spark) as shuffles:
        JOBS["zone_traffic_impact"](spark, tables(**make_lattice_tables(40.0, -100.0)))
    assert sum({"cell", "positions"} <= columns for columns in shuffles) == 1


def test_skewed_cell_is_split_into_small_blocks_of_replicated_bundles(spark):
    bundles_df = materialize(
        spark.range(40).selectExpr(
            "7 AS cell", "id AS nth", "0 AS start", "9 AS end", "array(id)"
        )
    )
    replicated_df = zone_counts._replicate_to_blocks(
        bundles_df, bundles_df.filter("nth < 20")
    )
    blocks = (
        replicated_df.groupBy("traffic_block", "zone_block")
        .agg(F.count("positions"), F.count("versions"))
        .collect()
    )
    assert [block[2:] for block in blocks] == [(4, 4)] * 50


def test_positions_outside_or_earlier_than_all_zones_in_cell_are_not_bundled(
    spark, tables, monkeypatch
):
    bundled_seqs = []
    original_bundles = zone_counts._bundles

    def spy_bundles(df, *args):
        if "seq" in df.columns:
            bundled_seqs.extend(column(df, "seq"))
        return original_bundles(df, *args)

    monkeypatch.setattr(zone_counts, "_bundles", spy_bundles)
    flights = [
        flight(1, 41.0, -99.0),
        flight(3, 41.0, -99.0),
        flight(4, 41.5, -99.0),
        flight(5, 41.0, -99.75),
    ]
    impact_df = JOBS["zone_traffic_impact"](
        spark, tables(flights=flights, turbulence_reports=[report(2, 41.0, -99.0)])
    )
    assert bundled_seqs == [3] and impact_df.first().positions == 1
