"""Compare zone crossings with SQL that tests every segment-zone pair, and check the job's shuffles."""

import math
import random

from skyhazard.operators import timeline
from skyhazard.plans.turbulence import track_zone_crossings
from tests.records import flight, report
from tests.support import assert_same_rows, recorded_shuffles, get_job_sql, run_sql


def make_crossing_tables() -> dict[str, list[dict]]:
    """Generate tracks spanning a time bucket boundary, with duplicate timestamps, a shared address and invalid values."""
    rng = random.Random(3)
    # Parquet statistics exclude NaN, so DuckDB only evaluates a range filter if some non-NaN value is out of range.
    invalid_positions = [
        (None, -100.0),
        (40.0, 0.0),
        (math.nan, -100.0),
        (95.0, -100.0),
        (40.0, 260.0),
    ]

    def sample_position() -> tuple[float | None, float | None]:
        valid_position = 40 + rng.randint(-12, 12) / 8, -100 + rng.randint(-12, 12) / 8
        return rng.choice([valid_position] * 30 + invalid_positions)

    addresses = [None, "", "a00001", "A00001", "a00002", *["000000"] * 4]
    flights = [
        flight(
            seq,
            *sample_position(),
            at=6 * 3600 + 60 * rng.randint(-40, 40),
            icao24=rng.choice(addresses),
        )
        for seq in range(900)
    ]
    flights += [
        flight(900, time_position=None),
        *({**row, "seq": row["seq"] + 1000} for row in flights[::5]),
    ]
    rng.shuffle(flights)
    reports = [
        report(seq, *sample_position(), turbulence_type=f"KIND{rng.randrange(20)}")
        for seq in range(0, 900, 15)
    ]
    return {"flights": flights, "turbulence_reports": reports}


def test_segments_use_only_first_record_per_second(spark, tables, either_way):
    data = tables(**make_crossing_tables())
    expected = run_sql(data, get_job_sql("track_zone_crossings"))
    assert len(expected) > 50
    assert_same_rows(track_zone_crossings(spark, data).toArrow(), expected)


def test_pairing_fixes_shuffles_twice_only_for_hot_keys(spark, tables, monkeypatch):
    def count_fix_shuffles() -> int:
        with recorded_shuffles(spark) as shuffles:
            track_zone_crossings(spark, tables(**make_crossing_tables()))
        return sum({"icao24", "time_position"} <= columns for columns in shuffles)

    assert count_fix_shuffles() == 1
    monkeypatch.setattr(timeline, "MIN_HOT_ROWS", 0)
    assert count_fix_shuffles() == 2


def test_segment_timestamps_are_pruned_before_zone_join(spark, tables, output_dir):
    crossings_df = track_zone_crossings(spark, tables(**make_crossing_tables()))
    with recorded_shuffles(spark) as shuffles:
        crossings_df.write.parquet(output_dir)
    (segment_columns,) = (columns for columns in shuffles if "icao24" in columns)
    assert not segment_columns & {"time_position", "previous"}
