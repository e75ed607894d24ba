"""Tests that skew-aware operators return exact results and distribute work across tasks."""

import math
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    box_from_columns,
    radius_bounding_box,
    point_from_columns,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.operators import timeline
from skyhazard.operators.cell_join import Probes, Spans, join_matching_pairs
from skyhazard.operators.components import connected_components
from skyhazard.operators.intervals import measure_union, merge_intervals
from skyhazard.operators.timeline import SplitPoints, Timeline
from skyhazard.operators.worst_zone import prune_dominated_zones, with_worst_zone
from skyhazard.operators.zones import zone_spans, zone_updates, build_zone_versions
from skyhazard.plans import traffic, turbulence
from skyhazard.plans.common_sql import ZONE_HITS_CTE
from skyhazard.sources.tables import read_table
from tests.records import flight, report
from tests.support import assert_same_rows, get_job_sql, run_sql

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "cold", None]),
            st.none() | st.integers(-9, 9),
        ),
        min_size=10,
        max_size=40,
    ),
    cuts=st.sets(st.integers(0, 40), min_size=1),
    wide_values=st.booleans(),
)
def test_sliced_scan_matches_sequential_scan_per_key(spark, rows, cuts, wide_values):
    df = spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(rows)],
        "seq bigint, key string, value bigint",
    )
    hot_hashes = (
        spark.range(1)
        .select(F.xxhash64(F.lit("hot")), F.xxhash64(F.lit(None).cast("string")))
        .first()
    )
    seq, value = F.col("seq"), F.col("value")
    aggregations = {
        "last": timeline.last_before(value),
        "lowest": timeline.min_before(value),
        "so_far": timeline.sum_before(value),
        "next": timeline.next_value(seq),
        "first": timeline.first_per_key(seq),
        "total": timeline.sum_per_key(seq),
    }

    scanned_df = Timeline(
        ["key"],
        ["seq"],
        list(hot_hashes),
        [SplitPoints(sorted(map(float, cuts)))],
        wide_values,
    ).scan(df, **aggregations)

    expected = []
    for row_index, (key, _) in enumerate(rows):
        key_indices = [index for index, row in enumerate(rows) if row[0] == key]
        preceding = [
            rows[index][1]
            for index in key_indices
            if index < row_index and rows[index][1] is not None
        ]
        next_index = min(
            (index for index in key_indices if index > row_index), default=None
        )
        expected.append(
            (
                [None, *preceding][-1],
                min(preceding, default=None),
                sum(preceding),
                next_index,
                key_indices[0],
                sum(key_indices),
            )
        )
    assert scanned_df.orderBy("seq").select(*aggregations).collect() == expected


def test_hot_key_is_detected_and_split_evenly_despite_outliers(spark):
    seq = F.when(F.col("id") == 0, 2**62).otherwise(F.col("id") * F.col("id"))
    df = spark.range(150_000).select(
        seq.alias("seq"), F.when(F.col("id") % 3 != 0, F.col("id") % 1000).alias("key")
    )

    skewed_timeline = Timeline.of(df, ["key"], ["seq"])

    assert len(skewed_timeline.hot_hashes) == 1
    slice_counts_df = (
        skewed_timeline.scan(df, before=timeline.last_before(F.col("seq")))
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 5000
    assert not Timeline.of(df.dropna(), ["key"], ["seq"]).hot_hashes


def test_tied_timestamps_are_split_by_secondary_sort_columns(spark):
    event_time = F.when(F.col("id").between(30_000, 90_000), 30_000).otherwise(
        F.col("id")
    )
    df = spark.range(120_000).select(
        F.lit("hot").alias("key"),
        event_time.alias("at"),
        F.lit(True).alias("flag"),
        "id",
    )

    scanned_df = Timeline.of(df, ["key"], ["at", "flag", "id"]).scan(
        df, before=timeline.sum_before(F.lit(1))
    )

    assert scanned_df.filter("before != id").isEmpty()
    assert scanned_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 15_000


def test_long_history_in_one_cell_avoids_quadratic_join(spark):
    # Always evaluates to 7. A literal would be constant-folded out of the join keys.
    cell = F.least(F.col("id") + 7, F.lit(7)).alias("cell")
    probes_df = spark.range(30_000).select(F.col("id").alias("seq"), cell)
    spans_df = spark.range(30_000).select(F.col("id").alias("start"), cell)
    end = F.when(F.col("start") % 10_000 != 0, F.col("start") + 2)

    candidates_df = join_matching_pairs(
        Probes(probes_df, F.col("seq")),
        Spans(spans_df, F.col("start"), end),
        F.lit(True),
    )

    assert candidates_df.count() < 15 * 30_000


def test_hot_cell_is_distributed_across_partitions(spark):
    cell = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    probes = Probes(
        spark.range(40_000).select(F.col("id").alias("seq"), cell.alias("cell")),
        F.lit(0),
    )
    spans = Spans(spark.range(500).toDF("cell"), F.lit(0), F.lit(0))
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"

    spark.conf.set(conf_key, False)
    try:
        partition_counts = (
            join_matching_pairs(probes, spans, F.lit(True))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset(conf_key)

    assert sum(count for _, count in partition_counts) == 40_000
    assert max(count for _, count in partition_counts) < 0.4 * 40_000


def test_grid_cover_includes_all_points_within_radius(spark):
    def destination_point(lat, lon, bearing, angular_distance=100 / 6371):
        start_lat = math.radians(lat)
        end_lat = math.asin(
            math.sin(start_lat) * math.cos(angular_distance)
            + math.cos(start_lat) * math.sin(angular_distance) * math.cos(bearing)
        )
        delta_lon = math.atan2(
            math.sin(bearing) * math.sin(angular_distance) * math.cos(start_lat),
            math.cos(angular_distance) - math.sin(start_lat) * math.sin(end_lat),
        )
        return math.degrees(end_lat), (lon + math.degrees(delta_lon) + 180) % 360 - 180

    centres = [
        (0.1, 179.9),
        (-60.0, -180.0),
        (85.0, 178.0),
        (89.05, 3.0),
        (-89.9, 100.0),
    ]
    pairs = [
        (*centre, *destination_point(*centre, step / 10))
        for centre in centres
        for step in range(63)
    ]
    df = spark.createDataFrame(
        pairs, "latitude double, longitude double, lat double, lon double"
    )

    cells_df = DEGREE_GRID.cover(
        df.withColumns(radius_bounding_box(point_from_columns(), 100).columns()),
        box_from_columns(),
    )

    matched_df = cells_df.filter(
        F.col("cell") == DEGREE_GRID.cell(point_from_columns("lat", "lon"))
    )
    assert sorted(matched_df.select(*df.columns).collect()) == sorted(pairs)


def test_connected_components_of_chain_star_and_pair(spark, either_way):
    chain = random.Random(3).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 200)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]

    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )

    assert Counter(labels.values()) == {
        labels[chain[0]]: 300,
        labels[-1]: 199,
        labels[5000]: 2,
    }
    assert {labels[node] for node in chain} <= set(chain)


def test_regions_merge_on_corner_overlap_but_not_shared_boundary(
    spark, tables, either_way
):
    rng = random.Random(4)
    reports = [
        report(seq, rng.randint(-80, 80) / 8, rng.randint(-80, 80) / 8)
        for seq in range(350)
    ]
    data_dir = tables(
        turbulence_reports=[
            *reports,
            report(900, 60.0, -1e-20),
            report(901, 60.0, -1.0),
        ]
    )
    assert_same_rows(
        turbulence.turbulence_regions(spark, data_dir).toArrow(),
        run_sql(data_dir, get_job_sql("turbulence_regions")),
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 6), st.integers(0, 2)),
        min_size=5,
        max_size=30,
    )
)
def test_merged_intervals_preserve_coverage_without_overlap(spark, intervals):
    df = spark.createDataFrame(
        [(low, low + length, salt, None) for low, length, salt in intervals],
        "low int, high int, salt int, key int",
    )

    merged = merge_intervals(df, ["key"]).collect()

    covered = {
        half_step
        for low, length, _ in intervals
        for half_step in range(2 * low, 2 * (low + length) + 1)
    }
    assert sorted(
        half_step
        for row in merged
        for half_step in range(2 * row.low, 2 * row.high + 1)
    ) == sorted(covered)
    assert sum(row.members for row in merged) == len(intervals)


def test_clustering_handles_dense_reports_across_antimeridian(
    spark, tables, either_way
):
    rng = random.Random(5)

    def make_random_report(seq):
        stddev = rng.choice([0.1, 0.1, 2.5])
        longitude = (rng.gauss(180, stddev) + 180) % 360 - 180
        return report(
            seq, rng.gauss(60, stddev), longitude, at=rng.randrange(0, 14400, 600)
        )

    data_dir = tables(
        turbulence_reports=[make_random_report(seq) for seq in range(1200)]
    )
    actual = turbulence.turbulence_clusters(spark, data_dir).toArrow()

    assert_same_rows(actual, run_sql(data_dir, get_job_sql("turbulence_clusters")))
    assert set(actual["role"].to_pylist()) == {"core", "border", "noise"}


def test_measure_union_handles_many_short_intervals_on_one_key(spark, either_way):
    rng = random.Random(6)
    intervals = [
        (low, low + rng.choice([0, 0, 1, 3, 40]))
        for low in rng.choices(range(5000), k=600)
    ]
    rows = [(*interval, rng.randrange(5), None) for interval in intervals]

    coverage_df = measure_union(
        spark.createDataFrame(rows, "low int, high int, salt int, key int"), ["key"]
    )

    assert coverage_df.collect() == [
        (
            None,
            600,
            len({second for interval in intervals for second in range(*interval)}),
        )
    ]


def test_proximity_events_handle_dense_traffic_across_antimeridian(
    spark, tables, either_way
):
    rng = random.Random(7)

    def make_random_flight(seq):
        position = rng.uniform(59.8, 60.2), rng.uniform(359.7, 360.3) % 360 - 180
        return flight(
            seq,
            *position,
            at=rng.randrange(60),
            icao24=f"{seq % 300}",
            baro_altitude=rng.uniform(8500, 10500),
        )

    data_dir = tables(flights=[make_random_flight(seq) for seq in range(700)])
    assert_same_rows(
        traffic.proximity_events(spark, data_dir).toArrow(),
        run_sql(data_dir, get_job_sql("proximity_events")),
    )


def build_graded_zones(spark, data_dir):
    versions_df = build_zone_versions(
        zone_updates(read_table(spark, data_dir, "turbulence_reports"))
    )
    return zone_spans(versions_df, F.col("hazard_type").alias("grade"))


def test_zone_pruning_preserves_worst_grade(spark, tables, either_way):
    rng = random.Random(8)

    def make_random_position():
        # The first two areas map to the same cells because the grid wraps, but their coordinates do not overlap.
        return [
            coord + rng.randint(-10, 10) / 8
            for coord in rng.choice([(10, 181), (10, -179), (90, 0), (-90, 0)])
        ]

    def make_random_report(seq):
        return report(
            seq,
            *make_random_position(),
            rng.choice(["LGT", "MOD", "SEV"]),
            turbulence_type=f"KIND{rng.randrange(900)}",
        )

    data_dir = tables(
        flights=[flight(seq, *make_random_position()) for seq in range(3000)],
        turbulence_reports=[make_random_report(seq) for seq in range(0, 3000, 5)],
    )

    actual_df = with_worst_zone(
        read_table(spark, data_dir, "flights"), build_graded_zones(spark, data_dir)
    ).select("seq", "worst")

    expected_sql = "SELECT seq, max(turbulence_intensity) AS worst FROM flights LEFT JOIN hits USING (seq) GROUP BY seq"
    assert_same_rows(
        actual_df.toArrow(), run_sql(data_dir, f"WITH {ZONE_HITS_CTE} {expected_sql}")
    )


def test_zone_pruning_removes_most_overlapping_zones(spark, tables):
    rng = random.Random(9)
    data_dir = tables(
        turbulence_reports=[
            report(seq, 40 + rng.random(), -100 + rng.random()) for seq in range(20_000)
        ]
    )

    assert (
        prune_dominated_zones(build_graded_zones(spark, data_dir)).rows.count()
        < 0.1 * 4 * 20_000
    )
