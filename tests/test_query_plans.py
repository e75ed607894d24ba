"""Tests for physical plan properties that affect performance at scale but go unnoticed on small datasets."""

from functools import partial

import pytest
from pyspark.sql import SparkSession

from skyhazard.cli import JOBS
from skyhazard.operators.state_vectors import decode_state_polls
from skyhazard.session import run_concurrently
from skyhazard.sources.loaders import create_flight_loader
from skyhazard.sources.sinks import KeyedTable
from skyhazard.sources.tables import read_repartitioned, read_table
from skyhazard.sources.workspace import cached
from tests.support import sample_dir


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "hazard_lookahead",
        "positions_in_advisories",
        "nearest_turbulence_report",
        "proximity_events",
        "position_forecast",
    ],
)
def test_jobs_use_equi_joins_without_python_udfs(spark, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir("sf0.001")))
    assert "Join" in plan
    assert not [
        pattern
        for pattern in ("NestedLoop", "Cartesian", "SinglePartition", "EvalPython")
        if pattern in plan
    ]


def test_matches_are_aggregated_without_shuffle_after_join(spark, plan_of):
    operators = plan_of(
        JOBS["fresh_hazard_enrichment"](spark, sample_dir("sf0.001"))
    ).split("\n\n")[0]
    assert "Exchange" not in operators.split("SortMergeJoin")[0]


def test_nearest_report_avoids_sort_aggregate(spark, plan_of):
    assert "SortAggregate" not in plan_of(
        JOBS["nearest_turbulence_report"](spark, sample_dir("sf0.001"))
    )


def test_bounding_box_filter_is_pushed_down(spark, plan_of):
    plan = plan_of(JOBS["flights_in_box"](spark, sample_dir("sf0.001")))
    assert (
        "GreaterThanOrEqual(latitude,24.396308)" in plan
        and "LessThanOrEqual(longitude,-66.885444)" in plan
    )
    assert "origin_country" not in plan


def test_response_is_parsed_once_without_shuffle(spark, plan_of):
    plan = plan_of(
        decode_state_polls(
            read_table(spark, sample_dir("sf0.001"), "state_polls")
        ).filter("accepted")
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_parsed_rows_are_cached_in_concurrent_threads(spark, output_dir, capsys):
    loader = create_flight_loader(spark, output_dir)
    polls_df = read_repartitioned(spark, sample_dir("sf0.001"), "state_polls")

    def explain_cached_query(decoded_df):
        with cached(decoded_df):
            assert SparkSession.getActiveSession() is not None
            decoded_df.filter("accepted").explain()

    decoded_dfs = [
        loader.decoded(polls_df.filter(f"poll_id % 6 = {bucket}"))
        for bucket in range(6)
    ]
    run_concurrently(
        spark,
        *(partial(explain_cached_query, decoded_df) for decoded_df in decoded_dfs),
    )

    assert capsys.readouterr().out.count("InMemoryRelation") == len(decoded_dfs)


def test_keyed_table_read_shuffles_only_changed_rows(spark, plan_of, output_dir):
    df = spark.range(100).selectExpr("id", "id AS value")
    table = KeyedTable(spark, output_dir, df.schema, ["id"])
    table.upsert(df, 0)
    table.upsert(df.filter("id = 7"), 1)

    plan = plan_of(table.read().filter("value > 50"))

    assert "BroadcastHashJoin LeftAnti" in plan and "GreaterThan(value,50)" in plan
