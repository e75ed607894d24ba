"""Tests that every job with a reference SQL query matches its results on the sample tables."""

import pytest

from tests.support import (
    JOBS_WITH_SQL,
    STREAM_JOBS,
    assert_same_rows,
    job_results,
    sample_dir,
    get_job_sql,
    run_sql,
)


@pytest.fixture(scope="module")
def results(request, spark):
    with job_results(request, spark, sample_dir("sf0.01")) as futures:
        yield futures


@pytest.fixture(scope="module")
def restarted(request, spark):
    with job_results(request, spark, sample_dir("sf0.01"), instalments=2) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    expected = run_sql(sample_dir("sf0.01"), get_job_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_reference_sql_after_restart(restarted, name):
    assert_same_rows(
        restarted[name].result(), run_sql(sample_dir("sf0.01"), get_job_sql(name))
    )
