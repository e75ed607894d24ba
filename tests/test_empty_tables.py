"""Test that every job runs on empty tables and returns no rows."""

import pytest

from skyhazard.cli import JOBS
from tests.records import write_tables
from tests.support import STREAM_JOBS, job_results


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with job_results(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    with job_results(
        request,
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), {}),
        instalments=2,
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(results, name):
    assert results[name].result().num_rows == 0


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_on_empty_tables_across_a_restart(restarted, name):
    assert restarted[name].result().num_rows == 0
