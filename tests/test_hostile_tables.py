"""Run every job on adversarial tables, with hot keys and cells split, and compare it with its reference SQL."""

import pytest

from skyhazard.cli import JOBS
from tests.hostile import make_extreme_tables, make_adversarial_tables
from tests.records import write_tables
from tests.support import (
    assert_same_rows,
    job_results,
    splitting_everything,
    get_job_sql,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), make_adversarial_tables())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with splitting_everything(), job_results(
        request, spark, data_dir, instalments=2
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def extreme_results(request, spark, tmp_path_factory):
    with job_results(
        request,
        spark,
        write_tables(tmp_path_factory.mktemp("extreme"), make_extreme_tables()),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_on_adversarial_tables(results, data_dir, name):
    actual = results[name].result()
    assert actual.num_rows > 0
    if get_job_sql(name):
        assert_same_rows(actual, run_sql(data_dir, get_job_sql(name)))


@pytest.mark.parametrize("name", JOBS)
def test_job_does_not_overflow_at_type_limits(extreme_results, name):
    assert extreme_results[name].result().num_rows > 0
