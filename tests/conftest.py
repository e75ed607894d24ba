from itertools import count

import pytest

from skyhazard.session import build_session
from tests.records import write_tables
from tests.support import splitting_everything


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "skyhazard tests",
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Fail any test that triggers an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    yield session
    session.stop()


@pytest.fixture
def tables(tmp_path):
    """Provide a factory that writes records as input tables, leaves the others empty, and returns their directory."""
    counter = count()
    return lambda **records: write_tables(tmp_path / f"input-{next(counter)}", records)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    """Run a test twice: on the code paths for small data, and on those for large or skewed data."""
    if request.param == "whole":
        yield
    else:
        with splitting_everything():
            yield
