"""Helpers for comparing results and running SQL over a directory of tables."""

import importlib
import importlib.util
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyhazard.cli import JOBS
from skyhazard.operators import (
    cell_join,
    components,
    neighbours,
    routing,
    simplification,
    timeline,
    zone_counts,
)
from skyhazard.schemas import INPUT_TABLES

# Columns that may contain JSON, compared without regard to formatting.
JSON_COLUMNS = {"geometry", "properties", "value", "item", "fields"}


def sample_dir(name: str) -> str:
    """Return the path to a sample dataset under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference query from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]
STREAM_JOBS = [name for name in JOBS if name.endswith("_stream")]


@contextmanager
def splitting_everything() -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the code paths for large datasets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timeline, "MIN_HOT_ROWS", 0)
        patch.setattr(cell_join, "MIN_SLICED_SPANS", 0)
        patch.setattr(components, "MAX_LOCAL_EDGES", 20)
        patch.setattr(neighbours, "BUNDLE_SITES", 7)
        patch.setattr(routing, "TILE_CELLS", 3)
        patch.setattr(simplification, "MAX_PIECE_FIXES", 40)
        patch.setattr(zone_counts, "BUNDLE_ROWS", 30)
        yield


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Record the column names of each shuffle planned for DataFrames that are checkpointed or written."""
    shuffles, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_shuffles(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan()
        nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
        for node in nodes:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
            if node.nodeName() == "Exchange":
                shuffles.append(set(node.schema().fieldNames()))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_shuffles(df)))
        )
        # Disable auto-broadcast: on small test tables it would hide shuffles that occur at scale.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            yield shuffles
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def job_results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    instalments: int = 1,
) -> Iterator[dict[str, Future]]:
    """Submit the jobs named by tests using the fixture. Small jobs are mostly idle, so they run concurrently."""

    def run_job(name: str) -> pa.Table:
        options = {"instalments": instalments} if name in STREAM_JOBS else {}
        return JOBS[name](spark, data_dir, **options).toArrow()

    with side_by_side(request, run_job) as futures:
        yield futures


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently for each distinct ``name`` parameter of the module's tests that use the fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=8)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def list_files_with_mtimes(directory: str) -> set[tuple[str, int]]:
    """Return the name and modification time of every file under a directory, recursively."""
    return {
        (path.name, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def column(df: DataFrame, name: str, order_by: str | list[str] = "seq") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_tuples(_to_tuples(actual), _to_tuples(expected))


def assert_same_tuples(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    columns = table.to_pydict()
    return zip(
        *(
            map(_canonical_json, values) if name in JSON_COLUMNS else values
            for name, values in columns.items()
        )
    )


def _canonical_json(text: str | None) -> str | None:
    def parse_number(literal: str) -> float:
        return float(literal) + 0.0

    try:
        return json.dumps(
            json.loads(text, parse_int=parse_number, parse_float=parse_number),
            sort_keys=True,
        )
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-14, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
