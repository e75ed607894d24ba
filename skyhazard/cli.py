"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType
from typing import get_args

from pyspark.sql import DataFrame

from skyhazard.plans import (
    advisories,
    enrichment,
    ingest,
    learning,
    maintenance,
    quality,
    stages,
    streams,
    traffic,
    turbulence,
)
from skyhazard.session import build_session
from skyhazard.streaming import alerts, current_state, processor, witnesses
from skyhazard.streaming import ingest as ingest_streams
from skyhazard.streaming import reports as report_streams
from skyhazard.streaming import traffic as traffic_streams
from skyhazard.streaming.runner import await_streams


def discover_jobs(*modules: ModuleType, prefix: str = "") -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose names start with ``prefix``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name.startswith(prefix)
        and not name.startswith("_")
    }


# Jobs that read a directory of tables. Each runs to completion and returns a DataFrame.
JOBS = discover_jobs(
    ingest,
    enrichment,
    maintenance,
    quality,
    turbulence,
    advisories,
    traffic,
    learning,
    streams,
    stages,
)

# Streaming jobs that read topics and landing directories. Each returns its active streaming queries.
LIVE_JOBS = discover_jobs(
    ingest_streams,
    processor,
    current_state,
    alerts,
    report_streams,
    witnesses,
    traffic_streams,
    prefix="start_",
)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS | LIVE_JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="skyhazard", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if name not in LIVE_JOBS:
            subparser.add_argument(
                "--result",
                help="write the result here as Parquet instead of showing its first rows",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS | LIVE_JOBS
) -> None:
    """Run the selected job, then write or show its result, or await its streaming queries."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyhazard").setLevel(logging.INFO)

    result = job(build_session(f"skyhazard {job.__name__}"), **arguments)
    if not isinstance(result, DataFrame):
        await_streams(result)
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = next(
        hint
        for hint in get_args(parameter.annotation) or [parameter.annotation]
        if hint is not NoneType
    )
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
