"""Tests for the command-line interface."""

import pytest

from skyhazard import cli
from tests.records import flight, message, write_file
from tests.support import column


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in [*cli.JOBS, *cli.LIVE_JOBS])


def test_job_accepts_parameters_as_cli_options(spark, tables, output_dir):
    data = tables(flights=[flight(1), flight(2, 10.0), flight(3, -20.0)])
    cli.main(
        [
            "flights_in_box",
            "--data-dir",
            data,
            "--south",
            "-5.5",
            "--north",
            "30",
            "--result",
            output_dir,
        ]
    )
    assert column(spark.read.parquet(output_dir), "seq") == [2]


def test_live_job_without_interval_processes_available_data_and_stops(
    spark, tmp_path, output_dir
):
    write_file(
        tmp_path / "topic" / "1.parquet",
        "telemetry_messages",
        [message(flight(1)), message(flight(2))],
    )
    cli.main(
        [
            "start_aircraft_tracker",
            "--telemetry",
            str(tmp_path / "topic"),
            "--output-dir",
            output_dir,
        ]
    )
    assert column(spark.read.parquet(f"{output_dir}/current_aircraft"), "messages") == [
        2
    ]
