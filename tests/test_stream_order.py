"""Tests that streams process backlogs in bounded batches, preserve order where required, and prune state reads."""

import os
from concurrent.futures import wait
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyhazard.cli import JOBS
from skyhazard.operators.enrichment import flatten_labels
from skyhazard.plans import streams
from skyhazard.schemas import INPUT_TABLES
from skyhazard.sources import sinks
from skyhazard.streaming import current_state, ingest, processor, runner
from skyhazard.streaming.ordered import start_ordered_stream
from skyhazard.streaming.runner import await_streams
from tests.hostile import make_adversarial_tables
from tests.records import flight, message, make_poll, report, vector, write_file
from tests.support import assert_same_rows, column, side_by_side, get_job_sql, run_sql

DAY_S = 86400
STATEFUL_STREAMS = [
    "aircraft_state_stream",
    "hazard_zone_stream",
    "traffic_density_stream",
    "signal_loss_stream",
    "report_dedup_stream",
    "turbulence_hotspot_stream",
    "hazard_enrichment_stream",
    "hazard_alert_stream",
    "report_witness_stream",
]


def append_input_file(data_dir, table, records):
    """Append a Parquet file to an input table, encoding the records as messages if the table is a topic."""
    path = data_dir / f"{table}.parquet" / f"{records[0]['seq']}.parquet"
    write_file(
        path,
        table,
        list(map(message, records)) if table.endswith("_messages") else records,
    )
    return path


@pytest.fixture(scope="module")
def backlog(request, spark, tmp_path_factory):
    """Run the streams in file-sized batches over tables split into three interleaved files each.

    Return the data directory and the result futures, keyed by job name.
    """
    data_dir = tmp_path_factory.mktemp("backlog")
    for table, records in make_adversarial_tables(seed=4).items():
        for part in range(3):
            write_file(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                records[part::3],
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "BATCH_BYTES_PER_TASK", 1)
        with side_by_side(
            request,
            lambda name: JOBS[name](
                spark, str(data_dir), f"{data_dir}/{name}"
            ).toArrow(),
        ) as futures:
            wait(futures.values())
    return data_dir, futures


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_out_of_order_backlog_matches_reference_sql(backlog, name):
    data_dir, futures = backlog
    assert_same_rows(futures[name].result(), run_sql(str(data_dir), get_job_sql(name)))
    for checkpoint_dir in (data_dir / name / "checkpoints").iterdir():
        assert (
            len(
                list(checkpoint_dir.glob("steps/done-*"))
                or list(checkpoint_dir.glob("commits/[0-9]*"))
            )
            == 3
        )


def test_restart_replays_only_the_failed_step(spark, tmp_path, output_dir):
    for seqs in ([5, 1], [2, 6], [4, 3]):
        append_input_file(tmp_path, "flights", list(map(flight, seqs)))
    sources = {
        f"{tmp_path}/flights.parquet?maxFilesPerTrigger=1": INPUT_TABLES["flights"]
    }
    handler_calls = []

    def process_step(df, step):
        handler_calls.append((step, column(df, "seq")))
        if len(handler_calls) == 2:
            raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_streams(
            start_ordered_stream(
                spark, sources, process_step, output_dir, "steps", None
            )
        )
    append_input_file(tmp_path, "flights", [flight(0)])
    await_streams(
        start_ordered_stream(spark, sources, process_step, output_dir, "steps", None)
    )

    assert handler_calls == [
        (0, [1, 2]),
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [5, 6]),
        (3, [0]),
    ]


def test_hazard_labels_are_unaffected_by_lag_between_topics(
    spark, tmp_path, output_dir
):
    def make_zone_report(seq, latitude, intensity):
        return report(seq, latitude, intensity=intensity, turbulence_type="CAT")

    def append_and_process(position_seqs, reports):
        for table, records in [
            ("telemetry_messages", map(flight, position_seqs)),
            ("turbulence_messages", reports),
        ]:
            for record in records:
                append_input_file(tmp_path, table, [record])
        topics = (
            f"{tmp_path}/{name}_messages.parquet?maxFilesPerTrigger=1"
            for name in ("telemetry", "turbulence")
        )
        await_streams(processor.start_hazard_processor(spark, *topics, output_dir))
        return column(
            flatten_labels(processor.enriched_positions(spark, output_dir).read()),
            "active_hazards",
        )

    assert append_and_process(
        [2, 250],
        [
            make_zone_report(100, 40.0, "LGT"),
            make_zone_report(200, 40.0, "SEV"),
            make_zone_report(300, -60.0, "MOD"),
        ],
    ) == ["", "SEV"]
    assert append_and_process(
        [120, 160, 301], [make_zone_report(150, 40.0, "NEG")]
    ) == ["", "LGT", "NEG", "SEV", ""]


def test_backfilled_file_is_read_regardless_of_age(spark, tmp_path, output_dir):
    append_input_file(tmp_path, "telemetry_messages", [flight(1, icao24="new")])
    streams.aircraft_state_stream(spark, str(tmp_path), output_dir)
    backfilled_file = append_input_file(
        tmp_path, "telemetry_messages", [flight(2, icao24="old")]
    )
    os.utime(backfilled_file, (0, backfilled_file.stat().st_mtime - 8 * DAY_S))

    assert column(
        streams.aircraft_state_stream(spark, str(tmp_path), output_dir), "icao24"
    ) == ["new", "old"]


def test_order_is_preserved_when_many_messages_share_a_timestamp(
    spark, tables, output_dir
):
    pilot_report = {
        "turb": 1,
        "turb_int": "SEV",
        "geometry": {"coordinates": [-100, 40]},
    }
    states = [vector(flight(0, velocity=float(i % 8192))) for i in range(8200)]
    state_polls = [
        make_poll(poll_id, {"states": states}, at=20) for poll_id in (1, 257)
    ]
    data_dir = tables(
        state_polls=state_polls,
        pirep_polls=[
            make_poll(1, [{**pilot_report, "turb_int": "LGT"}, pilot_report], at=10)
        ],
    )
    telemetry_topic = f"{output_dir}/telemetry"
    turbulence_topic = f"{output_dir}/turbulence"

    await_streams(
        ingest.start_flight_ingest(
            spark, f"{data_dir}/state_polls.parquet", output_dir, topic=telemetry_topic
        )
    )
    await_streams(
        ingest.start_turbulence_ingest(
            spark, f"{data_dir}/pirep_polls.parquet", output_dir, topic=turbulence_topic
        )
    )
    await_streams(
        processor.start_hazard_processor(
            spark, telemetry_topic, turbulence_topic, output_dir
        )
    )
    await_streams(
        current_state.start_aircraft_tracker(spark, telemetry_topic, output_dir)
    )

    label_counts_df = (
        processor.enriched_positions(spark, output_dir)
        .read()
        .groupBy("active_hazards")
        .count()
    )
    assert label_counts_df.collect() == [(["SEV"], 16400)]
    assert column(
        current_state.current_aircraft(spark, output_dir).read(), "velocity"
    ) == [7.0]


@pytest.mark.parametrize(
    "name",
    [
        "hazard_alert_stream",
        "report_dedup_stream",
        "report_witness_stream",
        "traffic_density_stream",
    ],
)
def test_small_batch_reads_only_affected_shards(
    spark, tmp_path, output_dir, monkeypatch, name
):
    def append_report_and_flight(seq, location_index):
        location_and_time = {
            "longitude": 15.0 - 30 * location_index,
            "at": DAY_S * location_index + 1800,
        }
        append_input_file(
            tmp_path, "turbulence_reports", [report(seq, **location_and_time)]
        )
        append_input_file(tmp_path, "flights", [flight(seq + 1, **location_and_time)])

    for location_index in range(4):
        append_report_and_flight(10 * location_index, location_index)
    JOBS[name](spark, str(tmp_path), output_dir)
    append_report_and_flight(100, location_index=1)
    scanned_shards = {}
    original_read_paths = sinks.read_paths

    def spy_read_paths(session, paths, *args, **kwargs):
        for path in paths:
            table, *subdirs = Path(path).relative_to(output_dir).parts
            for partition_col, _, shard in (
                subdir.partition("=") for subdir in subdirs
            ):
                if partition_col in ("shard", "region", "day"):
                    scanned_shards.setdefault((table, partition_col), set()).add(shard)
        return original_read_paths(session, paths, *args, **kwargs)

    monkeypatch.setattr(sinks, "read_paths", spy_read_paths)
    result_df = JOBS[name](spark, str(tmp_path), output_dir)

    assert_same_rows(result_df.toArrow(), run_sql(str(tmp_path), get_job_sql(name)))
    assert scanned_shards and all(
        len(shards) == 1 for shards in scanned_shards.values()
    )
