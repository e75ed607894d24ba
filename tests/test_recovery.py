"""Tests that streams and merges handle interruptions, crashes and reruns without data loss or duplicates."""

import json
from concurrent.futures import wait
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from skyhazard.cli import JOBS
from skyhazard.plans import maintenance, streams, traffic
from skyhazard.sources import sinks
from skyhazard.sources.sinks import KeyedTable
from skyhazard.streaming import ingest, processor
from skyhazard.streaming.runner import await_streams
from skyhazard.streaming.traffic import (
    detect_signal_losses,
    silences,
    start_signal_watch,
)
from tests.hostile import make_adversarial_tables
from tests.records import (
    T0,
    advisory,
    flight,
    message,
    make_poll,
    rectangle,
    report,
    vector,
    write_file,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    column,
    list_files_with_mtimes,
    side_by_side,
    get_job_sql,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("recovery"), make_adversarial_tables(seed=2)
    )


@pytest.fixture(scope="module")
def crashed_and_resumed(request, spark, data_dir, tmp_path_factory):
    original_foreach_batch = DataStreamWriter.foreachBatch
    output_root = tmp_path_factory.mktemp("crashes")

    def failing_foreach_batch(writer, handle_batch):
        def handle_and_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated crash")

        return original_foreach_batch(writer, handle_and_crash)

    def run_jobs():
        with side_by_side(
            request,
            lambda name: JOBS[name](
                spark, data_dir, f"{output_root}/{name}", instalments=3
            ),
        ) as futures:
            wait(futures.values())
        return futures

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        crashed = run_jobs()
    return crashed, run_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "flight_ingest_stream",
        "hazard_enrichment_stream",
        "hazard_alert_stream",
        "report_dedup_stream",
        "turbulence_hotspot_stream",
        "report_witness_stream",
        "traffic_density_stream",
        "signal_loss_stream",
    ],
)
def test_stream_recovers_from_crash_between_write_and_commit(
    crashed_and_resumed, data_dir, name
):
    crashed, resumed = (futures[name] for futures in crashed_and_resumed)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crashed.result()
    assert_same_rows(resumed.result().toArrow(), run_sql(data_dir, get_job_sql(name)))


def test_restarted_stream_processes_only_new_files(spark, tmp_path, output_dir):
    def append_and_process(**records):
        for table, record in records.items():
            write_file(
                tmp_path / f"{table}.parquet" / f"{record['seq']}.parquet",
                table,
                [message(record)],
            )
        return column(
            streams.hazard_enrichment_stream(spark, str(tmp_path), output_dir),
            "active_hazards",
        )

    assert append_and_process(
        turbulence_messages=report(1), telemetry_messages=flight(2)
    ) == ["MOD"]
    assert append_and_process(telemetry_messages=flight(3)) == ["MOD", "MOD"]
    assert append_and_process() == ["MOD", "MOD"]
    assert not Path(output_dir, "landing").exists()


def test_start_at_latest_skips_backlog_only_on_first_run(spark, tmp_path, output_dir):
    def append_and_process(seq):
        write_file(
            tmp_path / "topic" / f"{seq}.parquet",
            "telemetry_messages",
            [message(flight(seq))],
        )
        await_streams(
            ingest.start_topic_archive(
                spark, str(tmp_path / "topic"), output_dir, start_at="latest"
            )
        )
        return column(ingest.open_message_archive(spark, output_dir).read(), "seq")

    assert [append_and_process(seq) for seq in (1, 2, 3)] == [[], [2], [2, 3]]


def test_late_rows_shorten_and_remove_signal_gaps(spark, tmp_path, output_dir):
    def append_and_process(*records):
        write_file(
            tmp_path / "flights" / f"{records[0]['seq']}.parquet",
            "flights",
            list(records),
        )
        await_streams(start_signal_watch(spark, str(tmp_path / "flights"), output_dir))
        signal_losses = detect_signal_losses(
            silences(spark, output_dir).read()
        ).collect()
        return {
            row.lost_at - T0: row.resumed_at and row.resumed_at - T0
            for row in signal_losses
        }

    assert append_and_process(flight(1, at=0), flight(2, at=1500)) == {0: 1500}
    assert append_and_process(
        flight(3, at=600), flight(4, at=2101, icao24="other")
    ) == {600: 1500, 1500: None}
    assert append_and_process(flight(5, at=900), flight(6, at=2000)) == {}


def test_running_processor_consumes_published_reports(
    spark, tmp_path, output_dir, capsys
):
    pirep = {"turb": 1, "turb_int": "SEV", "geometry": {"coordinates": [-100, 40]}}
    write_file(tmp_path / "polls" / "1.parquet", "pirep_polls", [make_poll(1, [pirep])])
    await_streams(
        ingest.start_turbulence_ingest(spark, str(tmp_path / "polls"), output_dir)
    )
    (tmp_path / "telemetry").mkdir()

    topics = str(tmp_path / "telemetry"), f"{output_dir}/turbulence_messages"
    query = processor.start_hazard_processor(
        spark, *topics, output_dir, "100 milliseconds", show_rows=5
    )
    try:
        query.processAllAvailable()
        # Publish with an atomic rename so the stream never reads a partially written file.
        telemetry_messages = [
            message(flight((T0 + offset_s) * 10**6)) for offset_s in (9, 11)
        ]
        write_file(tmp_path / "next.parquet", "telemetry_messages", telemetry_messages)
        (tmp_path / "next.parquet").rename(tmp_path / "telemetry" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert column(
        processor.enriched_positions(spark, output_dir).read(), "active_hazards"
    ) == [[], ["SEV"]]
    assert "[SEV]" in capsys.readouterr().out


def test_streaming_pipeline_labels_positions_end_to_end(spark, tables, output_dir):
    pirep = {"turb": 1, "turb_int": "SEV", "geometry": {"coordinates": [-100, 40]}}
    states = {"states": [vector(flight(0))]}
    input_dir = tables(
        state_polls=[make_poll(1, states, at=0), make_poll(2, states, at=20)],
        pirep_polls=[make_poll(1, [pirep], at=10)],
    )
    telemetry_topic = f"{output_dir}/telemetry"
    turbulence_topic = f"{output_dir}/turbulence"

    await_streams(
        ingest.start_flight_ingest(
            spark, f"{input_dir}/state_polls.parquet", output_dir, topic=telemetry_topic
        )
    )
    await_streams(
        ingest.start_turbulence_ingest(
            spark,
            f"{input_dir}/pirep_polls.parquet",
            output_dir,
            topic=turbulence_topic,
        )
    )
    await_streams(
        processor.start_hazard_processor(
            spark, telemetry_topic, turbulence_topic, output_dir
        )
    )

    assert column(
        processor.enriched_positions(spark, output_dir).read(), "active_hazards"
    ) == [[], ["SEV"]]
    assert spark.read.parquet(f"{output_dir}/flights").count() == 2


def test_running_stream_picks_up_new_advisories(spark, tmp_path, output_dir):
    def append_record(table, record):
        write_file(tmp_path / "next.parquet", table, [record])
        (tmp_path / table).mkdir(exist_ok=True)
        (tmp_path / "next.parquet").rename(
            tmp_path / table / f"{record['seq']}.parquet"
        )

    area = rectangle(-101, 39, -99, 41)
    append_record("advisories", advisory(1, area))
    append_record("flights", flight(2))
    flights_dir = str(tmp_path / "flights")
    advisories_dir = str(tmp_path / "advisories")
    query = processor.start_advisory_enrichment(
        spark, flights_dir, output_dir, advisories_dir, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_record("flights", flight(3))
        query.processAllAvailable()
        append_record("advisories", advisory(4, area, hazard="ICE"))
        append_record("flights", flight(5))
        query.processAllAvailable()
    finally:
        query.stop()

    labels = column(
        processor.advised_positions(spark, output_dir).read(), "advisory_types"
    )
    assert labels == ["TURB", "TURB", "ICE,TURB"]


def test_source_options_limit_micro_batch_size(spark, tmp_path, output_dir):
    for seq in range(3):
        write_file(
            tmp_path / "topic" / f"{seq}.parquet",
            "telemetry_messages",
            [message(flight(seq))],
        )
    await_streams(
        ingest.start_topic_archive(
            spark, f"{tmp_path}/topic?maxFilesPerTrigger=1", output_dir
        )
    )
    assert sorted(column(spark.read.parquet(f"{output_dir}/messages"), "batch")) == [
        0,
        1,
        2,
    ]


def test_zone_table_stores_corner_coordinates(spark, tables, output_dir):
    payload = json.dumps({"latitude": 40, "longitude": -100})
    streams.hazard_zone_stream(
        spark, tables(turbulence_messages=[{"seq": 1, "value": payload}]), output_dir
    )
    corners = spark.read.parquet(f"{output_dir}/current_zones").first().corners
    assert corners == [(-100.5, 39.5), (-99.5, 39.5), (-99.5, 40.5), (-100.5, 40.5)]


@pytest.mark.parametrize("name", ["aircraft_state_merge", "hazard_zone_merge"])
def test_interrupted_merge_retry_is_idempotent(
    spark, data_dir, output_dir, monkeypatch, name
):
    original_upsert = KeyedTable.upsert

    def fail_on_second_upsert(table, df, version):
        if version == 0:
            return original_upsert(table, df, version)
        attempt_dir = Path(table.path, "_attempt-stopped")
        attempt_dir.mkdir(parents=True)
        (attempt_dir / "part-0.parquet").write_text("half a file, made up for the test")
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_second_upsert)
        JOBS[name](spark, data_dir, output_dir)

    for _ in range(2):
        assert_same_rows(
            JOBS[name](spark, data_dir, output_dir).toArrow(),
            run_sql(data_dir, get_job_sql(name)),
        )


def test_daily_catalog_merges_match_full_load(spark, data_dir, output_dir):
    for day in ["2024-01-02", "2023-12-31", "2024-01-01", "2023-12-31"]:
        catalog_df = maintenance.advisory_catalog_merge(
            spark, data_dir, output_dir, day
        )
    assert_same_rows(
        catalog_df.toArrow(), run_sql(data_dir, get_job_sql("advisory_catalog_merge"))
    )
    assert spark.read.parquet(f"{output_dir}/advisory_catalog/version=3").isEmpty()


def test_rerun_replaces_only_affected_day_partitions(spark, tables, output_dir):
    initial_dir = tables(
        flights=[flight(1), flight(2, at=86400), flight(3, at=86401, icao24="other")]
    )
    rerun_dir = tables(flights=[flight(4, at=86400)])
    for input_dir in (initial_dir, rerun_dir):
        previous_files = list_files_with_mtimes(output_dir)
        compacted_df = maintenance.flights_compaction(spark, input_dir, output_dir)
        estimates_df = traffic.estimate_distinct_aircraft(spark, input_dir, output_dir)
    assert sorted(compacted_df.select("seq", "ingest_day").collect()) == [
        (1, "2024-01-01"),
        (4, "2024-01-02"),
    ]
    assert estimates_df.filter("level = 'total'").select(
        "positions", "aircraft"
    ).collect() == [(2, 1)]
    assert column(spark.read.parquet(f"{output_dir}/compacted_flights"), "seq") == [
        1,
        4,
    ]
    partitions = sorted(
        path.name for path in Path(output_dir, "compacted_flights").glob("[!_]*")
    )
    assert partitions == ["ingest_day=2024-01-01", "ingest_day=2024-01-02"]
    assert previous_files < list_files_with_mtimes(output_dir)


@pytest.mark.parametrize(
    "name, options, failing_table",
    [
        ("flight_ingest", {"load_id": "2024-01-01"}, "/poll_counts/"),
        ("advisory_ingest", {"load_id": "2024-01-01"}, "/gairmet/"),
        ("polls_to_hazards", {}, "/poll_counts/"),
        ("polls_to_hazards", {}, "/output/_attempt"),
        ("polls_to_history", {}, "/history/"),
    ],
)
def test_load_retry_does_not_duplicate_rows(
    spark, data_dir, output_dir, monkeypatch, name, options, failing_table
):
    original_write = DataFrameWriter.parquet

    def write_and_crash(writer, path):
        original_write(writer, path)
        if failing_table in path:
            raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        JOBS[name](spark, data_dir, output_dir, **options)

    retried_df = JOBS[name](spark, data_dir, output_dir, **options)
    assert_same_rows(retried_df.toArrow(), run_sql(data_dir, get_job_sql(name)))


def test_polls_to_hazards_rerun_appends_new_polls(spark, tables, output_dir):
    pirep = {"turb": 1, "turb_int": "SEV", "geometry": {"coordinates": [-100, 40]}}
    polls = [make_poll(poll_id, {"states": [vector(flight(0))]}) for poll_id in (1, 2)]
    for input_dir in (
        tables(state_polls=polls[:1]),
        tables(state_polls=polls, pirep_polls=[make_poll(1, [pirep], at=15)]),
    ):
        labelled_df = JOBS["polls_to_hazards"](spark, input_dir, output_dir)
    assert column(labelled_df, "active_hazards", "poll_id") == ["", "SEV"]


def test_publish_retry_does_not_deliver_duplicates(
    spark, tables, output_dir, monkeypatch
):
    publish = partial(
        JOBS["telemetry_publish"],
        spark,
        tables(flights=[flight(1)]),
        output_dir,
        load_id="monday",
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(
            sinks, "rename", Mock(side_effect=RuntimeError("simulated crash"))
        )
        publish()
    publish()

    await_streams(
        ingest.start_topic_archive(
            spark, f"{output_dir}/telemetry_messages", output_dir
        )
    )

    assert list(Path(output_dir, "telemetry_messages").glob("_attempt-*/*.parquet"))
    assert column(ingest.open_message_archive(spark, output_dir).read(), "seq") == [1]


def test_loads_are_deduplicated_by_load_id(spark, tables, output_dir):
    publish = partial(
        JOBS["telemetry_publish"], spark, tables(flights=[flight(1)]), output_dir
    )

    assert [
        publish(load_id=load_id).count()
        for load_id in ("monday", "monday", "tuesday", None)
    ] == [1, 1, 2, 3]
    with pytest.raises(ValueError, match="a load is named"):
        publish(load_id="../monday")


@pytest.mark.parametrize("first, second", [(3, 2), (2, 1), (1, 2)])
def test_replay_resumes_when_batch_count_changes(
    spark, tmp_path, output_dir, first, second
):
    def append_and_process(seqs, num_batches):
        path = tmp_path / "telemetry_messages.parquet" / f"{seqs[0]}.parquet"
        write_file(path, "telemetry_messages", [message(flight(seq)) for seq in seqs])
        return column(
            streams.read_telemetry_stream(
                spark, str(tmp_path), output_dir, num_batches
            ),
            "seq",
        )

    assert append_and_process(range(6), first) == list(range(6))
    assert append_and_process(range(6, 20), second) == list(range(20))
