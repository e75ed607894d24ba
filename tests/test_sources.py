"""Tests for table sources and sinks, topics and the shared working directory.

No broker or database is started, so the Kafka and JDBC tests check the arguments passed to Spark's connectors. The
connection URLs are placeholders.
"""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyhazard.operators.feeds import ISIGMET
from skyhazard.plans import ingest
from skyhazard.schemas import FLIGHT, INT, LONG, STRING, TOPIC_ORDER, make_schema
from skyhazard.sources.loaders import (
    DatabaseConfig,
    create_advisory_loader,
    create_flight_loader,
)
from skyhazard.sources.sinks import AppendTable, KeyedTable, ShardedLog
from skyhazard.sources.tables import read_table, write_table
from skyhazard.sources.topics import open_topic
from skyhazard.sources.workspace import get_shared_dir
from tests.records import T0, flight, make_poll, vector
from tests.support import column

KEY_VALUE_SCHEMA = make_schema(key=STRING, value=LONG)
JDBC_URL = "jdbc:postgresql://db.invalid/air"


def test_append_table_is_idempotent_per_micro_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table [1]"), KEY_VALUE_SCHEMA)
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, None, None):
        table.append(df, batch_id)
    partial_file = tmp_path / "table [1]" / "_attempt-stopped" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("half a file, made up for the test")

    assert (table.read().count(), table.read_batch(1).count()) == (4, 1)
    table.append(df, 2)
    assert table.read().count() == 5
    assert partial_file.exists()


def test_keyed_table_applies_upserts_and_deletes_per_version(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    # A null value is a tombstone that deletes the key.
    changes = [
        {"a": 1, None: 2, "c": None},
        {"a": 3},
        {"b": 4, None: None},
        {"c": 5},
        {},
        {"a": None, None: 6},
        {"b": None},
    ]
    expected_states = [{}]
    for version, change in enumerate(changes):
        table.upsert(
            spark.createDataFrame(list(change.items()), KEY_VALUE_SCHEMA),
            version,
            deleted=F.isnull("value"),
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | change).items()
                if value is not None
            }
        )

    assert [
        dict(table.read(before=version).collect())
        for version in range(len(expected_states))
    ] == expected_states
    scanned_versions = {
        file.split("/")[-2] for file in table.read(before=6).inputFiles()
    }
    assert scanned_versions == {"version=3", "version=4", "version=5"}
    assert table.lookup(
        spark.createDataFrame([(None,), ("a",)], "key string"), before=7
    ).collect() == [(None, 6)]
    with pytest.raises(FileNotFoundError, match="lacks some of its versions"):
        table.read(before=8)


def test_keyed_table_prunes_shards_across_snapshots(spark, output_dir):
    table = KeyedTable(
        spark,
        output_dir,
        make_schema(shard=INT, value=LONG),
        ["shard"],
        snapshot_every=2,
        shard_by="shard",
    )
    for version, change in enumerate(
        [{-1: 1, 5: 2, 6: 3}, {}, {5: 4, 6: None}, {7: 5}]
    ):
        table.upsert(
            spark.createDataFrame(list(change.items()), table.schema),
            version,
            deleted=F.isnull("value"),
        )

    assert dict(table.read().collect()) == {-1: 1, 5: 4, 7: 5}
    assert dict(table.read(shards=[-1, 6]).collect()) == {-1: 1}
    assert {file.split("/")[-2] for file in table.read(shards=[5]).inputFiles()} == {
        "shard=5"
    }
    assert table.read(shards=[]).isEmpty()


def test_sharded_log_appends_idempotently_and_prunes_shards(spark, output_dir):
    log = ShardedLog(spark, output_dir, make_schema(value=LONG, shard=INT))
    for batch_id in (0, 0, 1, 2):
        log.append(
            spark.createDataFrame(
                [(batch_id, shard) for shard in (-1, 5, 6)], log.schema
            ),
            batch_id,
        )

    result_df = log.read([5, 7], before=2)

    assert sorted(result_df.collect()) == [(0, 5), (1, 5)]
    assert {file.split("/")[-3] for file in result_df.inputFiles()} == {"shard=5"}


def test_write_table_fails_if_output_exists(spark, output_dir):
    write_table(spark.range(3), output_dir)
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), output_dir)


def test_kafka_source_assigns_seq_in_arrival_order(spark, monkeypatch):
    kafka_df = spark.createDataFrame(
        [
            (1_704_067_200_001, 0, 7, b"d"),
            (1_704_067_200_000, 256, 2, b"c"),
            (1_704_067_200_000, 0, 8192, "é".encode()),
            (1_704_067_200_000, 0, 8191, None),
        ],
        "millis bigint, partition int, offset bigint, value binary",
    ).withColumn("timestamp", F.timestamp_millis("millis"))
    monkeypatch.setattr(
        DataStreamReader, "load", mock_load := Mock(return_value=kafka_df)
    )

    messages_df = open_topic(
        spark, "kafka://broker.invalid:9092/telemetry?maxOffsetsPerTrigger=50"
    ).stream("latest")

    assert column(messages_df, "value", list(TOPIC_ORDER)) == [None, "é", "c", "d"]
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "telemetry",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }


def test_kafka_messages_are_sent_without_a_key(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((writer._df.columns, options)),
    )

    open_topic(spark, "kafka://broker.invalid:9092/reports").append(
        spark.createDataFrame([(1, "{}")], "seq bigint, value string")
    )

    ((columns, options),) = writes
    assert (columns, options["format"], options["topic"], options["kafka.retries"]) == (
        ["value"],
        "kafka",
        "reports",
        "5",
    )


def test_only_valid_flights_are_written_to_jdbc(spark, tables, output_dir, monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *jdbc_args: writes.append((writer._df.collect(), jdbc_args)),
    )
    data_dir = tables(
        state_polls=[make_poll(1, {"states": [vector(flight(1)), ["too short"]]}, at=0)]
    )

    create_flight_loader(spark, output_dir, DatabaseConfig(JDBC_URL)).load(
        read_table(spark, data_dir, "state_polls")
    )

    (((row,), jdbc_args),) = writes
    assert [row[name] for name in FLIGHT.names] == list(flight(1).values())[1:]
    assert jdbc_args[:3] == (JDBC_URL, "flights", "append")


def test_credentials_and_json_types_are_passed_to_jdbc_writer(
    spark, tables, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write := Mock())
    # Dummy credentials for this test.
    (tmp_path / "login").write_text(
        "# the loader's account\nuser = loader\n\npassword=made=up\n"
    )
    loader = create_advisory_loader(
        spark,
        ISIGMET,
        output_dir,
        DatabaseConfig(JDBC_URL, str(tmp_path / "login"), "JSONB"),
    )

    loader.load(read_table(spark, tables(), ISIGMET.table))

    assert mock_write.call_args.args[3] == {
        "user": "loader",
        "password": "made=up",
        "stringtype": "unspecified",
        "createTableOptions": "; ALTER TABLE isigmet ALTER geometry TYPE JSONB USING geometry::JSONB, "
        "ALTER properties TYPE JSONB USING properties::JSONB",
    }
    assert "made=up" not in repr(loader)


def test_jdbc_read_is_partitioned_by_poll_id(spark, output_dir, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        mock_read := Mock(return_value=spark.createDataFrame([(3, 900)])),
    )
    create_flight_loader(spark, output_dir, DatabaseConfig(JDBC_URL)).records.read()
    assert mock_read.call_args.args == (JDBC_URL, "flights", "poll_id", 3, 900, 4)


def test_ingest_filters_by_bounding_box_and_max_age(spark, tables, output_dir):
    def make_pilot_report(latitude, age_s):
        return {
            "turb": 1,
            "obs_time": T0 - age_s,
            "geometry": {"coordinates": [-100, latitude]},
        }

    states = [
        vector(flight(0, latitude)) for latitude in (39.9, 40.0, 41.0, 41.1, None)
    ]
    pilot_reports = [
        make_pilot_report(40, 3600),
        make_pilot_report(40, 3601),
        make_pilot_report(42, 0),
        make_pilot_report(41, -1),
    ]
    data_dir = tables(
        state_polls=[make_poll(1, {"states": states})],
        pirep_polls=[make_poll(1, pilot_reports, at=0)],
    )

    flights_df = ingest.flight_ingest(spark, data_dir, output_dir, box="40,-101,41,-99")
    reports_df = ingest.turbulence_ingest(
        spark, data_dir, output_dir, box="40,-101,41,-99", max_age_s=3600
    )

    assert [
        column(df, "item_index", "item_index") for df in (flights_df, reports_df)
    ] == [[1, 2], [0]]
    assert spark.read.parquet(f"{output_dir}/poll_counts/state").select(
        "items", "accepted"
    ).collect() == [(5, 2)]
    assert spark.read.parquet(f"{output_dir}/quarantine/state").isEmpty()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
    get_shared_dir(
        session := make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
