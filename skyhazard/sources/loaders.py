"""Loaders that write a feed's polls to its table or topic, shared by batch and streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyhazard.functions.json_values import encode_record
from skyhazard.operators.advisory_feeds import decode_advisory_polls
from skyhazard.operators.feeds import (
    PIREP,
    POLL_COUNT_SCHEMA,
    QUARANTINE_SCHEMA,
    STATE,
    Feed,
    count_items_per_poll,
    with_rejected_payloads,
)
from skyhazard.operators.filters import passes_filters
from skyhazard.operators.pilot_reports import decode_pirep_polls
from skyhazard.operators.state_vectors import decode_state_polls
from skyhazard.schemas import (
    ADVISORY,
    FLIGHT,
    INT,
    LONG,
    POLL_ITEM,
    REPORT,
    concat_schemas,
    make_schema,
)
from skyhazard.session import run_concurrently
from skyhazard.sources.sinks import AppendTable, BatchId, JdbcTable, Sink
from skyhazard.sources.topics import TOPIC_MESSAGE, open_topic
from skyhazard.sources.workspace import cached

STORED_FLIGHT = concat_schemas(POLL_ITEM, FLIGHT)
POLLED_MESSAGE = concat_schemas(TOPIC_MESSAGE, POLL_ITEM)
STORED_ADVISORY = concat_schemas(
    make_schema(source=ADVISORY["source"].dataType),
    POLL_ITEM,
    StructType([field for field in ADVISORY if field.name != "source"]),
    make_schema(vertex_count=INT),
)

_JSON_COLUMNS = ("geometry", "properties")


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC settings. If ``url`` is set, tables are written to the database instead of the output directory.

    ``properties_file`` holds lines such as ``user=...`` and ``password=...`` to keep credentials off the command line.
    ``json_type``, such as ``JSONB``, is the PostgreSQL type of JSON columns in a new table; the default is text.
    """

    url: str | None = None
    properties_file: str | None = None
    json_type: str | None = None

    def table(
        self, spark: SparkSession, output_dir: str, name: str, schema: StructType
    ) -> Sink:
        """Return the sink for the named table: JDBC if ``url`` is set, otherwise Parquet."""
        if not self.url:
            return AppendTable(spark, f"{output_dir}/{name}", schema)
        return JdbcTable(
            spark,
            self.url,
            name,
            schema,
            self._json_options(name, schema) | self._properties(),
        )

    def _properties(self) -> dict[str, str]:
        lines = (
            Path(self.properties_file).read_text(encoding="utf-8").splitlines()
            if self.properties_file
            else []
        )
        entries = (
            line.partition("=")
            for line in map(str.strip, lines)
            if line and not line.startswith("#")
        )
        return {key.strip(): value.strip() for key, _, value in entries}

    def _json_options(self, table: str, schema: StructType) -> dict[str, str]:
        json_type = self.json_type
        alter_clauses = [
            f"ALTER {name} TYPE {json_type} USING {name}::{json_type}"
            for name in _JSON_COLUMNS
            if name in schema.names
        ]
        if not (json_type and alter_clauses):
            return {}
        # Spark can only create columns with Spark SQL types, but it appends this option to the CREATE TABLE statement.
        return {
            "createTableOptions": f"; ALTER TABLE {table} {', '.join(alter_clauses)}",
            "stringtype": "unspecified",
        }


@dataclass(frozen=True)
class FeedLoader:
    """Decodes polls once and writes three outputs: accepted records, quarantined records and per-poll counts."""

    feed: Feed
    decode: Callable[[DataFrame], DataFrame]
    schema: StructType
    records: Sink
    output_dir: str

    def load(self, polls: DataFrame, batch_id: BatchId = None) -> None:
        """Load the polls. ``batch_id`` optionally identifies the micro-batch or named load."""
        load_concurrently([self], [polls], batch_id)

    def quarantine(self, spark: SparkSession) -> AppendTable:
        """Return the table of rejected items and malformed responses, with their rejection reasons and payloads."""
        return AppendTable(
            spark, f"{self.output_dir}/quarantine/{self.feed.name}", QUARANTINE_SCHEMA
        )

    def poll_counts(self, spark: SparkSession) -> AppendTable:
        """Return the table of received and accepted item counts per poll."""
        return AppendTable(
            spark, f"{self.output_dir}/poll_counts/{self.feed.name}", POLL_COUNT_SCHEMA
        )

    def decoded(self, polls: DataFrame) -> DataFrame:
        """Decode all poll items and select only the columns required by ``outputs``."""
        columns = dict.fromkeys(
            [
                *self.schema.names,
                *QUARANTINE_SCHEMA.names,
                "fetched_at",
                "outcome",
                "accepted",
            ]
        )
        return with_rejected_payloads(self.decode(polls)).select(*columns)

    def outputs(self, decoded: DataFrame) -> list[tuple[Sink, DataFrame]]:
        """Return a ``(sink, DataFrame)`` pair for each of the three outputs."""
        spark = decoded.sparkSession
        return [
            (self.records, decoded.filter("accepted")),
            (self.quarantine(spark), decoded.filter(F.isnotnull("reason"))),
            (self.poll_counts(spark), count_items_per_poll(decoded)),
        ]


@dataclass(frozen=True)
class PublishingFlightSink:
    """A flight table sink that also publishes each row as telemetry for the live processor."""

    table: Sink
    topic: Sink

    def append(self, rows: DataFrame, batch_id: BatchId = None) -> None:
        """Append the rows to the table, then publish them to the topic."""
        self.table.append(rows, batch_id)
        self.topic.append(_encode_messages(rows, FLIGHT), batch_id)

    def read(self) -> DataFrame:
        """Read the underlying table."""
        return self.table.read()


def load_concurrently(
    loaders: Sequence[FeedLoader],
    poll_dfs: Sequence[DataFrame],
    batch_id: BatchId = None,
    only_new: bool = False,
) -> None:
    """Run each loader on its corresponding polls, executing all writes concurrently.

    With ``only_new``, each sink skips polls that it already contains. This makes the load safe to rerun, either
    after a partial failure or to pick up newly landed polls.
    """
    with ExitStack() as stack:
        writes = []
        for loader, polls in zip(loaders, poll_dfs, strict=True):
            for sink, df in loader.outputs(
                stack.enter_context(cached(loader.decoded(polls)))
            ):
                writes.append(
                    partial(
                        sink.append,
                        _exclude_loaded_polls(sink, df) if only_new else df,
                        batch_id,
                    )
                )
        run_concurrently(poll_dfs[0].sparkSession, *writes)


def create_flight_loader(
    spark: SparkSession,
    output_dir: str,
    database: DatabaseConfig = DatabaseConfig(),
    topic: str | None = None,
    box: str | None = None,
) -> FeedLoader:
    """Create a state vector loader for the ``flights`` table and optional ``topic``, filtered by ``box`` if set."""
    table = database.table(spark, output_dir, "flights", STORED_FLIGHT)
    sink = (
        PublishingFlightSink(table, open_topic(spark, topic, POLLED_MESSAGE))
        if topic
        else table
    )
    predicate = passes_filters(box)
    return FeedLoader(
        STATE,
        lambda polls: _apply_record_filter(decode_state_polls(polls), predicate),
        STORED_FLIGHT,
        sink,
        output_dir,
    )


def create_report_loader(
    spark: SparkSession,
    output_dir: str,
    topic: str | None = None,
    box: str | None = None,
    max_age_s: float | None = None,
) -> FeedLoader:
    """Publishes the reports within any limits to ``topic``, by default ``turbulence_messages`` in the output folder."""
    sink = open_topic(
        spark, topic or f"{output_dir}/turbulence_messages", POLLED_MESSAGE
    )
    predicate = passes_filters(box, max_age_s)

    def build_messages(polls: DataFrame) -> DataFrame:
        return _encode_messages(
            _apply_record_filter(decode_pirep_polls(polls), predicate), REPORT
        )

    return FeedLoader(PIREP, build_messages, POLLED_MESSAGE, sink, output_dir)


def create_advisory_loader(
    spark: SparkSession,
    feed: Feed,
    output_dir: str,
    database: DatabaseConfig = DatabaseConfig(),
) -> FeedLoader:
    """Create a loader that writes an advisory feed to the table of the same name."""
    table = database.table(spark, output_dir, feed.name, STORED_ADVISORY)
    return FeedLoader(
        feed,
        partial(decode_advisory_polls, feed=feed),
        STORED_ADVISORY,
        table,
        output_dir,
    )


def decode_published_reports(messages: DataFrame) -> DataFrame:
    """Decode report messages published via ``create_report_loader``, placing any lineage columns first."""
    lineage_cols = [
        name for name in messages.columns if name not in TOPIC_MESSAGE.names
    ]
    return messages.withColumn("report", F.from_json("value", REPORT)).select(
        *lineage_cols, "report.*"
    )


def _exclude_loaded_polls(sink: Sink, df: DataFrame) -> DataFrame:
    return df.join(sink.read().select("poll_id").distinct(), "poll_id", "left_anti")


def _apply_record_filter(decoded: DataFrame, predicate: Column) -> DataFrame:
    """Mark filtered-out records as not accepted. They are valid, so they count as received and are not quarantined."""
    return decoded.withColumn("accepted", F.col("accepted") & predicate)


def _encode_messages(records: DataFrame, schema: StructType) -> DataFrame:
    seq = F.floor(F.col("ingestion_timestamp") * 1e6)
    topic_position = {
        "lane": F.col("poll_id"),
        "offset": F.col("item_index").cast(LONG),
    }
    return records.withColumns(
        {"seq": seq, "value": encode_record(schema), **topic_position}
    )
