"""Streaming feed ingestion. The ``polls`` arguments are landing directories for feed responses."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyhazard.operators.feeds import ADVISORY_FEEDS
from skyhazard.schemas import POLL
from skyhazard.sources.loaders import (
    DatabaseConfig,
    FeedLoader,
    create_advisory_loader,
    create_flight_loader,
    create_report_loader,
)
from skyhazard.sources.sinks import AppendTable
from skyhazard.sources.tables import stream_repartitioned
from skyhazard.sources.topics import TOPIC_MESSAGE, open_topic
from skyhazard.streaming.runner import start_stream


def start_flight_ingest(
    spark: SparkSession,
    polls: str,
    output_dir: str,
    interval: str | None = None,
    jdbc_url: str | None = None,
    topic: str | None = None,
    box: str | None = None,
    jdbc_properties: str | None = None,
) -> StreamingQuery:
    """Append state vectors to the flight table as responses land, and publish them if a ``topic`` is given.

    See ``flight_ingest`` for ``box`` and the database options.
    """
    loader = create_flight_loader(
        spark, output_dir, DatabaseConfig(jdbc_url, jdbc_properties), topic, box
    )
    return _start_loader(spark, polls, loader, interval)


def start_turbulence_ingest(
    spark: SparkSession,
    polls: str,
    output_dir: str,
    interval: str | None = None,
    topic: str | None = None,
    box: str | None = None,
    max_age_s: float | None = None,
) -> StreamingQuery:
    """Publish turbulence reports as responses land, with the same optional filters as ``turbulence_ingest``."""
    return _start_loader(
        spark,
        polls,
        create_report_loader(spark, output_dir, topic, box, max_age_s),
        interval,
    )


def start_advisory_ingest(
    spark: SparkSession,
    isigmet_polls: str,
    gairmet_polls: str,
    output_dir: str,
    interval: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: str | None = None,
    json_type: str | None = None,
) -> list[StreamingQuery]:
    """Append both advisory feeds to their tables as responses land, using one streaming query per feed.

    See ``advisory_ingest`` for the database options.
    """
    db_config = DatabaseConfig(jdbc_url, jdbc_properties, json_type)
    return [
        _start_loader(
            spark,
            polls,
            create_advisory_loader(spark, feed, output_dir, db_config),
            interval,
        )
        for feed, polls in zip(ADVISORY_FEEDS, (isigmet_polls, gairmet_polls))
    ]


def open_message_archive(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of archived messages."""
    return AppendTable(spark, f"{output_dir}/messages", TOPIC_MESSAGE)


def start_topic_archive(
    spark: SparkSession,
    topic: str,
    output_dir: str,
    interval: str | None = None,
    start_at: str = "earliest",
) -> StreamingQuery:
    """Archive a topic's messages to a table so they can be replayed after the broker's retention period."""
    messages = open_topic(spark, topic).stream(
        start_at, f"{output_dir}/bookmarks/archive"
    )
    return start_stream(
        messages,
        open_message_archive(spark, output_dir).append,
        output_dir,
        "archive",
        interval,
    )


def _start_loader(
    spark: SparkSession, polls: str, loader: FeedLoader, interval: str | None
) -> StreamingQuery:
    return start_stream(
        stream_repartitioned(spark, polls, POLL),
        loader.load,
        loader.output_dir,
        loader.feed.table,
        interval,
    )
