"""Batch ingest: load raw feed responses and stored flights into tables and topics.

Every run appends. A run with a ``load_id``, such as its date, can be retried with the same ID: the retry writes
only the Parquet tables that the failed attempt did not commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.json_values import encode_record
from skyhazard.functions.times import HOUR_S
from skyhazard.operators.advisory_feeds import explode_ring_vertices
from skyhazard.operators.arrivals import assign_sequence_numbers, poll_offsets
from skyhazard.operators.feeds import ADVISORY_FEEDS
from skyhazard.operators.filters import filter_bbox, filter_report_age
from skyhazard.operators.keys import union_all
from skyhazard.schemas import FLIGHT, INPUT_TABLES, POLL_ITEM
from skyhazard.sources.loaders import (
    DatabaseConfig,
    FeedLoader,
    create_advisory_loader,
    create_flight_loader,
    load_concurrently,
    decode_published_reports,
    create_report_loader,
)
from skyhazard.sources.tables import (
    read_repartitioned,
    read_table,
    replace_table,
    table_path,
)
from skyhazard.sources.topics import open_topic
from skyhazard.sources.workspace import resolve_output_dir


def flight_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
    load_id: str | None = None,
    box: str | None = None,
    jdbc_properties: str | None = None,
) -> DataFrame:
    """Append landed state vectors to the flight table and return the table.

    Duplicates are kept. Invalid vectors are quarantined without affecting the rest of the poll. If ``box`` is set
    (``south,west,north,east``), only vectors inside that bounding box are stored. If ``jdbc_url`` is set, the table
    is stored in a database, and ``jdbc_properties`` can point to a file of connection properties such as
    ``user=...`` and ``password=...``.
    """
    loader = create_flight_loader(
        spark,
        resolve_output_dir(spark, output_dir),
        DatabaseConfig(jdbc_url, jdbc_properties),
        box=box,
    )
    return _run_loaders(spark, data_dir, [loader], load_id)


def turbulence_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    load_id: str | None = None,
    box: str | None = None,
    max_age_s: float | None = None,
) -> DataFrame:
    """Publish landed pilot reports of turbulence as JSON messages and return the topic's decoded contents.

    ``box`` (``south,west,north,east``) filters reports by bounding box, and ``max_age_s`` by age at fetch time.
    """
    loader = create_report_loader(
        spark, resolve_output_dir(spark, output_dir), topic, box, max_age_s
    )
    return decode_published_reports(_run_loaders(spark, data_dir, [loader], load_id))


def advisory_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
    load_id: str | None = None,
    jdbc_properties: str | None = None,
    json_type: str | None = None,
) -> DataFrame:
    """Append each advisory feed, with polygons, to its own table and return the union of both tables.

    Database options are the same as for ``flight_ingest``. In PostgreSQL, ``json_type`` (e.g. JSONB) sets the type
    of the ``geometry`` and ``properties`` columns in new tables.
    """
    output_dir, db_config = resolve_output_dir(spark, output_dir), DatabaseConfig(
        jdbc_url, jdbc_properties, json_type
    )
    loaders = [
        create_advisory_loader(spark, feed, output_dir, db_config)
        for feed in ADVISORY_FEEDS
    ]
    return _run_loaders(spark, data_dir, loaders, load_id)


def polls_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_seq: int = 0,
) -> DataFrame:
    """Ingest all four feeds into the ``history`` directory, which the analytics jobs can use as input.

    The ``flights``, ``turbulence_reports`` and ``advisories`` tables share one arrival sequence starting at
    ``first_seq``. Returns the source feed and poll item of each ``seq``. Rerunning with the same output directory
    ingests only the missing polls and rebuilds the history.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    flight_loader = create_flight_loader(spark, output_dir)
    report_loader = create_report_loader(spark, output_dir)
    advisory_loaders = [
        create_advisory_loader(spark, feed, output_dir) for feed in ADVISORY_FEEDS
    ]
    loaders = [flight_loader, report_loader, *advisory_loaders]
    load_concurrently(
        loaders,
        [read_repartitioned(spark, data_dir, loader.feed.table) for loader in loaders],
        only_new=True,
    )
    offsets = poll_offsets(
        union_all(loader.poll_counts(spark).read() for loader in loaders), first_seq
    )

    tables = {
        "flights": assign_sequence_numbers(
            flight_loader.records.read(), offsets, flight_loader.feed
        ),
        "turbulence_reports": assign_sequence_numbers(
            decode_published_reports(report_loader.records.read()),
            offsets,
            report_loader.feed,
        ),
        "advisories": union_all(
            assign_sequence_numbers(loader.records.read(), offsets, loader.feed)
            for loader in advisory_loaders
        ),
    }
    for name, df in tables.items():
        replace_table(
            df.select(*INPUT_TABLES[name].names),
            table_path(f"{output_dir}/history", name),
        )
    return union_all(
        df.select("seq", "feed", *POLL_ITEM.names) for df in tables.values()
    )


def telemetry_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Publish stored flights as telemetry messages for the live processor.

    Returns each message in the topic with selected decoded fields, its key count and its null count.
    """
    sink = open_topic(
        spark, topic or f"{resolve_output_dir(spark, output_dir)}/telemetry_messages"
    )
    sink.append(
        read_repartitioned(spark, data_dir, "flights").select(
            "seq", encode_record(FLIGHT).alias("value")
        ),
        load_id,
    )

    output_fields = (
        "icao24",
        "origin_country",
        "latitude",
        "longitude",
        "ingestion_timestamp",
    )
    decoded = sink.read().withColumns(
        {
            "flight": F.from_json("value", FLIGHT),
            "key_count": F.size(F.json_object_keys("value")),
        }
    )
    non_null_count = sum(
        F.isnotnull(f"flight.{name}").cast("int") for name in FLIGHT.names
    )
    null_count = (F.col("key_count") - non_null_count).alias("null_count")
    return decoded.select(
        "seq",
        "value",
        *(f"flight.{name}" for name in output_fields),
        "key_count",
        null_count,
    )


def advisory_ring_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both text encodings of advisory polygon rings into ordered vertices."""
    return union_all(
        explode_ring_vertices(read_repartitioned(spark, data_dir, feed.table), feed)
        for feed in ADVISORY_FEEDS
    )


def flights_in_box(
    spark: SparkSession,
    data_dir: str,
    south: float = 24.396308,
    west: float = -124.848974,
    north: float = 49.384358,
    east: float = -66.885444,
) -> DataFrame:
    """Filter stored flights by bounding box (default: the contiguous United States)."""
    in_bbox = filter_bbox(
        read_table(spark, data_dir, "flights"),
        south=south,
        west=west,
        north=north,
        east=east,
    )
    return in_bbox.select(
        "seq",
        "icao24",
        "callsign",
        "time_position",
        "latitude",
        "longitude",
        "baro_altitude",
    )


def recent_reports_in_box(
    spark: SparkSession,
    data_dir: str,
    south: float = 45.83,
    west: float = 5.99,
    north: float = 47.80,
    east: float = 10.49,
    max_age_s: float = HOUR_S,
) -> DataFrame:
    """Filter pilot reports by bounding box (default: Switzerland) and by age at fetch time."""
    reports = read_table(spark, data_dir, "turbulence_reports")
    in_bbox = filter_bbox(reports, south=south, west=west, north=north, east=east)
    return filter_report_age(in_bbox, max_age_s).select(
        "seq",
        "observed_at",
        "age_s",
        "latitude",
        "longitude",
        "turbulence_intensity",
        "turbulence_type",
    )


def _run_loaders(
    spark: SparkSession, data_dir: str, loaders: list[FeedLoader], load_id: str | None
) -> DataFrame:
    load_concurrently(
        loaders,
        [read_repartitioned(spark, data_dir, loader.feed.table) for loader in loaders],
        load_id,
    )
    return union_all(loader.records.read() for loader in loaders)
