"""Streaming jobs that process all available input in a data directory and return their output tables.

A backlog is processed in micro-batches of bounded size. When rerun with the same output directory, a job resumes
from its checkpoint and processes only new files. ``instalments`` simulates a live run by delivering the history
in that many increments, restarting the query after each. The number of increments does not affect the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import box_from_columns
from skyhazard.operators.enrichment import flatten_labels
from skyhazard.operators.feeds import ADVISORY_FEEDS, GAIRMET, ISIGMET, PIREP, STATE
from skyhazard.operators.keys import union_all
from skyhazard.operators.pilot_reports import UNKNOWN
from skyhazard.schemas import TOPIC_POSITION
from skyhazard.sources.loaders import (
    create_advisory_loader,
    create_flight_loader,
    decode_published_reports,
    create_report_loader,
)
from skyhazard.sources.tables import table_path
from skyhazard.sources.workspace import resolve_output_dir
from skyhazard.streaming import (
    alerts,
    current_state,
    ingest,
    processor,
    reports,
    traffic,
    witnesses,
)
from skyhazard.streaming.runner import CatchUpRunner

_FLIGHTS = "flights"
_REPORTS = "turbulence_reports"
_TELEMETRY = "telemetry_messages"
_TURBULENCE = "turbulence_messages"


def flight_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Ingest responses into the flight table as they arrive, and summarise the stored rows per poll."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        ingest.start_flight_ingest, STATE.table
    )
    flights = create_flight_loader(spark, output_dir).records.read()
    return flights.groupBy("poll_id").agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_if(F.isnotnull("latitude") & F.isnotnull("longitude")).alias(
            "with_position"
        ),
        F.max("last_contact").alias("newest_contact"),
    )


def turbulence_publish_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Publish turbulence reports as responses arrive, and summarise the published messages per poll."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        ingest.start_turbulence_ingest, PIREP.table
    )
    published_reports = decode_published_reports(
        create_report_loader(spark, output_dir).records.read()
    )
    return published_reports.groupBy("poll_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("turbulence_intensity") == UNKNOWN).alias("unknown_intensity"),
        F.count_if((F.col("latitude") == 0) & (F.col("longitude") == 0)).alias(
            "at_origin"
        ),
    )


def advisory_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Ingest responses into both advisory tables as they arrive, and summarise them by source and hazard type."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        ingest.start_advisory_ingest, ISIGMET.table, GAIRMET.table
    )
    advisories = union_all(
        create_advisory_loader(spark, feed, output_dir).records.read()
        for feed in ADVISORY_FEEDS
    )
    return advisories.groupBy("source", "type").agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def read_telemetry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Stream the telemetry topic into an archive table."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        ingest.start_topic_archive, _TELEMETRY
    )
    return ingest.open_message_archive(spark, output_dir).read().select("seq", "value")


def read_turbulence_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Stream the turbulence topic into an archive table."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        ingest.start_topic_archive, _TURBULENCE
    )
    return ingest.open_message_archive(spark, output_dir).read().select("seq", "value")


def aircraft_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Maintain the latest state of each aircraft, by arrival order, from the telemetry topic."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        current_state.start_aircraft_tracker, _TELEMETRY
    )
    return current_state.current_aircraft(spark, output_dir).read()


def hazard_zone_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Maintain the table of current turbulence zones from the turbulence topic."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        current_state.start_zone_tracker, _TURBULENCE
    )
    zones = current_state.current_zones(spark, output_dir).read()
    return zones.select(
        "zone_id",
        "hazard_type",
        *box_from_columns(),
        "first_seq",
        "last_seq",
        "messages"
    )


def hazard_enrichment_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Run the stream processor over both topics, labelling each position with the zones known when it arrived."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        processor.start_hazard_processor, _TELEMETRY, _TURBULENCE
    )
    return flatten_labels(
        processor.enriched_positions(spark, output_dir)
        .read()
        .drop(*TOPIC_POSITION.names)
    )


def hazard_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Emit one alert when an aircraft enters turbulence zones and one when it is clear of all of them."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        alerts.start_hazard_alerts, _FLIGHTS, _REPORTS
    )
    return alerts.hazard_alerts(spark, output_dir).read()


def advisory_enrichment_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Enrich streaming positions with the stored weather advisories whose polygons contain them."""
    start_query = partial(
        processor.start_advisory_enrichment,
        advisories=table_path(data_dir, "advisories"),
    )
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(start_query, _FLIGHTS)
    return processor.advised_positions(spark, output_dir).read()


def report_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Deduplicate pilot reports, which polling delivers up to 30 times each."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        reports.start_report_dedup, _REPORTS
    )
    return reports.unique_reports(spark, output_dir).read()


def turbulence_hotspot_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
    min_rough: int = 3,
) -> DataFrame:
    """Find grid cells with at least ``min_rough`` moderate-or-greater reports in a one-hour sliding window."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        reports.start_hotspot_counts, _REPORTS
    )
    return (
        reports.report_windows(spark, output_dir)
        .read()
        .filter(F.col("rough_reports") >= min_rough)
    )


def report_witness_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """List the aircraft near each moderate-or-greater report within ten minutes before or after its ingestion."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        witnesses.start_witness_search, _FLIGHTS, _REPORTS
    )
    return witnesses.witnesses(spark, output_dir).read()


def traffic_density_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Aggregate airborne traffic by five-minute window and one-degree cell, updating as late positions arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        traffic.start_traffic_density, _FLIGHTS
    )
    return traffic.traffic_density(spark, output_dir).read()


def signal_loss_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Detect airborne aircraft that lose contact for over ten minutes, and report when contact resumes."""
    output_dir = resolve_output_dir(spark, output_dir)
    CatchUpRunner(spark, data_dir, output_dir, instalments).run(
        traffic.start_signal_watch, _FLIGHTS
    )
    signal_losses = traffic.detect_signal_losses(
        traffic.silences(spark, output_dir).read()
    )
    return signal_losses.select(
        "icao24", "lost_at", "resumed_at", "latitude", "longitude", "baro_altitude"
    )
