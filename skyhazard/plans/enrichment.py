"""Batch hazard enrichment: point-in-time joins of positions to the turbulence zones known when they arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.operators.advisories import advisory_outlines
from skyhazard.operators.aircraft import project_aircraft_state
from skyhazard.operators.debrief import summarize_leg_hazards
from skyhazard.operators.enrichment import enrich_flights_with_hazards, flatten_labels
from skyhazard.operators.zones import (
    HALF_WIDTH,
    message_zone_updates,
    has_finite_coordinates,
    zone_updates,
    build_zone_versions,
)
from skyhazard.session import run_concurrently
from skyhazard.sources.loaders import (
    FeedLoader,
    create_flight_loader,
    load_concurrently,
    decode_published_reports,
    create_report_loader,
)
from skyhazard.sources.tables import (
    read_repartitioned,
    read_table,
    replace_table,
    write_table,
)
from skyhazard.sources.workspace import materialize, resolve_output_dir


def hazard_enrichment_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """Replay stored history to label each position as the live processor would have.

    Writes ``enriched_positions``, with the labels as an array, and quarantines reports without finite coordinates.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    reports = read_table(spark, data_dir, "turbulence_reports")
    states = project_aircraft_state(read_table(spark, data_dir, "flights"))
    enriched = enrich_flights_with_hazards(
        states, build_zone_versions(zone_updates(reports), half_width)
    )
    quarantined_reports = reports.filter(~has_finite_coordinates()).withColumn(
        "reason", F.lit("no_position")
    )
    written_positions, _ = run_concurrently(
        spark,
        lambda: write_table(enriched, f"{output_dir}/enriched_positions"),
        lambda: write_table(
            quarantined_reports, f"{output_dir}/quarantine/turbulence_reports"
        ),
    )
    return flatten_labels(written_positions)


def polls_to_hazards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """Run flight ingestion, turbulence ingestion and enrichment end to end, from responses to labelled positions.

    Records are ordered by fetch time; a position is not matched to a report with the same timestamp.
    Rerunning with the same output directory ingests only the missing polls and relabels all positions.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def ingest_feed(loader: FeedLoader) -> DataFrame:
        load_concurrently(
            [loader],
            [read_repartitioned(spark, data_dir, loader.feed.table)],
            only_new=True,
        )
        return loader.records.read()

    flights, reports = run_concurrently(
        spark,
        lambda: ingest_feed(create_flight_loader(spark, output_dir)),
        lambda: materialize(
            decode_published_reports(
                ingest_feed(create_report_loader(spark, output_dir))
            ).drop("raw_text")
        ),
    )
    key_columns = ("poll_id", "item_index")
    valid_reports = reports.filter(F.isnotnull("latitude") & F.isnotnull("longitude"))
    versions = build_zone_versions(
        message_zone_updates(valid_reports),
        half_width,
        arrival=("ingestion_timestamp", *key_columns),
    )
    enriched = enrich_flights_with_hazards(
        project_aircraft_state(flights, key_columns),
        versions,
        "last_contact",
        key_columns,
    )
    return flatten_labels(replace_table(enriched, f"{output_dir}/enriched_positions"))


def hazard_zone_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """Write the versioned zone table, which supports point-in-time lookups by arrival sequence."""
    versions = build_zone_versions(
        zone_updates(read_table(spark, data_dir, "turbulence_reports")), half_width
    )
    return write_table(
        versions.drop("first_set"),
        f"{resolve_output_dir(spark, output_dir)}/zone_history",
    )


def flight_hazard_debrief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the zones and advisories each flight leg entered, the time in each and its most severe hazard."""
    versions = build_zone_versions(
        zone_updates(read_table(spark, data_dir, "turbulence_reports"))
    )
    outlines = advisory_outlines(read_table(spark, data_dir, "advisories"))
    return summarize_leg_hazards(
        read_table(spark, data_dir, "flights"), versions, outlines
    )
