"""Data quality jobs: feed monitoring, rejected records and data loss caused by the ingest rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.intensity import extract_intensity
from skyhazard.operators.advisory_feeds import validate_advisories
from skyhazard.operators.feed_health import diff_snapshots, find_outages, profile_keys
from skyhazard.operators.feeds import (
    ADVISORY_FEEDS,
    FEEDS,
    ISIGMET,
    PIREP,
    STATE,
    count_items_per_poll,
    item,
    explode_items,
)
from skyhazard.operators.keys import union_all
from skyhazard.operators.messages import dead_letters, decode_flights, decode_turbulence
from skyhazard.operators.pilot_reports import UNKNOWN, audit_filter, decode_pirep_polls
from skyhazard.operators.reports import deduplicate_reports
from skyhazard.operators.state_vectors import decode_state_polls
from skyhazard.operators.summaries import find_frequent_addresses, latency_quantiles
from skyhazard.operators.zones import find_zone_id_collisions
from skyhazard.sources.tables import read_repartitioned, read_table, write_table
from skyhazard.sources.workspace import materialize, resolve_output_dir


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and the received and accepted item counts for every poll of every feed."""
    polls = {feed: read_repartitioned(spark, data_dir, feed.table) for feed in FEEDS}
    decoded = [
        decode_state_polls(polls[STATE]),
        decode_pirep_polls(polls[PIREP]),
        *(
            validate_advisories(explode_items(polls[feed], feed))
            for feed in ADVISORY_FEEDS
        ),
    ]
    return union_all(count_items_per_poll(df) for df in decoded).drop("fetched_at")


def state_vector_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return state vectors that fail validation and quarantine their payloads for repair and replay."""
    columns = ["poll_id", "item_index", "reason", "bad_slot", "slot_count"]
    rejects = decode_state_polls(
        read_repartitioned(spark, data_dir, STATE.table)
    ).filter(F.isnotnull("reason"))
    path = f"{resolve_output_dir(spark, output_dir)}/quarantine/state_vectors"
    return write_table(
        rejects.select(*columns, item().json.alias("payload")), path
    ).select(*columns)


def message_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages from both topics that the live processor rejects to a dead-letter table, with reasons."""
    telemetry = decode_flights(
        read_repartitioned(spark, data_dir, "telemetry_messages"), columns=()
    )
    turbulence = decode_turbulence(
        read_repartitioned(spark, data_dir, "turbulence_messages"), columns=()
    )
    rejects = dead_letters(telemetry).unionByName(dead_letters(turbulence))
    return write_table(rejects, f"{resolve_output_dir(spark, output_dir)}/dead_letters")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three polling intervals in which a poller got no valid response from a feed."""
    return find_outages(
        {feed: read_repartitioned(spark, data_dir, feed.table) for feed in FEEDS}
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the schemaless weather feeds to detect schema drift."""
    return profile_keys(
        {
            feed: read_repartitioned(spark, data_dir, feed.table)
            for feed in (PIREP, *ADVISORY_FEEDS)
        }
    )


def advisory_feed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the advisories issued and withdrawn in each snapshot of the international advisory feed.

    The changed advisories are written to the ``advisory_changes`` table.
    """
    snapshot_diffs = materialize(
        diff_snapshots(read_repartitioned(spark, data_dir, ISIGMET.table), ISIGMET)
    )
    change_types = ["issued", "withdrawn"]
    unpivoted = snapshot_diffs.unpivot(
        ["poll_id", "poller_id", "fetched_at"], change_types, "change", "advisory"
    )
    changes = unpivoted.withColumn("advisory", F.explode("advisory"))
    write_table(changes, f"{resolve_output_dir(spark, output_dir)}/advisory_changes")
    return snapshot_diffs.withColumns(
        {name: F.size(name).cast("bigint") for name in change_types}
    ).drop("fetched_at")


def turbulence_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss in turbulence ingest caused by its key mismatch and its (0, 0) default position."""
    return audit_filter(read_repartitioned(spark, data_dir, PIREP.table))


def zone_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs shared by reports from different locations, where one hazard silently overwrites another."""
    return find_zone_id_collisions(read_table(spark, data_dir, "turbulence_reports"))


def report_intensity_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract intensity from the raw text of reports whose stored intensity is Unknown or null."""
    intensity = F.col("turbulence_intensity")
    unknown_reports = read_table(spark, data_dir, "turbulence_reports").filter(
        intensity.isNull() | (intensity == UNKNOWN)
    )
    return deduplicate_reports(unknown_reports).select(
        "report_id",
        intensity.alias("stored_intensity"),
        extract_intensity().alias("recovered_intensity"),
    )


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency quantiles for positions and pilot reports, measured at first ingestion."""
    reports = deduplicate_reports(read_table(spark, data_dir, "turbulence_reports"))
    return latency_quantiles(read_table(spark, data_dir, "flights"), reports)


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter transponder addresses in each hour using fixed-size sketches."""
    return find_frequent_addresses(read_table(spark, data_dir, "flights"))
