"""Table maintenance: merges and compaction. Each job is safe to rerun with the same output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.numbers import floor_to_multiple
from skyhazard.functions.times import HOUR_S, on_utc_day
from skyhazard.operators.advisories import (
    CATALOG_SCHEMA,
    DEDUP_COLUMNS,
    compute_catalog_upserts,
)
from skyhazard.operators.aircraft import (
    STATE_SOURCES,
    compute_state_upserts,
    track_aircraft_state,
)
from skyhazard.operators.messages import (
    DEAD_LETTER_SCHEMA,
    dead_letters,
    decode_flights,
    decode_turbulence,
    usable,
)
from skyhazard.operators.updates import deduplicate_states
from skyhazard.operators.zones import (
    ZONE_SOURCE_COLUMNS,
    message_zone_updates,
    upsert_hazard_zones,
    diff_zones,
    zone_updates,
)
from skyhazard.schemas import AIRCRAFT_STATE, STRING, ZONE, concat_schemas, make_schema
from skyhazard.session import run_concurrently
from skyhazard.sources.sinks import DailyTable, KeyedTable
from skyhazard.sources.tables import read_repartitioned, read_table
from skyhazard.sources.workspace import cached, resolve_output_dir

# The last merge action applied to a row, or "kept" if no merge has modified it.
_ACTION = make_schema(action=STRING)


def aircraft_state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer telemetry into the aircraft state table, first creating it from stored flights if needed."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = KeyedTable(
        spark,
        f"{output_dir}/aircraft_states",
        concat_schemas(AIRCRAFT_STATE, _ACTION),
        ["icao24"],
    )
    initial_states = track_aircraft_state(read_table(spark, data_dir, "flights"))
    with cached(
        decode_flights(
            read_repartitioned(spark, data_dir, "telemetry_messages"),
            STATE_SOURCES.values(),
        )
    ) as messages:
        _prepare_merge(table, initial_states, messages, output_dir)
        table.upsert(
            compute_state_upserts(table.read(), track_aircraft_state(usable(messages))),
            table.next_version(),
        )
    return table.read()


def hazard_zone_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert turbulence messages into the zone table, first creating it from stored reports if needed."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = KeyedTable(
        spark, f"{output_dir}/zones", concat_schemas(ZONE, _ACTION), ["zone_id"]
    )
    initial_zones = upsert_hazard_zones(
        zone_updates(read_table(spark, data_dir, "turbulence_reports"))
    )
    with cached(
        decode_turbulence(
            read_repartitioned(spark, data_dir, "turbulence_messages"),
            ZONE_SOURCE_COLUMNS,
        )
    ) as messages:
        _prepare_merge(table, initial_zones, messages, output_dir)
        incoming_zones = upsert_hazard_zones(message_zone_updates(usable(messages)))
        table.upsert(diff_zones(table.read(), incoming_zones), table.next_version())
    return table.read()


def advisory_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Upsert stored advisories into a deduplicated catalog, for one UTC ``day`` (YYYY-MM-DD) or for all days."""
    catalog = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/advisory_catalog",
        CATALOG_SCHEMA,
        DEDUP_COLUMNS,
    )
    advisories = read_table(spark, data_dir, "advisories")
    if day is not None:
        advisories = advisories.filter(on_utc_day("ingested_at", day))
    catalog.upsert(
        compute_catalog_upserts(catalog.read(), advisories), catalog.next_version()
    )
    return catalog.read().select(
        "advisory_id", "source", "type", "first_seen", "last_seen", "times_seen"
    )


def flights_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove polling duplicates and rewrite flights partitioned by day. A rerun overwrites the days it covers."""
    states = deduplicate_states(read_table(spark, data_dir, "flights"))
    table = DailyTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/compacted_flights",
        states.schema,
    )
    # Rebalance for even file sizes: large hours are split across tasks and small ones are coalesced.
    table.replace_days(
        states.withColumn(
            "hour", floor_to_multiple("ingestion_timestamp", HOUR_S)
        ).hint("rebalance", "hour")
    )
    time_columns = [
        "time_position",
        "last_contact",
        "ingestion_timestamp",
        "last_ingested_at",
    ]
    return table.read().select("seq", "icao24", *time_columns, "copies", "ingest_day")


def _prepare_merge(
    table: KeyedTable, initial_rows: DataFrame, messages: DataFrame, output_dir: str
) -> None:
    """Quarantine invalid messages idempotently and initialize the target table if it does not exist."""
    dead_letter_table = KeyedTable(
        table.spark,
        f"{output_dir}/quarantine/messages",
        DEAD_LETTER_SCHEMA,
        ["topic", "seq"],
    )
    writes = [
        lambda: dead_letter_table.upsert(
            dead_letters(messages), dead_letter_table.next_version()
        )
    ]
    if table.next_version() == 0:
        writes.append(
            lambda: table.upsert(initial_rows.withColumn("action", F.lit("kept")), 0)
        )
    run_concurrently(table.spark, *writes)
