"""Streaming enrichment of positions with the zones and advisories known on arrival. Output is append-only."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyhazard.operators.advisories import advisory_outlines
from skyhazard.operators.advisory_joins import label_with_advisories, polygon_spans
from skyhazard.operators.aircraft import (
    STATE_SOURCES,
    project_aircraft_state,
    compute_state_upserts,
    track_aircraft_state,
)
from skyhazard.operators.cell_join import Spans
from skyhazard.operators.enrichment import (
    ENRICHED_SCHEMA,
    PROCESSED_BY,
    enrich_flights_with_hazards,
)
from skyhazard.operators.messages import (
    DEAD_LETTER_SCHEMA,
    dead_letters,
    decode_flights,
    decode_turbulence,
    usable,
)
from skyhazard.operators.zones import (
    HALF_WIDTH,
    ZONE_SOURCE_COLUMNS,
    message_zone_updates,
)
from skyhazard.schemas import (
    AIRCRAFT_STATE,
    ARRIVAL,
    INPUT_TABLES,
    INT,
    LONG,
    STRING,
    TOPIC_ORDER,
    TOPIC_POSITION,
    concat_schemas,
    make_schema,
)
from skyhazard.session import run_concurrently
from skyhazard.sources.sinks import AppendTable, KeyedTable
from skyhazard.sources.tables import stream_folder
from skyhazard.sources.topics import open_topic
from skyhazard.sources.workspace import cached
from skyhazard.streaming.known_zones import ZoneVersionStore
from skyhazard.streaming.ordered import start_ordered_topic
from skyhazard.streaming.runner import await_streams, start_stream

_ADVISED = make_schema(seq=LONG, icao24=STRING, advisories=INT, advisory_types=STRING)


def enriched_positions(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of positions enriched with hazard labels."""
    return AppendTable(
        spark,
        f"{output_dir}/enriched_positions",
        concat_schemas(ARRIVAL, TOPIC_POSITION, ENRICHED_SCHEMA),
    )


def advised_positions(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of positions enriched with matching advisories."""
    return AppendTable(spark, f"{output_dir}/advised_positions", _ADVISED)


def start_hazard_processor(
    spark: SparkSession,
    telemetry: str,
    turbulence: str,
    output_dir: str,
    interval: str | None = None,
    telemetry_start: str = "earliest",
    half_width: float = HALF_WIDTH,
    processed_by: str = PROCESSED_BY,
    show_rows: int = 0,
) -> StreamingQuery:
    """Decode both topics, track aircraft and zones, and append every position with its hazard labels.

    Each micro-batch waits for the report stream to catch up, then joins each position to reports with a lower
    ``seq``. Either topic can therefore be rate limited without affecting the labels. A fresh start rebuilds
    the zones from all retained reports, while telemetry can start at ``latest``. ``show_rows`` sets the number of
    enriched positions to print per micro-batch.
    """
    enriched_table = enriched_positions(spark, output_dir)
    dead_letter_table = AppendTable(
        spark,
        f"{output_dir}/dead_letters",
        concat_schemas(DEAD_LETTER_SCHEMA, TOPIC_POSITION),
    )
    state_table = KeyedTable(
        spark,
        f"{output_dir}/processor_aircraft",
        concat_schemas(AIRCRAFT_STATE, TOPIC_POSITION),
        ["icao24"],
    )
    zone_store = ZoneVersionStore(
        spark, f"{output_dir}/processor_zones", half_width, TOPIC_ORDER
    )

    def process_reports(messages: DataFrame, step: int) -> None:
        with cached(decode_turbulence(messages, ZONE_SOURCE_COLUMNS)) as reports:
            run_concurrently(
                spark,
                lambda: zone_store.remember(
                    message_zone_updates(usable(reports)), step
                ),
                lambda: dead_letter_table.append(
                    dead_letters(reports), f"turbulence-{step}"
                ),
            )

    def enrich_positions(flights: DataFrame, batch_id: int) -> None:
        await_streams(
            start_ordered_topic(
                spark, turbulence, process_reports, output_dir, "processor_zones"
            )
        )
        states = project_aircraft_state(flights, TOPIC_ORDER)
        versions = zone_store.versions_around(flights)
        labelled = enrich_flights_with_hazards(
            states, versions, key=TOPIC_ORDER, processed_by=processed_by
        )
        enriched_table.append(labelled, batch_id)
        if show_rows:
            enriched_table.read_batch(batch_id).show(show_rows, truncate=False)

    def upsert_aircraft_state(flights: DataFrame, batch_id: int) -> None:
        latest_states = track_aircraft_state(flights, TOPIC_ORDER)
        state_table.upsert(
            compute_state_upserts(
                state_table.read(before=batch_id), latest_states, TOPIC_ORDER
            ),
            batch_id,
        )

    def process_positions(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded) as flights:
            run_concurrently(
                flights.sparkSession,
                lambda: enrich_positions(usable(flights), batch_id),
                lambda: upsert_aircraft_state(usable(flights), batch_id),
                lambda: dead_letter_table.append(dead_letters(flights), batch_id),
            )

    messages = open_topic(spark, telemetry).stream(
        telemetry_start, f"{output_dir}/bookmarks/processor"
    )
    positions = decode_flights(messages, STATE_SOURCES.values())
    return start_stream(positions, process_positions, output_dir, "processor", interval)


def start_advisory_enrichment(
    spark: SparkSession,
    flights: str,
    output_dir: str,
    advisories: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every position with its matching advisories, using the current ``advisories`` snapshot for each batch."""
    output_table = advised_positions(spark, output_dir)

    def read_advisories() -> DataFrame:
        return spark.read.schema(INPUT_TABLES["advisories"]).parquet(advisories)

    @lru_cache(maxsize=1)
    def load_polygons(input_files: frozenset[str]) -> Spans:
        """Parse the advisory polygons, caching the result until the table's files change."""
        return polygon_spans(advisory_outlines(read_advisories()), "type")

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        polygons = load_polygons(frozenset(read_advisories().inputFiles()))
        output_table.append(label_with_advisories(positions, polygons), batch_id)

    flight_stream = stream_folder(spark, flights, INPUT_TABLES["flights"])
    position_stream = flight_stream.select(
        "seq", "icao24", "latitude", "longitude", "ingestion_timestamp"
    )
    return start_stream(
        position_stream, process_batch, output_dir, "advisory_enrichment", interval
    )
