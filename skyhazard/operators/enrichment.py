"""Point-in-time enrichment of positions with the turbulence zones known when each record arrived."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyhazard.functions.geo import Point, box_from_columns, point_from_columns
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.operators.aircraft import STATE_SOURCES
from skyhazard.operators.cell_join import (
    Probes,
    Spans,
    join_matching_pairs,
    summarize_matches,
)
from skyhazard.operators.zones import is_valid_at, zone_spans
from skyhazard.schemas import AIRCRAFT_STATE, STRING, concat_schemas, make_schema

PROCESSED_BY = "skyhazard"

# Schema of an enriched position, excluding its key columns.
ENRICHED_SCHEMA = concat_schemas(
    StructType([AIRCRAFT_STATE[name] for name in STATE_SOURCES]),
    make_schema(active_hazards=ArrayType(STRING), processed_by=STRING),
)


def position_probes(
    df: DataFrame, position: Point, as_of: Column, key: tuple[str, ...] = ("seq",)
) -> Probes:
    """Prepare positions for a cell join. Rows with a null or zero coordinate are kept but match nothing."""
    return Probes(
        df.withColumn("cell", F.when(position.usable, DEGREE_GRID.cell(position))),
        as_of,
        key,
    )


def join_positions_to_zones(flights: DataFrame, zones: Spans) -> DataFrame:
    """Return one row per flight record and zone version that contained it when the record arrived."""
    seq = F.col("seq")
    return join_matching_pairs(
        position_probes(flights, point_from_columns(), seq),
        zones,
        box_from_columns().contains(point_from_columns()) & is_valid_at(seq),
    )


def summarize_zones(
    flights: DataFrame, zones: Spans, /, **aggregates: Column
) -> DataFrame:
    """Return one row per flight record, aggregating over the zone versions that contained it when it arrived."""
    seq = F.col("seq")
    join_condition = box_from_columns().contains(point_from_columns()) & is_valid_at(
        seq
    )
    return summarize_matches(
        position_probes(flights, point_from_columns(), seq),
        zones,
        join_condition,
        **aggregates,
    )


def enrich_flights_with_hazards(
    states: DataFrame,
    versions: DataFrame,
    arrival_column: str = "seq",
    key: tuple[str, ...] = ("seq",),
    processed_by: str = PROCESSED_BY,
) -> DataFrame:
    """Add ``active_hazards`` to each aircraft state: the labels of the zones containing it, oldest zone first.

    Duplicate and null labels are kept. ``arrival_column`` must use the same time base as ``versions``, and
    ``key`` must be unique.
    """
    position = point_from_columns("lat", "lon")
    as_of = F.col(arrival_column)
    label = F.when(F.isnotnull("first_set"), F.struct("first_set", "hazard_type"))
    return summarize_matches(
        position_probes(states, position, as_of, key),
        zone_spans(versions, "first_set", "hazard_type"),
        box_from_columns().contains(position) & is_valid_at(as_of),
        active_hazards=F.sort_array(F.collect_list(label))["hazard_type"],
    ).withColumn("processed_by", F.lit(processed_by))


def flatten_labels(enriched: DataFrame) -> DataFrame:
    """Convert ``active_hazards`` to a comma-separated string and add ``hazard_count``, for flat file formats."""
    joined_labels = F.array_join("active_hazards", ",", null_replacement="null")
    flattened = enriched.withColumns(
        {"active_hazards": joined_labels, "hazard_count": F.size("active_hazards")}
    )
    return flattened.drop("processed_by")
