"""Match positions to individual pilot reports. Unlike zones, reports expire and never supersede each other.

``reports`` arguments must contain rows from ``deduplicate_reports``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    Box,
    box_from_columns,
    radius_bounding_box,
    distance_km,
    point_from_columns,
    square_bounding_box,
    unit_vector,
    vectors_within_km,
    metres_to_feet,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.times import HOUR_S, observed_at, seconds_between
from skyhazard.operators.cell_join import Spans, join_matching_pairs, summarize_matches
from skyhazard.operators.enrichment import position_probes
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.zones import HALF_WIDTH, has_finite_coordinates
from skyhazard.sources.workspace import materialize


def count_recent_nearby_reports(
    flights: DataFrame,
    reports: DataFrame,
    max_age_s: int = HOUR_S,
    max_altitude_diff_ft: float = 4000,
) -> DataFrame:
    """For each position, count the recent, already received reports near it and its altitude, and return the latest."""
    positions = flights.select(
        "seq",
        "icao24",
        "time_position",
        "latitude",
        "longitude",
        metres_to_feet("baro_altitude").alias("height_ft"),
    )
    observations = observation_spans(
        reports, max_age_s, "altitude_ft_msl", "turbulence_intensity"
    )
    is_received = F.col("report_id") < F.col("seq")
    is_near_altitude = (
        F.abs(F.col("height_ft") - F.col("altitude_ft_msl")) <= max_altitude_diff_ft
    )
    return summarize_matches(
        position_probes(positions, point_from_columns(), F.col("time_position")),
        observations,
        in_observation_span(max_age_s) & is_received & is_near_altitude,
        reports=F.count("report_id").cast("int"),
        newest=F.max(
            F.struct(
                "observed_at",
                "report_id",
                F.col("turbulence_intensity").alias("intensity"),
            )
        ),
    ).select(
        "seq",
        "icao24",
        "reports",
        F.col("newest.report_id").alias("newest_report_id"),
        "newest.intensity",
    )


def find_late_reports(
    flights: DataFrame, reports: DataFrame, max_age_s: int = HOUR_S
) -> DataFrame:
    """Return reports whose area aircraft flew through after the observation but before the report was received."""
    received_reports = reports.withColumnRenamed("ingestion_timestamp", "received_at")
    pairs = join_matching_pairs(
        position_probes(flights, point_from_columns(), F.col("time_position")),
        observation_spans(received_reports, max_age_s, "received_at"),
        in_observation_span(max_age_s) & (F.col("seq") <= F.col("report_id")),
    )
    delay = F.floor(F.col("received_at") - F.col("observed_at")).alias("delay_s")
    return pairs.groupBy("report_id", "observed_at", delay).agg(
        F.count("*").alias("positions"), F.count_distinct("icao24").alias("aircraft")
    )


def find_nearest_reports(
    flights: DataFrame,
    reports: DataFrame,
    radius_km: float = 100,
    max_age_s: float = HOUR_S,
) -> DataFrame:
    """Return each valid airborne position with the nearest recently received report within ``radius_km``, if any."""
    point = point_from_columns()
    ingested_at = F.col("ingestion_timestamp")
    received_at = F.col("received_at")
    positions = flights.filter(~F.col("on_ground") & point.located)
    positions = positions.select(
        "seq",
        "icao24",
        "latitude",
        "longitude",
        ingested_at,
        *alias_columns(unit_vector(point)),
    )
    located_reports = materialize(
        reports.filter(point.located).select(
            "report_id", *point, ingested_at, "turbulence_intensity"
        )
    )
    report_boxes = located_reports.select(
        "report_id",
        *alias_columns(radius_bounding_box(point, radius_km).columns()),
        point.lat.alias("report_lat"),
        point.lon.alias("report_lon"),
        *alias_columns(unit_vector(point, "report_")),
        ingested_at.alias("received_at"),
    )
    distance = distance_km(point, point_from_columns("report_lat", "report_lon"))
    is_recent = (F.col("report_id") < F.col("seq")) & (
        ingested_at - received_at
    ).between(0, max_age_s)
    # Pack negated distance and ID into one decimal for hash aggregation. A struct would require sorting every pair.
    id_range = F.lit(Decimal(2**64))
    min_id = F.lit(Decimal(-(2**63)))
    packed_key = F.floor(distance * -1e12).cast("decimal(17, 0)") * id_range + (
        F.col("report_id") - min_id
    )
    nearest = summarize_matches(
        position_probes(positions, point, ingested_at),
        Spans(
            DEGREE_GRID.cover(report_boxes, box_from_columns()),
            received_at,
            received_at + (max_age_s + 1),
        ),
        is_recent & vectors_within_km("", "report_", radius_km),
        report_id=(F.pmod(F.max(packed_key), id_range) + min_id).cast("bigint"),
        distance_km=F.min(distance),
    )
    intensities = located_reports.select(
        "report_id", F.col("turbulence_intensity").alias("intensity")
    )
    enriched = nearest.join(intensities, "report_id", "left")
    return enriched.select("seq", "icao24", "report_id", "distance_km", "intensity")


def join_nearby_reports(
    positions: DataFrame, reports: DataFrame, tolerance_s: float, *columns: str
) -> DataFrame:
    """Join positions to nearby reports ingested within ``tolerance_s``, adding the report ID and the given columns."""
    ingested_at = F.col("ingestion_timestamp")
    received_at = F.col("received_at")
    bbox = square_bounding_box(point_from_columns(), HALF_WIDTH)
    report_cells = _explode_to_grid_cells(
        reports.filter(has_finite_coordinates()),
        bbox,
        ingested_at.alias("received_at"),
        *columns,
    )
    return join_matching_pairs(
        position_probes(positions, point_from_columns(), ingested_at),
        Spans(
            report_cells,
            received_at - (tolerance_s + 1),
            received_at + (tolerance_s + 1),
        ),
        box_from_columns().contains(point_from_columns())
        & (F.abs(ingested_at - received_at) <= tolerance_s),
    )


def observation_spans(reports: DataFrame, max_age_s: int, *columns: str) -> Spans:
    """Build spans for a cell join on ``time_position``, with each timestamped report's box, ID and given columns."""
    timestamped = reports.withColumn("observed_at", observed_at()).filter(
        has_finite_coordinates() & F.isnotnull("observed_at")
    )
    start = F.col("observed_at").cast("double")
    report_cells = _explode_to_grid_cells(
        timestamped,
        square_bounding_box(point_from_columns(), HALF_WIDTH),
        "observed_at",
        *columns,
    )
    return Spans(report_cells, start, start + max_age_s)


def in_observation_span(max_age_s: int) -> Column:
    """Check whether a position is inside an ``observation_spans`` box at most ``max_age_s`` after the observation."""
    return box_from_columns().contains(point_from_columns()) & seconds_between(
        "observed_at", "time_position"
    ).between(0, max_age_s)


def _explode_to_grid_cells(
    reports: DataFrame, bbox: Box, *columns: Column | str
) -> DataFrame:
    return DEGREE_GRID.cover(
        materialize(
            reports.select("report_id", *alias_columns(bbox.columns()), *columns)
        ),
        box_from_columns(),
    )
