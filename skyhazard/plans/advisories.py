"""Advisory analytics: polygon geometry, coverage, and spatial joins with traffic and pilot reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.intensity import SMOOTH_LEVEL, intensity_level
from skyhazard.operators import advisory_joins
from skyhazard.operators.advisories import (
    advisory_outlines,
    validate_outlines,
    deduplicate_advisories,
    geojson_feature,
    normalize_outlines,
)
from skyhazard.operators.coverage import (
    advisory_coverage_area,
    advisory_coverage_duration,
)
from skyhazard.operators.outlines import TURBULENCE, dissolve, normalize_hazard_type
from skyhazard.operators.reports import deduplicate_reports
from skyhazard.operators.zones import (
    buffer_report_zones,
    upsert_hazard_zones,
    zone_updates,
)
from skyhazard.session import run_concurrently
from skyhazard.sources.tables import read_table, write_table
from skyhazard.sources.workspace import materialize, resolve_output_dir


def positions_in_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join aircraft positions to the advisory polygons that contain them and were active at the time."""
    polygons = advisory_joins.polygon_spans(
        _read_outlines(spark, data_dir), "source", "type"
    )
    positions = read_table(spark, data_dir, "flights").select(
        *advisory_joins.POSITION_COLUMNS
    )
    matches = advisory_joins.join_points_in_polygons(positions, polygons)
    return matches.select("seq", "advisory_id", "icao24", "source", "type")


def advisory_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic inside each advisory's area, and within its vertical limits, while it was active."""
    return advisory_joins.traffic_per_advisory(
        read_table(spark, data_dir, "flights"), _read_outlines(spark, data_dir)
    )


def advisory_lookahead(
    spark: SparkSession, data_dir: str, ahead_s: float = 600
) -> DataFrame:
    """Predict from course and speed which aircraft will enter an advisory area, by default ten minutes ahead.

    Only advisories active at the time of the position are considered. ``in_layer`` indicates whether the
    current altitude is also within the advisory's vertical limits.
    """
    return advisory_joins.predict_advisory_entries(
        read_table(spark, data_dir, "flights"), _read_outlines(spark, data_dir), ahead_s
    )


def advisory_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pilot report against active turbulence advisories as a hit, miss, false alarm or quiet."""
    reports = deduplicate_reports(read_table(spark, data_dir, "turbulence_reports"))
    return advisory_joins.verify_advisories(reports, _read_outlines(spark, data_dir))


def advisory_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of advisories that overlap in space and time, such as icing with turbulence."""
    return advisory_joins.find_overlapping_advisories(_read_outlines(spark, data_dir))


def advisory_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored outlines before they are used in spatial joins, and compute the area of the valid ones."""
    return validate_outlines(
        deduplicate_advisories(read_table(spark, data_dir, "advisories"))
    )


def advisory_geojson_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export advisories as newline-delimited GeoJSON Features and return the exported vertices.

    Rings are normalized to [lon, lat] order, oriented counter-clockwise and closed. Advisories without a
    usable ring are written to ``advisories_left_out``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    advisories = materialize(
        normalize_outlines(
            deduplicate_advisories(read_table(spark, data_dir, "advisories"))
        )
    )
    valid_advisories = advisories.filter(F.isnull("reason"))
    rejected_advisories = advisories.filter(F.isnotnull("reason")).drop("outline")
    run_concurrently(
        spark,
        lambda: valid_advisories.select(geojson_feature()).write.text(
            f"{output_dir}/advisory_features"
        ),
        lambda: write_table(rejected_advisories, f"{output_dir}/advisories_left_out"),
    )
    vertices = valid_advisories.select(
        "advisory_id", F.posexplode("outline").alias("vertex_index", "vertex")
    )
    return vertices.withColumns(
        {"lon": F.col("vertex.x"), "lat": F.col("vertex.y")}
    ).drop("vertex")


def advisory_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize advisories onto a half-degree grid and compute the coverage duration per cell and hazard type."""
    return advisory_coverage_duration(_read_outlines(spark, data_dir))


def advisory_covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly area covered by each advisory type, counting overlaps once."""
    return advisory_coverage_area(_read_outlines(spark, data_dir))


def hazard_outline_dissolve(
    spark: SparkSession,
    data_dir: str,
    at_time: float | None = None,
    pixels_per_degree: int = 20,
) -> DataFrame:
    """Dissolve turbulence zones and advisories into one outline per hazard, with a row per connected component.

    If ``at_time`` is given, use the zones and advisories known and active as of that time. Otherwise, use the
    latest zones and all advisories. Smooth-air zones and zones without a valid position are excluded.
    """
    reports = read_table(spark, data_dir, "turbulence_reports")
    outlines = _read_outlines(spark, data_dir)
    if at_time is not None:
        reports = reports.filter(F.col("ingestion_timestamp") <= at_time)
        outlines = outlines.filter(
            F.lit(at_time).between(F.col("first_seen"), F.col("last_seen"))
        )
    zones = upsert_hazard_zones(zone_updates(reports))
    buffered_zones = buffer_report_zones(
        zones.filter(
            point_from_columns().located
            & (intensity_level("hazard_type") != SMOOTH_LEVEL)
        )
    )
    corners = F.col("corners").cast(outlines.schema["ring"].dataType)
    polygons = outlines.select(normalize_hazard_type().alias("hazard"), "ring").union(
        buffered_zones.select(F.lit(TURBULENCE), corners)
    )
    return dissolve(polygons, pixels_per_degree)


def _read_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return advisory_outlines(read_table(spark, data_dir, "advisories"))
