"""Timeline of the hazards encountered on each flight leg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.intensity import ROUGH_LEVEL, intensity_level
from skyhazard.operators.advisory_joins import join_points_in_polygons, polygon_spans
from skyhazard.operators.enrichment import join_positions_to_zones
from skyhazard.operators.fixes import step_seconds
from skyhazard.operators.legs import LEG_KEYS, assign_legs
from skyhazard.operators.zones import zone_spans
from skyhazard.session import run_concurrently
from skyhazard.sources.workspace import materialize


def summarize_leg_hazards(
    flights: DataFrame, versions: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Return one row per flight leg and zone or advisory it entered; a leg with none gets one row of nulls.

    Each airborne fix accounts for the time since the previous fix, and ``seconds_inside`` sums that time over the
    fixes inside the hazard. ``severity`` uses the turbulence scale, from 1 (NEG) to 7 (EXTRM), with 0 for unknown.
    An advisory without a severity defaults to moderate, the lowest level for which advisories are issued. A leg's
    worst hazard is the most severe one, with ties broken by the longest time inside.
    """
    spark = flights.sparkSession
    zone_columns = _hazard_columns(
        "zone", F.col("zone_id"), "hazard_type", intensity_level("hazard_type")
    )
    severity = F.coalesce(
        F.nullif(intensity_level("severity"), F.lit(0)), F.lit(ROUGH_LEVEL)
    )
    fixes, zones, polygons = run_concurrently(
        spark,
        lambda: _airborne_fixes(flights),
        lambda: zone_spans(versions, *zone_columns),
        lambda: polygon_spans(
            outlines,
            *_hazard_columns("advisory", F.col("advisory_id"), "type", severity)
        ),
    )
    zone_matches, advisory_matches = run_concurrently(
        spark,
        lambda: join_positions_to_zones(fixes, zones),
        lambda: join_points_in_polygons(fixes, polygons),
    )
    encounters = materialize(
        _aggregate_hazard_encounters(zone_matches).unionByName(
            _aggregate_hazard_encounters(advisory_matches)
        )
    )

    worst_hazard = F.max(F.struct("severity", "seconds_inside", "hazard_id", "label"))
    leg_summaries = encounters.groupBy(*LEG_KEYS).agg(
        F.count("*").alias("leg_hazards"),
        worst_hazard.hazard_id.alias("worst_hazard_id"),
        worst_hazard.label.alias("worst_label"),
        worst_hazard.severity.alias("worst_severity"),
    )
    legs = fixes.groupBy(*LEG_KEYS).agg(F.max("callsign").alias("callsign"))
    return (
        legs.join(encounters, LEG_KEYS, "left")
        .join(leg_summaries, LEG_KEYS, "left")
        .fillna({"leg_hazards": 0})
    )


def _airborne_fixes(flights: DataFrame) -> DataFrame:
    fixes = assign_legs(flights, "on_ground", "ingestion_timestamp").filter(
        ~F.col("on_ground")
    )
    return materialize(
        fixes.withColumn("seconds", F.zeroifnull(step_seconds())).drop(
            "previous", "on_ground"
        )
    )


def _hazard_columns(
    kind: str, hazard_id: Column, label_column: str, severity: Column
) -> list[Column]:
    return [
        F.lit(kind).alias("hazard_kind"),
        hazard_id.cast("string").alias("hazard_id"),
        F.struct(severity.alias("severity"), F.col(label_column).alias("label")).alias(
            "grade"
        ),
    ]


def _aggregate_hazard_encounters(matches: DataFrame) -> DataFrame:
    max_grade = F.max("grade")
    return matches.groupBy(*LEG_KEYS, "hazard_kind", "hazard_id").agg(
        max_grade.label.alias("label"),
        max_grade.severity.alias("severity"),
        F.min("time_position").alias("entered_at"),
        F.max("time_position").alias("last_inside_at"),
        F.sum("seconds").alias("seconds_inside"),
    )
