"""Turbulence analytics: hazard zones, pilot reports and the traffic exposed to them."""

from pyspark.sql import DataFrame, SparkSession

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.times import HOUR_S
from skyhazard.operators import exposure, nearby_reports
from skyhazard.operators.bumps import aggregate_level_flight, find_turbulent_cells
from skyhazard.operators.levels import find_smoother_levels
from skyhazard.operators.neighbours import NeighbourThreshold
from skyhazard.operators.outbreaks import cluster_by_density
from skyhazard.operators.regions import assign_overlap_regions
from skyhazard.operators.reports import deduplicate_reports
from skyhazard.operators.routing import find_shortest_paths, build_route_graph
from skyhazard.operators.summaries import compare_turbulence_to_traffic
from skyhazard.operators.zones import (
    buffer_report_zones,
    upsert_hazard_zones,
    zone_updates,
    build_zone_versions,
)
from skyhazard.sources.tables import read_table, write_table
from skyhazard.sources.workspace import resolve_output_dir

_ZONE_LIFETIMES_S = (900, 1800, *(hours * HOUR_S for hours in (1, 2, 3, 6, 12, 24)))


def find_hazard_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an aircraft's consecutive in-zone positions into encounters with a start, an end and an extent."""
    return exposure.find_encounters(*_read_flights_and_zones(spark, data_dir))


def zone_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by aircraft count, and measure the traffic that passed through after each zone became stale."""
    return exposure.rank_zone_traffic(*_read_flights_and_raw_reports(spark, data_dir))


def zone_expiry_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hazard labels that would remain per day for zone TTLs ranging from 15 minutes to 24 hours.

    Zones never expire, so old reports account for a growing share of the labels. Shares are relative to the
    number of labels and labelled positions without a TTL.
    """
    return exposure.count_labels_by_ttl(
        *_read_flights_and_raw_reports(spark, data_dir), _ZONE_LIFETIMES_S
    )


def compute_operator_hazard_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's daily exposure to known turbulence zones."""
    return exposure.exposure_per_operator(*_read_flights_and_zones(spark, data_dir))


def compute_ride_quality_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vertical motion of aircraft in level flight across reported zone intensities."""
    return exposure.ride_quality(*_read_flights_and_zones(spark, data_dir))


def hazard_lookahead(
    spark: SparkSession, data_dir: str, ahead_s: float = 600
) -> DataFrame:
    """Find aircraft projected by course and speed to be in another zone in ``ahead_s`` seconds (default 600)."""
    return exposure.zones_ahead(*_read_flights_and_zones(spark, data_dir), ahead_s)


def track_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that an aircraft crossed between two polls, which checks on individual positions would miss."""
    return exposure.find_zone_crossings(*_read_flights_and_zones(spark, data_dir))


def fresh_hazard_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label positions only with turbulence observed within the last hour and 4000 feet of their altitude."""
    return nearby_reports.count_recent_nearby_reports(
        *_read_flights_and_reports(spark, data_dir)
    )


def find_smoother_flight_levels(
    spark: SparkSession, data_dir: str, depth_ft: float = 2000
) -> DataFrame:
    """Find the nearest clear flight levels above and below aircraft in reported moderate-or-greater turbulence.

    A level is clear if no moderate-or-greater report from the last hour is within ``depth_ft`` above or below it.
    The result for a direction is null if it has no clear level between 5,000 and 45,000 feet.
    """
    return find_smoother_levels(*_read_flights_and_reports(spark, data_dir), depth_ft)


def find_missed_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic that flew through turbulence after it was observed but before the report was ingested."""
    return nearby_reports.find_late_reports(*_read_flights_and_reports(spark, data_dir))


def nearest_turbulence_report(
    spark: SparkSession, data_dir: str, within_km: float = 100
) -> DataFrame:
    """Match each airborne position to the nearest report from the last hour, with its great-circle distance."""
    return nearby_reports.find_nearest_reports(
        *_read_flights_and_reports(spark, data_dir), within_km
    )


def build_turbulence_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turbulence reports by location and altitude, relative to traffic volume."""
    return compare_turbulence_to_traffic(*_read_flights_and_reports(spark, data_dir))


def detect_unreported_turbulence(
    spark: SparkSession, data_dir: str, min_scatter: float = 0.75, min_fixes: int = 4
) -> DataFrame:
    """Infer turbulence from aircraft in level flight, and flag the hours and cells that have no pilot report.

    An aircraft is considered in turbulence if its vertical rate has a standard deviation of at least
    ``min_scatter`` m/s. Aircraft with fewer than ``min_fixes`` fixes in a cell are counted in separate columns.
    """
    flights, reports = _read_flights_and_reports(spark, data_dir)
    return find_turbulent_cells(
        aggregate_level_flight(flights), reports, min_scatter, min_fixes
    )


def turbulence_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current turbulence zones into connected regions of overlapping squares."""
    reports = read_table(spark, data_dir, "turbulence_reports").filter(
        point_from_columns().in_range
    )
    return assign_overlap_regions(
        buffer_report_zones(upsert_hazard_zones(zone_updates(reports)))
    )


def turbulence_clusters(
    spark: SparkSession,
    data_dir: str,
    within_km: float = 50,
    within_s: float = HOUR_S,
    min_reports: int = 4,
) -> DataFrame:
    """Cluster moderate-or-greater reports by density in space and time, treating isolated reports as noise."""
    rough_reports = read_table(spark, data_dir, "turbulence_reports").filter(
        point_from_columns().located & is_rough()
    )
    return cluster_by_density(
        deduplicate_reports(rough_reports),
        NeighbourThreshold(within_km, within_s),
        min_reports,
    )


def find_safest_diversion_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cost of the least turbulent route to a landing site from every cell with traffic.

    The ``diversion_routes`` table also stores the next cell on each route.
    """
    routes = find_shortest_paths(
        *build_route_graph(*_read_flights_and_raw_reports(spark, data_dir))
    )
    stored_routes = write_table(
        routes, f"{resolve_output_dir(spark, output_dir)}/diversion_routes"
    )
    return stored_routes.select("lat_cell", "lon_cell", "cost", "hops")


def _read_flights_and_raw_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "turbulence_reports"
    )


def _read_flights_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flights, raw_reports = _read_flights_and_raw_reports(spark, data_dir)
    return flights, deduplicate_reports(raw_reports)


def _read_flights_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flights, raw_reports = _read_flights_and_raw_reports(spark, data_dir)
    return flights, build_zone_versions(zone_updates(raw_reports))
