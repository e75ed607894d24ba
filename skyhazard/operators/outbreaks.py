"""Detect turbulence outbreaks by clustering pilot reports with spatiotemporal DBSCAN.

Reports with the same position and timestamp are aggregated into one weighted *site*. Sites are binned into blocks
small enough that all sites in a block are neighbours (Gan and Tao, SIGMOD 2015). A block with enough reports to make
them all core points forms one *unit*, and every other site is its own unit. Connected components are computed over
units, so the graph stays small regardless of report density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import KM_PER_DEGREE
from skyhazard.operators.components import with_components
from skyhazard.operators.neighbours import NeighbourThreshold, find_neighbours
from skyhazard.sources.workspace import materialize

_SITE_KEYS = ["latitude", "longitude", "at"]

# Neighbourhood radius in block widths, chosen to be slightly longer than a block's diagonal.
_BLOCKS_PER_RADIUS = 1.5


def cluster_by_density(
    reports: DataFrame, threshold: NeighbourThreshold, min_reports: int
) -> DataFrame:
    """Return each geolocated report with its ``neighbours`` count, DBSCAN ``role`` and ``cluster_id``.

    A report with at least ``min_reports`` neighbours, including itself, is a core point. A cluster's ID is the
    lowest report ID among its core points, and a border point is assigned to the adjacent cluster with the lowest ID.
    """
    if not (threshold.km > 0 and threshold.seconds > 0):
        raise ValueError(f"a reach must be positive, not {threshold}")
    reports = materialize(
        reports.withColumnRenamed("ingestion_timestamp", "at").select(
            "report_id", *_SITE_KEYS
        )
    )
    sites = materialize(_aggregate_sites(reports, threshold, min_reports))
    neighbour_counts, edges = find_neighbours(sites, threshold)

    is_core = F.col("neighbours") >= min_reports
    sites_with_counts = materialize(sites.join(neighbour_counts, "site_id"))
    core_units = sites_with_counts.filter(
        is_core & (F.col("unit") == F.col("site_id"))
    ).select("unit")
    labelled = sites_with_counts.join(
        _assign_cluster_ids(core_units, edges), "unit", "left"
    )
    role = (
        F.when(is_core, "core")
        .when(F.isnotnull("cluster_id"), "border")
        .otherwise("noise")
    )
    return reports.join(labelled, _SITE_KEYS).select(
        "report_id", "neighbours", role.alias("role"), "cluster_id"
    )


def _aggregate_sites(
    reports: DataFrame, threshold: NeighbourThreshold, min_reports: int
) -> DataFrame:
    """Aggregate reports into sites with a ``weight`` and ``unit``. Sites and units use their lowest report ID."""
    block_size_deg = threshold.km / KM_PER_DEGREE / _BLOCKS_PER_RADIUS
    block = F.struct(
        *(
            F.floor(F.col(name) / size)
            for name, size in zip(
                _SITE_KEYS, (block_size_deg, block_size_deg, threshold.seconds)
            )
        )
    )
    binned = reports.withColumn("block", block)
    sites = binned.groupBy("block", *_SITE_KEYS).agg(
        F.min("report_id").alias("site_id"), F.count("*").alias("weight")
    )
    blocks = binned.groupBy("block").agg(
        F.when(F.count("*") >= min_reports, F.min("report_id")).alias("unit")
    )
    return (
        sites.join(blocks.dropna(), "block", "left")
        .withColumn("unit", F.coalesce("unit", "site_id"))
        .drop("block")
    )


def _assign_cluster_ids(core_units: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(unit, cluster_id)`` for core units and the units adjacent to them."""
    core_edges = edges.join(core_units, "unit").join(
        core_units.toDF("other_unit"), "other_unit"
    )
    components = materialize(with_components(core_units, "unit", core_edges))
    cluster_ids = components.groupBy("component").agg(F.min("unit").alias("cluster_id"))
    core_labels = components.join(cluster_ids, "component").select("unit", "cluster_id")
    symmetric_edges = edges.union(edges.select("other_unit", "unit"))
    candidate_labels = symmetric_edges.join(
        core_labels.toDF("other_unit", "cluster_id"), "other_unit"
    ).drop("other_unit")
    return (
        core_labels.unionByName(candidate_labels)
        .groupBy("unit")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
