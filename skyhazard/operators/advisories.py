"""Catalog maintenance, outline parsing and geometry validation for stored advisories."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.geo import Point
from skyhazard.functions.json_values import json_root, parse_json_columns
from skyhazard.functions.numbers import is_full_match
from skyhazard.functions.polygons import (
    any_edge_pair,
    edge_chains,
    edges_cross,
    ring_edges,
    signed_area,
    deduplicate_vertices,
)
from skyhazard.functions.times import DAY_S
from skyhazard.operators.keys import null_safe_join
from skyhazard.schemas import DOUBLE, LONG, STRING, make_schema
from skyhazard.session import spread

# Rows that match on these columns are duplicates of the same advisory.
DEDUP_COLUMNS = ["source", "type", "geometry", "properties"]

CATALOG_SCHEMA = make_schema(
    advisory_id=LONG,
    **dict.fromkeys(DEDUP_COLUMNS, STRING),
    first_seen=DOUBLE,
    last_seen=DOUBLE,
    times_seen=LONG,
    rows_by_day=MapType(LONG, LONG),
)

# Rings with an area below this threshold, in square degrees, are degenerate ("flat").
MIN_AREA = 1e-9


def deduplicate_advisories(observations: DataFrame) -> DataFrame:
    """Return one row per advisory, active from ``first_seen`` to ``last_seen``.

    ``advisory_id`` is the lowest ``seq`` among its duplicates.
    """
    return _aggregate_observations(observations.groupBy(*DEDUP_COLUMNS))


def compute_catalog_upserts(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the catalog entries to insert or update. ``observations`` must cover complete UTC days.

    Entries store per-day counts, so reprocessing a day overwrites its count and the merge is idempotent.
    """
    daily = _aggregate_observations(
        observations.groupBy(
            *DEDUP_COLUMNS, F.floor(F.col("ingested_at") / DAY_S).alias("day")
        )
    )
    incoming = daily.groupBy(*DEDUP_COLUMNS).agg(
        F.min("advisory_id").alias("advisory_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.map_from_entries(F.collect_list(F.struct("day", "times_seen"))).alias(
            "rows_by_day"
        ),
    )
    summary_columns = ["advisory_id", "first_seen", "last_seen", "times_seen"]
    existing = catalog.select(
        *DEDUP_COLUMNS,
        F.struct(*summary_columns).alias("old"),
        F.col("rows_by_day").alias("old_days"),
    )
    old = F.col("old")
    daily_counts = F.map_zip_with(
        "rows_by_day",
        "old_days",
        lambda day, new_count, old_count: F.coalesce(new_count, old_count),
    )
    merged_columns = {
        "advisory_id": F.least("advisory_id", old.advisory_id),
        "first_seen": F.least("first_seen", old.first_seen),
        "last_seen": F.greatest("last_seen", old.last_seen),
        "rows_by_day": F.coalesce(daily_counts, "rows_by_day"),
    }
    times_seen = F.aggregate(
        F.map_values("rows_by_day"),
        F.lit(0).cast(LONG),
        lambda total, count: total + count,
    )
    return (
        null_safe_join(incoming, existing, DEDUP_COLUMNS, "left")
        .withColumns(merged_columns)
        .withColumn("times_seen", times_seen)
        .filter(~F.struct(*summary_columns).eqNullSafe(old))
        .select(*CATALOG_SCHEMA.names)
    )


def with_rings(advisories: DataFrame) -> DataFrame:
    """Add each advisory's exterior ``ring`` as (x, y) = (lon, lat), or null, and its altitude limits and severity.

    The stored table mixes two axis orders: rings parsed from text are [lat, lon].
    """
    geometry = json_root("_shape")
    properties = json_root("_details")
    raw_ring = geometry["coordinates"][0]
    number_pattern = r"[-0-9.E]++"
    is_ring = (geometry["type"].text == "Polygon") & is_full_match(
        raw_ring.json, rf"\[(?:\[{number_pattern},{number_pattern}\],?){{3,}}+\]"
    )
    is_lat_lon = (
        properties["points"].text.isNotNull()
        | properties["latlonpairs"].text.isNotNull()
    )

    def build_ring(x_index: int, y_index: int) -> Column:
        pairs = raw_ring.coerced("array<array<double>>")
        return F.transform(
            pairs,
            lambda pair: F.struct(pair[x_index].alias("x"), pair[y_index].alias("y")),
        )

    parsed = parse_json_columns(
        spread(advisories, "advisory_id"),
        _shape=F.col("geometry"),
        _details=F.col("properties"),
    )
    return (
        evaluate_once(
            parsed,
            ring=F.when(
                is_ring,
                F.when(is_lat_lon, build_ring(1, 0)).otherwise(build_ring(0, 1)),
            ),
        )
        .withColumns(
            {limit: properties[limit].number for limit in ("base_ft", "top_ft")}
        )
        .withColumn("severity", properties["severity"].text)
        .drop("_shape", "_details")
    )


def advisory_outlines(observations: DataFrame) -> DataFrame:
    """Return the deduplicated advisories that have a ring, without their raw JSON columns."""
    return (
        with_rings(deduplicate_advisories(observations))
        .filter(F.isnotnull("ring"))
        .drop("geometry", "properties")
    )


def crosses_antimeridian(edges: Column) -> Column:
    """Return whether any edge spans more than 180 degrees of longitude, which implies an antimeridian crossing."""
    return F.exists(edges, lambda edge: F.abs(edge.x2 - edge.x1) > 180)


def validate_outlines(advisories: DataFrame) -> DataFrame:
    """Return each advisory's first failed geometry check, if any, and its area if it is valid."""
    ring = F.col("ring")
    chains = F.col("chains")
    area = F.abs("area")
    status = (
        F.when(ring.isNull(), "no_ring")
        .when(
            F.exists(ring, lambda vertex: ~Point(vertex.y, vertex.x).in_range),
            "out_of_range",
        )
        .when(crosses_antimeridian(F.col("edges")), "torn")
        .when(any_edge_pair(chains, chains, edges_cross), "self_crossing")
        .when(area < MIN_AREA, "flat")
        .otherwise("ok")
    )
    validated = evaluate_once(
        _with_edges_and_area(advisories), chains=edge_chains(F.col("edges"))
    ).withColumn("verdict", status)
    return validated.select(
        "advisory_id",
        F.zeroifnull(F.array_size(ring)).alias("vertices"),
        "verdict",
        F.when(F.col("verdict") == "ok", area).alias("area_sq_deg"),
    )


def normalize_outlines(advisories: DataFrame) -> DataFrame:
    """Add each advisory's closed, counter-clockwise ``outline``, or a rejection ``reason`` if it has none."""
    closed_ring = F.concat("ring", F.slice("ring", 1, 1))
    reason = F.when(F.isnull("ring"), "no_ring").when(F.abs("area") < MIN_AREA, "flat")
    outline = F.when(
        reason.isNull(),
        F.when(F.col("area") < 0, F.reverse(closed_ring)).otherwise(closed_ring),
    )
    return _with_edges_and_area(advisories).select(
        *advisories.columns, outline.alias("outline"), reason.alias("reason")
    )


def geojson_feature() -> Column:
    """Serialise a row from ``normalize_outlines`` as a GeoJSON Feature string."""
    positions = F.transform("outline", lambda vertex: F.array(vertex.x, vertex.y))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("advisory_id").alias("id"),
        F.struct(
            F.lit("Polygon").alias("type"), F.array(positions).alias("coordinates")
        ).alias("geometry"),
        F.struct(
            "type", "source", F.try_parse_json("properties").alias("properties")
        ).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _aggregate_observations(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("seq").alias("advisory_id"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count("*").alias("times_seen"),
    )


def _with_edges_and_area(advisories: DataFrame) -> DataFrame:
    cleaned = evaluate_once(
        with_rings(advisories), ring=deduplicate_vertices(F.col("ring"))
    )
    return evaluate_once(cleaned, edges=ring_edges(F.col("ring"))).withColumn(
        "area", signed_area(F.col("edges"))
    )
