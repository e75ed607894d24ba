"""Spatiotemporal joins of points and advisories against active advisory polygons.

``outlines`` is always the output of ``advisory_outlines``. Point-in-polygon tests are planar, use the even-odd
rule and exclude the boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.geo import (
    Box,
    Point,
    box_from_columns,
    point_from_columns,
    metres_to_feet,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.polygons import (
    TOLERANCE,
    any_edge_pair,
    crossing_longitudes,
    edge_chains,
    edges_meet,
    contains_point,
    is_on_edge,
    clipped_longitude_range,
    intersects_east_ray,
    overlaps_latitude_range,
    ring_bounds,
    ring_edges,
)
from skyhazard.operators.cell_join import (
    LANE,
    Probes,
    Spans,
    salted_cell_join,
    join_matching_pairs,
    aggregate_per_probe,
)
from skyhazard.operators.enrichment import position_probes
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.tracks import extrapolate_positions
from skyhazard.sources.workspace import materialize

# The identifier, location and timestamp columns of a flight record.
POSITION_COLUMNS = ["seq", "icao24", "latitude", "longitude", "ingestion_timestamp"]

# Cell padding in degrees, well above TOLERANCE and any rounding error.
_CELL_MARGIN = 1e-6


def polygon_spans(outlines: DataFrame, *columns: Column | str) -> Spans:
    """Prepare outlines for a cell join, keeping their ID, active interval and the given columns.

    Ray casting runs along a point's latitude, so each cell keeps only the edges that overlap its grid row.
    Cells fully outside the polygon are dropped, and cells fully inside get a single synthetic edge to their east.
    """
    ring = F.col("ring")
    polygons = outlines.select("advisory_id", "first_seen", "last_seen", ring, *columns)
    polygons = evaluate_once(
        polygons, **ring_bounds(ring).columns(), edges=ring_edges(ring)
    ).drop("ring")

    def overlaps_grid_row(edge: Column) -> Column:
        min_lat = F.least(edge.y1, edge.y2) - TOLERANCE
        max_lat = F.greatest(edge.y1, edge.y2) + TOLERANCE
        return F.col("grid_row").between(
            DEGREE_GRID.row(min_lat), DEGREE_GRID.row(max_lat)
        )

    grid_rows = DEGREE_GRID.cover_rows(polygons, box_from_columns()).withColumn(
        "edges", F.filter("edges", overlaps_grid_row)
    )
    return Spans(
        materialize(_explode_polygon_cells(grid_rows)),
        F.col("first_seen"),
        F.col("last_seen"),
    )


def join_points_in_polygons(points: DataFrame, polygons: Spans) -> DataFrame:
    """Join each point to the advisories that contain it and were active at its ``ingestion_timestamp``.

    All columns of ``points`` are carried through the join, so select only the required ones first.
    """
    return (
        _test_containment(_build_probes(points, "seq"), polygons, "inner")
        .filter("inside")
        .drop("inside", *LANE)
    )


def label_with_advisories(flights: DataFrame, polygons: Spans) -> DataFrame:
    """Label every flight record with the count and distinct ``type`` values of the advisories containing it."""
    probes = _build_probes(flights.select(*POSITION_COLUMNS), "seq")
    matched_type = F.when(F.col("inside"), F.coalesce("type", F.lit("null")))
    return aggregate_per_probe(
        _test_containment(probes, polygons, "left"),
        probes,
        advisories=F.count_if("inside").cast("int"),
        advisory_types=F.array_join(F.sort_array(F.collect_set(matched_type)), ","),
    ).select("seq", "icao24", "advisories", "advisory_types")


def traffic_per_advisory(flights: DataFrame, outlines: DataFrame) -> DataFrame:
    """Count the airborne traffic inside each advisory's polygon, and the subset also within its altitude limits."""
    outlines = materialize(outlines)
    airborne = flights.filter(~F.col("on_ground")).select(
        *POSITION_COLUMNS, "baro_altitude"
    )
    traffic = (
        join_points_in_polygons(airborne, polygon_spans(outlines, "base_ft", "top_ft"))
        .withColumn("inside", _within_altitude_limits())
        .groupBy("advisory_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_if("inside").alias("in_layer"),
            F.count_distinct(F.when(F.col("inside"), F.col("icao24"))).alias(
                "aircraft_in_layer"
            ),
        )
    )
    return (
        outlines.select("advisory_id", "type")
        .join(traffic, "advisory_id", "left")
        .fillna(0)
    )


def predict_advisory_entries(
    flights: DataFrame, outlines: DataFrame, lookahead_s: float
) -> DataFrame:
    """Pair each position with the active advisories that contain its straight-line extrapolation but not itself."""
    endpoints = [
        F.struct(
            point.lat.alias("latitude"),
            point.lon.alias("longitude"),
            F.lit(is_ahead).alias("is_ahead"),
        )
        for point, is_ahead in (
            (point_from_columns(), False),
            (point_from_columns("ahead_lat", "ahead_lon"), True),
        )
    ]
    passthrough_columns = ["seq", "icao24", "ingestion_timestamp", "baro_altitude"]
    points = extrapolate_positions(flights, lookahead_s).select(
        *passthrough_columns, F.inline(F.array(*endpoints))
    )
    return (
        join_points_in_polygons(
            points, polygon_spans(outlines, "type", "base_ft", "top_ft")
        )
        .groupBy(
            "seq",
            "icao24",
            "advisory_id",
            "type",
            _within_altitude_limits().alias("in_layer"),
        )
        .agg(
            F.max("latitude").alias("ahead_lat"),
            F.max("longitude").alias("ahead_lon"),
            F.bool_and("is_ahead").alias("only_ahead"),
        )
        .filter("only_ahead")
        .drop("only_ahead")
    )


def verify_advisories(reports: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the turbulence advisory verification outcome and lead time for each report with valid coordinates."""
    valid_reports = reports.filter(point_from_columns().usable)
    valid_reports = valid_reports.select(
        "report_id",
        "latitude",
        "longitude",
        "ingestion_timestamp",
        is_rough().alias("rough"),
    )
    probes = _build_probes(materialize(valid_reports), "report_id")
    coverage = aggregate_per_probe(
        _test_containment(
            probes,
            polygon_spans(outlines.filter(F.upper("type").startswith("TURB"))),
            "left",
        ),
        probes,
        advisories=F.count_if("inside").cast("int"),
        issued_at=F.min(F.when(F.col("inside"), F.col("first_seen"))),
    )
    rough = F.col("rough")
    covered = F.col("advisories") > 0
    outcome = (
        F.when(rough & covered, "hit")
        .when(rough, "miss")
        .when(covered, "false_alarm")
        .otherwise("quiet")
    )
    lead_time = F.floor(F.col("ingestion_timestamp") - F.col("issued_at"))
    return coverage.select(
        "report_id", "advisories", lead_time.alias("lead_s"), outcome.alias("outcome")
    )


def find_overlapping_advisories(outlines: DataFrame) -> DataFrame:
    """Return the pairs of advisories whose polygons intersect while both are active.

    When two intervals overlap, one starts within the other, so each advisory probes with its start time.
    Candidate pairs are found by bounding box first, and only those are joined to their edges.
    """
    ring = F.col("ring")
    polygons = evaluate_once(outlines, edges=ring_edges(ring)).select(
        "advisory_id",
        "first_seen",
        "last_seen",
        *alias_columns(ring_bounds(ring).grown(TOLERANCE).columns()),
        F.struct("type", edge_chains(F.col("edges")).alias("chains")).alias("shape"),
    )
    older = materialize(polygons)
    newer = older.toDF(*(f"new_{name}" for name in older.columns))

    start = F.col("new_first_seen")
    old_id = F.col("advisory_id")
    new_id = F.col("new_advisory_id")
    is_newer = (start > F.col("first_seen")) | (
        (start == F.col("first_seen")) & (new_id > old_id)
    )
    is_reference_cell = F.col("cell") == DEGREE_GRID.cell(
        box_from_columns().shared_corner(box_from_columns("new_"))
    )
    candidates = join_matching_pairs(
        Probes(
            DEGREE_GRID.cover(newer.drop("new_shape"), box_from_columns("new_")),
            start,
            key=("new_advisory_id",),
        ),
        Spans(
            DEGREE_GRID.cover(older.drop("shape"), box_from_columns()),
            F.col("first_seen"),
            F.col("last_seen"),
        ),
        is_newer
        & (start <= F.col("last_seen"))
        & box_from_columns().touches(box_from_columns("new_"))
        & is_reference_cell,
    )

    def select_by_id_order(old_first_column: str, new_first_column: str) -> Column:
        return F.when(old_id < new_id, F.col(old_first_column)).otherwise(
            F.col(new_first_column)
        )

    return (
        candidates.join(older.select("advisory_id", "shape"), "advisory_id")
        .join(newer.select("new_advisory_id", "new_shape"), "new_advisory_id")
        .filter(_rings_intersect(F.col("shape.chains"), F.col("new_shape.chains")))
        .select(
            F.least(old_id, new_id).alias("first_id"),
            F.greatest(old_id, new_id).alias("second_id"),
            select_by_id_order("shape.type", "new_shape.type").alias("first_type"),
            select_by_id_order("new_shape.type", "shape.type").alias("second_type"),
            start.alias("from_time"),
            F.least("last_seen", "new_last_seen").alias("to_time"),
        )
    )


def _explode_polygon_cells(grid_rows: DataFrame) -> DataFrame:
    """Explode ``cover_rows`` output into one row per ``cell``, with the ``edges`` needed to test containment."""
    grid_rows = grid_rows.withColumn("row", F.col("grid_row"))
    row = F.col("row")
    west = F.col("west")

    def longitude_range(edge: Column) -> Column:
        return F.array(
            *clipped_longitude_range(edge, row - _CELL_MARGIN, row + 1 + _CELL_MARGIN)
        )

    scanlines = evaluate_once(
        grid_rows,
        stretches=F.transform("edges", longitude_range),
        cuts=crossing_longitudes(F.col("edges"), row + 0.5),
    )
    centre_lon = (
        F.floor(west)
        + F.pmod(F.col("cell") - F.floor(west), F.lit(DEGREE_GRID.width))
        + 0.5
    )
    # Outside these limits a cell covers more than one square degree, because the grid wraps and ends at the poles.
    is_square = (
        row.between(-89, 89)
        & west.between(-720, 720)
        & (F.floor("east") - F.floor(west) < DEGREE_GRID.width)
    )
    half_width = 0.5 + _CELL_MARGIN
    is_uniform = is_square & ~F.exists(
        "stretches",
        lambda bounds: (bounds[0] <= centre_lon + half_width)
        & (bounds[1] >= centre_lon - half_width),
    )
    is_inside = F.size(F.filter("cuts", lambda lon: lon > centre_lon)) % 2 == 1
    synthetic_edge = F.struct(
        *alias_columns(
            {
                "x1": centre_lon + 1,
                "y1": row - 1.0,
                "x2": centre_lon + 1,
                "y2": row + 2.0,
            }
        )
    )
    cell_edges = F.when(~is_uniform, F.col("edges")).when(
        is_inside, F.array(synthetic_edge)
    )
    cells = evaluate_once(
        DEGREE_GRID.cover_columns(scanlines, box_from_columns()), edges=cell_edges
    )
    return cells.filter(F.isnotnull("edges")).drop("row", "stretches", "cuts")


def _within_altitude_limits() -> Column:
    """Return whether the altitude is non-null and within the advisory's limits. A null limit is unbounded."""
    altitude_ft = metres_to_feet("baro_altitude")
    return altitude_ft.isNotNull() & altitude_ft.between(
        F.coalesce("base_ft", altitude_ft), F.coalesce("top_ft", altitude_ft)
    )


def _build_probes(points: DataFrame, key: str) -> Probes:
    return position_probes(
        points, point_from_columns(), F.col("ingestion_timestamp"), (key,)
    )


def _test_containment(probes: Probes, polygons: Spans, how: str) -> DataFrame:
    """Join points to active polygons by bounding box and flag whether each point is strictly ``inside``.

    Edges are exploded and re-aggregated in place, which compiles to a single loop, unlike a higher-order function.
    """
    point, edge = point_from_columns(), F.col("edge")
    is_active = F.col("ingestion_timestamp").between(
        F.col("first_seen"), F.col("last_seen")
    )
    candidates = salted_cell_join(
        probes, polygons, is_active & box_from_columns().contains(point), how
    )
    group_columns = candidates.drop("cell", "edges", "last_seen", *Box._fields).columns
    # Always keep the first edge so that no point is dropped from a left join.
    keep_edge = (F.zeroifnull("nth") == 0) | overlaps_latitude_range(
        edge, point.lat - TOLERANCE, point.lat + TOLERANCE
    )
    is_inside = (F.count_if(intersects_east_ray(edge, point)) % 2 == 1) & (
        F.count_if(is_on_edge(edge, point)) == 0
    )
    edges = candidates.select(
        *group_columns, F.posexplode_outer("edges").alias("nth", "edge")
    ).filter(keep_edge)
    return edges.groupBy(*group_columns).agg(is_inside.alias("inside"))


def _rings_intersect(left: Column, right: Column) -> Column:
    def contains_ring(outer: Column, inner: Column) -> Column:
        # If no edges intersect, a ring is either fully inside or fully outside, so testing one vertex is enough.
        first_edge = inner[0].edges[0]
        return contains_point(
            F.flatten(outer.edges), Point(first_edge.y1, first_edge.x1)
        )

    return (
        contains_ring(left, right)
        | contains_ring(right, left)
        | any_edge_pair(left, right, edges_meet)
    )
