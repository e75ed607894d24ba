"""Separate the tracks of aircraft that share one transponder address.

Every position starts as its own track segment. An ordered scan first links consecutive, regularly spaced positions
with the same callsign. Then, over a few passes, the end of one segment is linked to the start of another
if each is the other's best physically plausible match. Each pass allows a longer gap, so the widest searches
process only the few remaining endpoints. Endpoints are matched with the cell join, so an address's rows are never
collected into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.geo import (
    box_from_columns,
    radius_bounding_box,
    distance_km,
    offset_km,
    point_from_columns,
    point_from_struct,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.numbers import clamp, finite_or_null
from skyhazard.functions.times import seconds_between
from skyhazard.operators.cell_join import Probes, Spans, join_matching_pairs
from skyhazard.operators.components import with_components
from skyhazard.operators.fixes import step_seconds, filter_timed_positions
from skyhazard.operators.keys import earliest_per_key
from skyhazard.operators.timeline import Timeline, next_value, last_before
from skyhazard.operators.tracks import JUMP_KM_PER_S, is_jump
from skyhazard.sources.workspace import broadcast_if_small, materialize

_GAP_THRESHOLDS_S = (135, 900)
_POSITION_COLUMNS = ["icao24", "time_position", "latitude", "longitude"]
_DETAIL_COLUMNS = [
    "callsign",
    "origin_country",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
]

# A step that lasts this many times longer than the next one may have skipped a position without a callsign.
_MAX_SPEED_RATIO = 1.6

# Expected error of a correct link, as (base tolerance, additional tolerance per second of gap).
_POSITION_TOLERANCE_KM = (0.1, 0.01)
_VELOCITY_TOLERANCE_M_S = (4.0, 0.6)
_ALTITUDE_TOLERANCE_M = (30.0, 3.0)

# Cap each measure's residual so that one corrupt value does not break a track, but two do.
_MAX_RESIDUAL_PER_MEASURE = 8.0
_MAX_RESIDUAL = 10.0

# Weight of the time gap penalty, which favours the next position over a later one that fits equally well.
_GAP_WEIGHT = 5.0


def assign_track_ids(flights: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign a ``track_id``, the track's lowest ``seq``, to each timestamped position of the given ``icao24`` addresses.

    Within a track, time strictly increases, no step is a jump, and neighbours never conflict in callsign or country.
    """
    address_positions = filter_timed_positions(flights).join(
        broadcast_if_small(addresses), "icao24", "left_semi"
    )
    rows = materialize(
        address_positions.select("seq", *_POSITION_COLUMNS, *_DETAIL_COLUMNS)
    )
    positions = materialize(
        _with_motion(
            earliest_per_key(rows, _POSITION_COLUMNS, "seq")
        ).withColumnRenamed("seq", "node")
    )

    links = materialize(_find_steady_links(positions))
    cost = _link_cost()
    for gap_s in _GAP_THRESHOLDS_S:
        links = materialize(
            links.unionByName(
                _select_best_links(
                    _find_segment_endpoints(positions, links), cost, gap_s
                )
            )
        )

    components = materialize(
        with_components(positions.select("node", *_POSITION_COLUMNS), "node", links)
    )
    tracks = components.groupBy("component").agg(
        F.min("node").alias("track_id"), F.count("*").alias("track_positions")
    )
    return rows.join(components.join(tracks, "component"), _POSITION_COLUMNS).select(
        "seq",
        "icao24",
        "track_id",
        "track_positions",
        "time_position",
        "callsign",
        "latitude",
        "longitude",
    )


def _find_steady_links(positions: DataFrame) -> DataFrame:
    """Return ``(earlier, later)`` links for short, plausible, regularly spaced steps with the same callsign."""
    keys = ["icao24", "callsign", "origin_country"]
    previous = F.col("previous")
    with_callsign = positions.filter(F.isnotnull("callsign"))
    steps = Timeline.of(with_callsign, keys, ["time_position", "node"]).scan(
        with_callsign,
        previous=last_before(
            F.struct("node", "time_position", "latitude", "longitude")
        ),
        next_time=next_value(F.col("time_position")),
    )
    gap = step_seconds()
    next_gap = seconds_between("time_position", "next_time")
    is_steady = gap.between(1, _GAP_THRESHOLDS_S[0]) & (
        gap <= _MAX_SPEED_RATIO * next_gap
    )
    is_plausible = ~is_jump(
        distance_km(point_from_struct("previous"), point_from_columns()), gap
    )
    return steps.filter(is_steady & is_plausible).select(
        previous.node.alias("earlier"), F.col("node").alias("later")
    )


def _find_segment_endpoints(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the positions at which a track segment ``ends`` or ``starts``."""
    is_earlier = F.col("side") == 0
    linked_nodes = links.select(
        F.posexplode(F.array("earlier", "later")).alias("side", "node")
    )
    endpoint_flags = linked_nodes.groupBy("node").agg(
        F.bool_and(~is_earlier).alias("ends"), F.bool_and(is_earlier).alias("starts")
    )
    return materialize(
        positions.join(endpoint_flags, "node", "left")
        .fillna(True)
        .filter(F.col("ends") | F.col("starts"))
    )


def _select_best_links(endpoints: DataFrame, cost: Column, max_gap_s: int) -> DataFrame:
    """Return ``(earlier, later)`` links, keeping the lowest-cost one per segment start and then per segment end."""
    # Callsigns must match unless one is null. The channel key makes this an equi-join, so other pairs are never compared.
    callsign_key = F.concat(F.lit("="), "callsign")
    unknown_key = F.lit("unknown")
    wildcard_key = F.lit("anyone")
    end_join_key = F.explode(
        F.array(F.coalesce(callsign_key, unknown_key), wildcard_key)
    )
    start_join_key = F.explode(
        F.when(F.isnull("callsign"), F.array(wildcard_key)).otherwise(
            F.array(callsign_key, unknown_key)
        )
    )

    search_box = radius_bounding_box(point_from_columns(), max_gap_s * JUMP_KM_PER_S)
    ends = (
        endpoints.filter("ends")
        .withColumns(search_box.columns())
        .withColumn("channel", end_join_key)
    )
    ends = DEGREE_GRID.cover(
        ends.toDF(*(f"from_{name}" for name in ends.columns)), box_from_columns("from_")
    )
    starts = (
        endpoints.filter("starts")
        .withColumn("cell", DEGREE_GRID.cell(point_from_columns()))
        .withColumn("channel", start_join_key)
    )

    def matches_on(name: str) -> Column:
        return F.col(f"from_{name}") == F.col(name)

    from_time = F.col("from_time_position").cast("double")
    within_max_gap = seconds_between(from_time, "time_position").between(1, max_gap_s)
    candidates = join_matching_pairs(
        Probes(starts, F.col("time_position"), key=("node",)),
        Spans(ends, from_time, from_time + max_gap_s),
        matches_on("icao24")
        & matches_on("channel")
        & within_max_gap
        & ~matches_on("origin_country").eqNullSafe(False),
    )
    scored_links = (
        evaluate_once(candidates, cost=cost)
        .select("from_node", "node", "cost")
        .toDF("earlier", "later", "cost")
    )
    sort_key = F.struct("cost", "earlier", "later")
    best_per_start = earliest_per_key(
        scored_links.filter(F.isnotnull("cost")), ["later"], sort_key
    )
    return earliest_per_key(best_per_start, ["earlier"], sort_key).drop("cost")


def _link_cost() -> Column:
    """Return the cost of linking the ``from_`` position to the current one, or null if the step is implausible."""
    gap = seconds_between("from_time_position", "time_position")
    # A matching callsign is sufficient evidence for a link, even across an unobserved manoeuvre.
    residual = F.when(F.col("from_callsign") == F.col("callsign"), 0.0).otherwise(
        _motion_residual(gap)
    )
    is_plausible = ~is_jump(
        distance_km(
            point_from_columns("from_latitude", "from_longitude"), point_from_columns()
        ),
        gap,
    )
    return F.when(
        is_plausible & (residual <= _MAX_RESIDUAL),
        residual + _GAP_WEIGHT * F.log(gap + 10),
    )


def _motion_residual(gap: Column) -> Column:
    """Return the deviation from smooth motion between two positions, normalized by the tolerances."""

    def delta(name: str) -> Column:
        return F.col(name) - F.col(f"from_{name}")

    def expected_displacement(speed_col: str) -> Column:
        return (
            F.coalesce(
                F.col(speed_col) - delta(speed_col) / 2,
                speed_col,
                f"from_{speed_col}",
                F.lit(0.0),
            )
            * gap
        )

    def normalize(error: Column, tolerance: tuple[float, float]) -> Column:
        return clamp(
            F.try_divide(error, tolerance[0] + tolerance[1] * gap),
            0.0,
            _MAX_RESIDUAL_PER_MEASURE,
        )

    north, east = offset_km(
        point_from_columns("from_latitude", "from_longitude"), point_from_columns()
    )
    position_error = normalize(
        F.hypot(
            north - expected_displacement("north_m_s") / 1000,
            east - expected_displacement("east_m_s") / 1000,
        ),
        _POSITION_TOLERANCE_KM,
    )
    velocity_error = normalize(
        F.hypot(delta("north_m_s"), delta("east_m_s")), _VELOCITY_TOLERANCE_M_S
    )
    altitude_error = normalize(
        F.abs(delta("baro_altitude") - expected_displacement("vertical_rate")),
        _ALTITUDE_TOLERANCE_M,
    )
    # Position has double weight so that a large position error alone rejects a link.
    return 2 * position_error + velocity_error + altitude_error


def _with_motion(positions: DataFrame) -> DataFrame:
    speed = F.when(F.col("velocity").between(0, 400), F.col("velocity"))
    course = F.radians(finite_or_null("true_track"))
    velocity_cols = {
        "north_m_s": speed * F.cos(course),
        "east_m_s": speed * F.sin(course),
    }
    return positions.withColumns(
        {**velocity_cols, "callsign": F.nullif("callsign", F.lit(""))}
    ).drop("velocity", "true_track")
