"""Group turbulence zones into regions of overlapping squares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import box_from_columns
from skyhazard.operators.components import with_components
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.timeline import Timeline, min_before
from skyhazard.sources.workspace import materialize

# (east, north) offsets to half of a cell's neighbours; the other half are covered by symmetry.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_ROW_STRIDE = 1000


def assign_overlap_regions(zones: DataFrame) -> DataFrame:
    """Assign each one-degree square (``zone_id``, bounds and ``last_seq``) to a region of overlapping squares.

    Avoids a pairwise join of zones. Squares centred in the same one-degree cell all overlap, so the cells are
    the graph nodes. There are fewer than 66,000 cells worldwide, which bounds the broadcast size.
    """
    centre_cell = F.floor(F.col("south") + 0.5) * _ROW_STRIDE + F.floor(
        F.col("west") + 0.5
    )
    zones = materialize(
        zones.select(
            "zone_id", "last_seq", *box_from_columns(), centre_cell.alias("home")
        )
    )

    extent_aggs = {
        "west": F.min("west"),
        "south": F.min("south"),
        "east": F.max("east"),
        "north": F.max("north"),
    }
    cells = zones.groupBy("home").agg(
        *alias_columns(
            {"region_id": F.min("last_seq"), "zones": F.count("*"), **extent_aggs}
        )
    )
    cells = materialize(with_components(cells, "home", _find_connected_cells(zones)))
    region_aggs = alias_columns(
        {"region_id": F.min("region_id"), "zones": F.sum("zones"), **extent_aggs}
    )
    regions = cells.groupBy("component").agg(*region_aggs)
    region_lookup = cells.select("home", "component").join(regions, "component")
    return (
        zones.select("zone_id", "home")
        .join(F.broadcast(region_lookup), "home")
        .select(
            "zone_id",
            "region_id",
            "zones",
            *alias_columns(box_from_columns().columns("region_"))
        )
    )


def _find_connected_cells(zones: DataFrame) -> DataFrame:
    """Return pairs of adjacent cells where a square in one overlaps a square in the other.

    Each square has a min and a max corner in (u, v) coordinates oriented towards the neighbouring cell. A square
    overlaps one in that cell if its max corner exceeds the other's min corner on both axes. A sweep line along u
    tracks the running minimum v of the min corners and detects any overlap in a single ordered pass.
    """
    centre_cell = F.col("home")
    is_start = F.col("begins")
    events = []
    for east_offset, north_offset in _DIRECTIONS:
        cell_offset = north_offset * _ROW_STRIDE + east_offset
        max_corner, min_corner = _facing_corners(east_offset, north_offset)
        for cell, is_min_corner, (u, v) in (
            (centre_cell, False, max_corner),
            (centre_cell - cell_offset, True, min_corner),
        ):
            event = {
                "a": cell,
                "b": cell + cell_offset,
                "u": u,
                "v": v,
                "begins": F.lit(is_min_corner),
            }
            events.append(F.struct(*alias_columns(event)))

    sweep_events = materialize(
        zones.select(F.inline(F.array(*events)))
        .groupBy("a", "b", "u", "begins")
        .agg(F.when(is_start, F.min("v")).otherwise(F.max("v")).alias("v"))
    )
    with_running_min = Timeline.of(sweep_events, ["a", "b"], ["u", "begins"]).scan(
        sweep_events, lowest=min_before(F.when(is_start, F.col("v")))
    )
    return with_running_min.filter(~is_start & (F.col("lowest") < F.col("v"))).select(
        "a", "b"
    )


def _facing_corners(
    east_offset: int, north_offset: int
) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """Return a square's max and min corners along a direction. An axis with a zero offset always overlaps."""
    west, south, east, north = box_from_columns()
    if north_offset == 0:
        return (F.lit(1.0), east), (F.lit(0.0), west)
    if east_offset == 0:
        return (F.lit(1.0), north), (F.lit(0.0), south)
    return (
        ((east, north), (west, south))
        if north_offset > 0
        else ((east, -south), (west, -north))
    )
