"""Find the worst zone containing each position, without joining against the full zone history.

Zones never expire, so they accumulate where reports are frequent, and a full join scales with traffic times
reports. Most cannot affect the maximum grade: within a cell, a zone is *dominated* by an earlier zone of the
same grade that is never superseded and covers at least the same area. Dominated zones are pruned before the
join, which does not change the result. Of n zones scattered over a cell, on the order of sqrt(n) remain.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import box_from_columns
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.operators.cell_join import Spans
from skyhazard.operators.enrichment import summarize_zones
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.timeline import Timeline, min_before
from skyhazard.sources.workspace import materialize


def with_worst_zone(flights: DataFrame, zones: Spans) -> DataFrame:
    """Add ``worst``, the highest ``grade`` of the zone spans that contained a record at arrival time, or null."""
    return summarize_zones(flights, prune_dominated_zones(zones), worst=F.max("grade"))


def prune_dominated_zones(zones: Spans) -> Spans:
    """Drop zone spans that are dominated by the widest earlier open-ended span of the same ``grade``."""
    # Zones whose south-west corners are in the same degree square overlap a cell from the same corner.
    origin = {"west_degree": F.floor("west"), "south_degree": F.floor("south")}
    rows = zones.rows.withColumns(
        {**origin, "tiebreak": F.xxhash64("west", "south", "valid_to")}
    )
    timeline = Timeline.of(rows, ["cell", *origin, "grade"], ["valid_from", "tiebreak"])

    sides = DEGREE_GRID.sides_in_cell(box_from_columns())
    west, south, east, north = map(F.zeroifnull, sides)
    negated_extent = ((west - east) + (south - north)).alias("narrowness")
    open_ended_box = F.when(
        F.isnull("valid_to"), F.struct(negated_extent, *alias_columns(sides.columns()))
    )
    non_dominated = timeline.scan(rows, widest=min_before(open_ended_box)).filter(
        ~_is_dominated_by("widest")
    )
    return Spans(
        materialize(non_dominated.select(*zones.rows.columns)), zones.start, zones.end
    )


def _is_dominated_by(other_col: str) -> Column:
    box = box_from_columns()
    other_box = box_from_columns(f"{other_col}.")
    bounds_checks = (
        box.west >= other_box.west,
        box.south >= other_box.south,
        box.east <= other_box.east,
        box.north <= other_box.north,
    )
    # A side outside the cell is null and is treated as unbounded.
    return reduce(
        and_,
        (F.coalesce(check, F.lit(True)) for check in bounds_checks),
        F.isnotnull(other_col),
    )
