"""Turbulence zones: square areas that are created, updated and moved by pilot reports.

Zones are keyed by report type and observation time rather than location, so a later report can move a zone.
Zones never expire. A position is matched against the zone state from all updates that arrived strictly before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    box_from_columns,
    distance_km,
    point_from_columns,
    point_from_struct,
    square_bounding_box,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.numbers import column, is_finite
from skyhazard.operators.cell_join import Spans
from skyhazard.operators.keys import composite_sort_key, latest_per_key
from skyhazard.operators.timeline import (
    Timeline,
    first_per_key,
    next_value,
    last_before,
    sum_before,
    sum_per_key,
)
from skyhazard.sources.workspace import materialize

# Distance in degrees from a report's position to each edge of its zone.
HALF_WIDTH = 0.5

# Report columns that a zone is derived from.
ZONE_SOURCE_COLUMNS = (
    "turbulence_type",
    "time_observed",
    "latitude",
    "longitude",
    "turbulence_intensity",
)

_CONTENT_COLUMNS = ("latitude", "longitude", "hazard_type")


def has_finite_coordinates() -> Column:
    """Return whether a report has the finite coordinates required for a zone. Never evaluates to null."""
    return F.coalesce(is_finite("latitude") & is_finite("longitude"), F.lit(False))


def derive_zone_ids(reports: DataFrame) -> DataFrame:
    """Add ``zone_id`` by concatenating the turbulence type and observation time, rendering nulls as ``None``."""
    key_parts = (
        F.coalesce(name, F.lit("None")) for name in ("turbulence_type", "time_observed")
    )
    return reports.withColumn("zone_id", F.concat_ws("_", *key_parts))


def zone_updates(reports: DataFrame) -> DataFrame:
    """Convert stored reports with finite coordinates to zone updates using ``message_zone_updates``."""
    return message_zone_updates(reports.filter(has_finite_coordinates()))


def message_zone_updates(reports: DataFrame) -> DataFrame:
    """Convert valid messages to zone updates by adding ``zone_id`` and renaming the intensity to ``hazard_type``.

    Every message produces an update, even if a coordinate overflows a double.
    """
    return derive_zone_ids(reports).withColumnRenamed(
        "turbulence_intensity", "hazard_type"
    )


def buffer_report_zones(zones: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """Add a square bounding box around each position, as four bounds and as ``corners`` (SW, SE, NE, NW)."""
    if not half_width > 0:
        raise ValueError(f"half_width must be positive, not {half_width}")
    west, south, east, north = bbox = square_bounding_box(
        point_from_columns(), half_width
    )
    corners = [(west, south), (east, south), (east, north), (west, north)]
    ring = F.array(
        *(F.struct(lon.alias("lon"), lat.alias("lat")) for lon, lat in corners)
    )
    return zones.withColumns({**bbox.columns(), "corners": ring})


def upsert_hazard_zones(
    updates: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest state of each zone with its first and last ``seq``, for batch or streaming input.

    The ``tiebreakers`` columns order updates that have the same ``seq``.
    """
    zone_states = updates.select(
        "zone_id", *_CONTENT_COLUMNS, F.col("seq").alias("last_seq"), *tiebreakers
    )
    sort_key = composite_sort_key(["last_seq", *tiebreakers])
    return latest_per_key(
        zone_states,
        ["zone_id"],
        sort_key,
        first_seq=F.min("last_seq"),
        messages=F.count("*"),
    )


def diff_zones(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the zones changed by merging ``incoming`` into ``stored``, with the change type in ``action``."""

    def pack_state(zones: DataFrame, alias: str) -> DataFrame:
        return zones.select(
            "zone_id", F.struct(*_CONTENT_COLUMNS, "first_seq", "last_seq").alias(alias)
        )

    old = F.col("old")
    new = F.col("new")
    latest = F.col("winner")
    action = (
        F.when(old.isNull(), "inserted")
        .when(
            (latest.latitude != old.latitude) | (latest.longitude != old.longitude),
            "moved",
        )
        .when(~latest.hazard_type.eqNullSafe(old.hazard_type), "relabelled")
        .otherwise("kept")
    )
    first_seq = F.least(old.first_seq, new.first_seq)
    return (
        pack_state(incoming, "new")
        .join(pack_state(stored, "old"), "zone_id", "left")
        .filter(
            old.isNull()
            | (new.last_seq > old.last_seq)
            | (new.first_seq < old.first_seq)
        )
        .withColumn("winner", F.when(old.last_seq >= new.last_seq, old).otherwise(new))
        .withColumn("winner", latest.withField("first_seq", first_seq))
        .select("zone_id", "winner.*", action.alias("action"))
    )


def build_zone_versions(
    updates: DataFrame,
    half_width: float = HALF_WIDTH,
    arrival: Sequence[str] = ("seq",),
    extra_tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the SCD Type 2 zone history: one row per version, valid over ``(valid_from, valid_to]``.

    ``arrival`` orders the updates; positions are compared against its first column. Duplicate updates do not
    start a new version unless a column in ``extra_tracked_columns`` differs. ``first_set`` is the arrival key
    of the zone's first update and gives the zone a stable sort order in label lists.
    """
    versions = buffer_report_zones(
        find_version_starts(updates, arrival, extra_tracked_columns), half_width
    )
    validity_columns = F.col(arrival[0]).alias("valid_from"), "valid_to"
    state_columns = (
        "hazard_type",
        *box_from_columns(),
        "reports",
        "first_set",
        *extra_tracked_columns,
    )
    return versions.select("zone_id", "version", *validity_columns, *state_columns)


def find_version_starts(
    updates: DataFrame,
    arrival: Sequence[str],
    extra_tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each zone version's first update, with ``version``, ``valid_to``, ``reports`` and ``first_set``."""
    tracked_columns = [*_CONTENT_COLUMNS, *extra_tracked_columns]
    zone_states = updates.select("zone_id", *arrival, *tracked_columns)
    timeline = Timeline.of(zone_states, ["zone_id"], arrival)
    numbered_states = timeline.scan(
        zone_states,
        previous=last_before(F.struct(*tracked_columns)),
        row=sum_before(F.lit(1)),
        rows=sum_per_key(F.lit(1)),
    )
    version_starts = numbered_states.filter(
        ~F.struct(*tracked_columns).eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = timeline.scan(
        timeline.settled(version_starts),
        earlier_versions=sum_before(F.lit(1)),
        valid_to=next_value(F.col(arrival[0])),
        next_row=next_value(F.col("row")),
        first_set=first_per_key(column(composite_sort_key(arrival))),
    )
    return versions.select(
        *zone_states.columns,
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "valid_to",
        (F.coalesce("next_row", "rows") - F.col("row")).alias("reports"),
        "first_set",
    )


def zone_spans(versions: DataFrame, *columns: str | Column) -> Spans:
    """Prepare zone versions for a grid cell join, keeping their bounds, validity interval and the given columns."""
    pruned_versions = materialize(
        versions.select("valid_from", "valid_to", *box_from_columns(), *columns)
    )
    return Spans(
        DEGREE_GRID.cover(pruned_versions, box_from_columns()),
        F.col("valid_from"),
        F.col("valid_to"),
    )


def is_valid_at(arrival: Column) -> Column:
    """Return whether ``arrival`` falls within a zone version's validity interval."""
    return (F.col("valid_from") < arrival) & (
        F.isnull("valid_to") | (arrival <= F.col("valid_to"))
    )


def find_zone_id_collisions(reports: DataFrame) -> DataFrame:
    """Find zone IDs shared by reports from different locations, with each zone's move count and longest move."""
    zone_locations = derive_zone_ids(
        reports.filter(point_from_columns().in_range)
    ).select("zone_id", "seq", "latitude", "longitude")
    location = F.struct("latitude", "longitude")
    transitions = Timeline.of(zone_locations, ["zone_id"], ["seq"]).scan(
        zone_locations, previous=last_before(location)
    )
    return (
        transitions.groupBy("zone_id")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("latitude", "longitude").alias("places"),
            F.count_if(location != F.col("previous")).alias("moves"),
            F.max(
                distance_km(point_from_struct("previous"), point_from_columns())
            ).alias("longest_move_km"),
        )
        .filter(F.col("places") > 1)
    )
