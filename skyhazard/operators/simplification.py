"""Douglas-Peucker track simplification in the longitude/latitude plane.

Typical tracks are simplified in NumPy, thousands per batch. A track too long to collect into one row is first
split in Spark using the same rule, one recursion level per iteration, so the result is the same either way.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.functions.numbers import clamp
from skyhazard.operators.fixes import deduplicate_fixes, with_previous_fix
from skyhazard.operators.keys import union_all
from skyhazard.operators.timeline import Timeline, last_before
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

# Maximum number of fixes collected into a single row.
MAX_PIECE_FIXES = 100_000

_DECIMALS = 9
_PIECE = ["icao24", "track_start", "piece_start"]
_FIX = ["time_position", "seq", "latitude", "longitude"]


def split_tracks(
    flights: DataFrame, max_gap_s: int = 900, max_step_deg: float = 2
) -> DataFrame:
    """Assign each fix a ``track_start``. A new track starts after a time gap or a jump in either coordinate."""
    previous = F.col("previous")
    step_deg = F.greatest(
        F.abs(F.col("latitude") - previous.latitude),
        F.abs(F.col("longitude") - previous.longitude),
    )
    start = F.when(
        previous.isNull() | (step_deg >= max_step_deg), F.col("time_position")
    )
    fixes = with_previous_fix(deduplicate_fixes(flights), max_gap_s).select(
        "icao24", *_FIX, start.alias("start")
    )
    fixes = materialize(fixes)
    with_previous_start = Timeline.of(fixes, ["icao24"], ["time_position"]).scan(
        fixes, earlier=last_before(F.col("start"))
    )
    return with_previous_start.select(
        "icao24", F.coalesce("start", "earlier").alias("track_start"), *_FIX
    )


def simplify_tracks(tracks: DataFrame, tolerance_deg: float = 0.01) -> DataFrame:
    """Reduce the output of ``split_tracks`` to the fixes needed to approximate each track within the tolerance."""
    segments = _split_long_segments(
        tracks.withColumn("piece_start", F.col("track_start")), tolerance_deg
    )

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets = xs.offsets.to_numpy() - xs.offsets[0].as_py()
        mask = _keep_mask(
            xs.flatten().to_numpy(), ys.flatten().to_numpy(), offsets, tolerance_deg
        )
        return pa.ListArray.from_arrays(offsets, mask)

    # Adjacent segments share a boundary fix. Emit it only from the earlier segment to avoid duplicates.
    should_emit = (F.col("fix.time_position") > F.col("piece_start")) | (
        F.col("piece_start") == F.col("track_start")
    )
    return (
        segments.groupBy(*_PIECE)
        .agg(F.sort_array(F.collect_list(F.struct(*_FIX))).alias("fixes"))
        .withColumn("kept", compute_keep_mask("fixes.longitude", "fixes.latitude"))
        .withColumn(
            "fix", F.explode(F.filter("fixes", lambda _, index: F.col("kept")[index]))
        )
        .filter(should_emit)
        .select(
            "fix.seq",
            "icao24",
            "track_start",
            "fix.time_position",
            "fix.latitude",
            "fix.longitude",
        )
    )


def _split_long_segments(segments: DataFrame, tolerance: float) -> DataFrame:
    """Split segments at the fix farthest from their chord until none exceeds ``MAX_PIECE_FIXES``."""
    completed = []
    while True:
        oversized = materialize(
            segments.groupBy(*_PIECE).count().filter(F.col("count") > MAX_PIECE_FIXES)
        )
        if oversized.isEmpty():
            return union_all([*completed, segments])
        completed.append(segments.join(oversized, _PIECE, "left_anti"))
        segments = materialize(
            _split_at_farthest_fix(
                segments.join(oversized, _PIECE, "left_semi"), tolerance
            )
        )


def _split_at_farthest_fix(segments: DataFrame, tolerance: float) -> DataFrame:
    fix = F.struct(*_FIX)
    segments = segments.join(
        materialize(
            segments.groupBy(*_PIECE).agg(F.min(fix).alias("a"), F.max(fix).alias("b"))
        ),
        _PIECE,
    )
    time = F.col("time_position")
    a = F.col("a")
    b = F.col("b")
    pivot = F.col("pivot")
    distance = F.rint(_distance_to_chord(a, b) * 10**_DECIMALS) / 10**_DECIMALS
    pivots = (
        segments.filter(distance > tolerance)
        .groupBy(*_PIECE)
        .agg(F.min_by(time, F.struct(-distance, time)).alias("pivot"))
    )
    is_endpoint = (time == a.time_position) | (time == b.time_position)
    segment_starts = F.array(
        F.when(F.coalesce(time <= pivot, is_endpoint), F.col("piece_start")),
        F.when(time >= pivot, pivot),
    )
    return (
        segments.join(pivots, _PIECE, "left")
        .withColumn("piece_start", F.explode(F.array_compact(segment_starts)))
        .select(*_PIECE, *_FIX)
    )


def _distance_to_chord(a: Column, b: Column) -> Column:
    dx = b.longitude - a.longitude
    dy = b.latitude - a.latitude
    px = F.col("longitude") - a.longitude
    py = F.col("latitude") - a.latitude
    fraction = clamp(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), 0.0, 1.0)
    return F.hypot(px - fraction * dx, py - fraction * dy)


def _keep_mask(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep for concatenated polylines. Each iteration splits all pending segments at once."""
    first, last = offsets[:-1], offsets[1:] - 1
    mask = np.zeros(len(x), dtype=bool)
    mask[first] = mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        interior = a + 1 + np.arange(sizes.sum()) - np.repeat(starts, sizes)

        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior] - x[a]
        py = y[interior] - y[a]
        length_sq = dx * dx + dy * dy
        fraction = np.clip(
            (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.round(np.hypot(px - fraction * dx, py - fraction * dy), _DECIMALS)

        max_distance = np.maximum.reduceat(distance, starts)
        pivot = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), interior, len(x)),
            starts,
        )
        should_split = max_distance > tolerance
        mask[pivot[should_split]] = True
        first = np.r_[first[should_split], pivot[should_split]]
        last = np.r_[pivot[should_split], last[should_split]]
    return mask
