"""Compute exact counts of traffic in zones without materializing position-zone pairs.

Zones never expire, so where reports are frequent each position lies in thousands of them. To count those, each
cell's positions and zone versions are packed into bounded-size batches (*bundles*), and the bundle pairs that
overlap in time are distributed across all tasks. Each spatial or validity bound of a zone is a range predicate on
one sorted column of the other bundle. The matches are therefore the intersection of six precomputed bitmaps, and one
machine instruction evaluates dozens of pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    Box,
    box_from_columns,
    point_from_columns,
    square_bounding_box,
)
from skyhazard.functions.grid import DEGREE_GRID, Grid
from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.operators.timeline import Timeline, sum_before
from skyhazard.operators.zones import (
    HALF_WIDTH,
    buffer_report_zones,
    is_valid_at,
    find_version_starts,
)
from skyhazard.session import run_concurrently, spread
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

# Maximum rows per bundle, which gives about 2 MB of bitmaps per column.
BUNDLE_ROWS = 4096

# Maximum bundles from each side per block. Larger blocks need less replication, but are distributed less evenly.
BLOCK_BUNDLES = 4

# Tiles are wider than a zone, so that a position is replicated to only 2.25 tiles on average.
_TILES = Grid(per_degree=1 / 2)
_NEVER = 2**63 - 1

_POSITION = ["seq", "latitude", "longitude", "ingestion_timestamp"]
_VERSION = ["valid_from", "valid_to", *Box._fields, "set_at"]
_BLOCK = ["cell", "traffic_block", "zone_block"]


def count_traffic_per_zone(
    flights: DataFrame, updates: DataFrame, stale_after_s: float
) -> DataFrame:
    """Count ``positions``, ``aircraft`` and ``stale_positions`` for each zone with traffic, keyed by ``first_set``.

    Each version is assigned to the tile of its centre, and the traffic near a tile is bundled by aircraft, so distinct
    aircraft counts are additive across bundles. Addresses are listed explicitly only where they could be double
    counted: at the two boundaries of a bundle, and for a zone whose versions span several bundles.
    """
    versions = materialize(
        _timestamped_versions(updates).withColumn(
            "cell", _TILES.cell(point_from_columns())
        )
    )
    tiled_positions = _TILES.cover(
        flights.filter(point_from_columns().usable),
        square_bounding_box(point_from_columns(), HALF_WIDTH),
    )
    positions = _prefilter_positions(versions, tiled_positions).withColumn(
        "address_hash", F.hash("icao24")
    )
    partial_counts = _map_batch_pairs(
        positions.select("cell", *_POSITION, "icao24", "address_hash"),
        ["address_hash", "seq"],
        versions.select("cell", *_VERSION, "first_set", "version", "lasting"),
        ["first_set", "version"],
        partial(_count_traffic, stale_after_s=stale_after_s),
        "first_set bigint, positions bigint, stale bigint, unlisted bigint, listed array<string>",
    )
    # Exploding repeats a row's counts, so sum them only for its first listed aircraft.
    is_first = F.zeroifnull("nth") == 0
    sums = (
        F.sum(F.when(is_first, F.col(name))).alias(name)
        for name in ("positions", "stale", "unlisted")
    )
    return (
        partial_counts.select("*", F.posexplode_outer("listed").alias("nth", "icao24"))
        .groupBy("first_set", "icao24")
        .agg(*sums)
        .groupBy("first_set")
        .agg(
            F.sum("positions").alias("positions"),
            (F.sum("unlisted") + F.count("icao24")).alias("aircraft"),
            F.sum("stale").alias("stale_positions"),
        )
    )


def count_zones_per_position(
    flights: DataFrame, updates: DataFrame, ages_s: Sequence[float]
) -> DataFrame:
    """Count the ``zones`` containing each matched position and, in ``younger``, those no older than each age."""
    versions = DEGREE_GRID.cover(
        materialize(_timestamped_versions(updates)), box_from_columns()
    )
    positions = flights.filter(point_from_columns().usable).withColumn(
        "cell", DEGREE_GRID.cell(point_from_columns())
    )
    partial_counts = _map_batch_pairs(
        _prefilter_positions(versions, positions).select("cell", *_POSITION),
        ["seq"],
        versions.select("cell", *_VERSION, "lasting"),
        ["lasting", "valid_from"],
        partial(_count_zones, ages_s=ages_s),
        "seq bigint, ingestion_timestamp double, zones bigint, younger array<bigint>",
    )
    counts_by_age = F.array(*(F.sum(F.col("younger")[i]) for i in range(len(ages_s))))
    # The aggregation needs about as much memory as the bundles, so materialize first to keep a task from holding both.
    per_position = materialize(partial_counts).groupBy("seq", "ingestion_timestamp")
    return per_position.agg(
        F.sum("zones").alias("zones"), counts_by_age.alias("younger")
    )


def _timestamped_versions(updates: DataFrame) -> DataFrame:
    """Return zone versions with their centre and ``set_at``, the time they were last sent."""
    starts = find_version_starts(
        updates.withColumnRenamed("ingestion_timestamp", "set_at"), ["seq"], ["set_at"]
    )
    validity_cols = {
        "valid_from": F.col("seq"),
        "lasting": F.isnull("valid_to"),
        "valid_to": F.coalesce("valid_to", F.lit(_NEVER)),
    }
    return (
        buffer_report_zones(starts)
        .withColumns(validity_cols)
        .select(*point_from_columns(), *_VERSION, "first_set", "version", "lasting")
    )


def _prefilter_positions(versions: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep positions within the overall bounding box and validity range of their cell's zone versions.

    The broadcast has one row per cell, so its size is bounded by the grid.
    """
    lower_bounds = (F.min(name).alias(name) for name in ("valid_from", "west", "south"))
    upper_bounds = (F.max(name).alias(name) for name in ("valid_to", "east", "north"))
    extents = versions.groupBy(F.col("cell").alias("zone_cell")).agg(
        *lower_bounds, *upper_bounds
    )
    within_extent = (
        (F.col("cell") == F.col("zone_cell"))
        & box_from_columns().contains(point_from_columns())
        & is_valid_at(F.col("seq"))
    )
    return positions.join(F.broadcast(extents), within_extent, "left_semi")


def _map_batch_pairs(
    positions: DataFrame,
    position_order: Sequence[str],
    versions: DataFrame,
    version_order: Sequence[str],
    count: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``count`` to each pair of position and version bundles that share a cell and overlap in time."""

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = [bundle for batch in batches for bundle in batch.to_struct_array()]
        bundles_by_side = (
            [bundle for bundle in bundles if bundle[side].is_valid]
            for side in ("positions", "versions")
        )
        for traffic, zones in product(*bundles_by_side):
            if (
                zones["start"].as_py() < traffic["end"].as_py()
                and traffic["start"].as_py() <= zones["end"].as_py()
            ):
                pair = traffic["positions"], zones["versions"]
                yield count(
                    *(pa.RecordBatch.from_struct_array(rows.values) for rows in pair)
                )

    traffic, zones = run_concurrently(
        positions.sparkSession,
        partial(_bundles, positions, position_order, "seq", "seq"),
        partial(_bundles, versions, version_order, "valid_from", "valid_to"),
    )
    return (
        spread(_replicate_to_blocks(traffic, zones), *_BLOCK)
        .groupBy(*_BLOCK)
        .applyInArrow(count_block, schema)
    )


def _replicate_to_blocks(traffic: DataFrame, zones: DataFrame) -> DataFrame:
    """Replicate position and version bundles so that each time-overlapping pair in a cell shares exactly one block.

    A block holds only a few bundles from each side, so a hot cell is spread over many tasks. Blocks are assigned from
    bundle metadata alone, which lets the traffic be shuffled directly to the tasks that count it.
    """
    traffic = traffic.toDF("cell", "nth", "start", "end", "positions")
    traffic = traffic.withColumn(
        "traffic_block", F.floor(F.col("nth") / BLOCK_BUNDLES)
    ).drop("nth")
    zones = zones.toDF("cell", "nth", "start", "end", "versions")

    block_ranges = traffic.groupBy("cell", "traffic_block").agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    overlaps_block = (F.col("start") < F.col("last")) & (F.col("first") <= F.col("end"))
    candidates = (
        block_ranges.join(zones, "cell")
        .filter(overlaps_block)
        .select("cell", "traffic_block", "nth")
    )
    bundle_index = (
        F.row_number().over(Window.partitionBy("cell", "traffic_block").orderBy("nth"))
        - 1
    )
    assignments = materialize(
        candidates.withColumn("zone_block", F.floor(bundle_index / BLOCK_BUNDLES))
    )
    # Safe to broadcast, because the grid bounds the number of cells.
    last_block_per_cell = F.broadcast(
        assignments.groupBy("cell").agg(F.max("zone_block").alias("last_block"))
    )

    traffic = traffic.join(last_block_per_cell, "cell").withColumn(
        "zone_block", F.explode(F.sequence(F.lit(0), "last_block"))
    )
    zones = assignments.join(zones.hint("merge"), ["cell", "nth"])
    return traffic.drop("last_block").unionByName(
        zones.drop("nth"), allowMissingColumns=True
    )


def _bundles(rows: DataFrame, order: Sequence[str], start: str, end: str) -> DataFrame:
    """Return one row per bundle: its cell, index within the cell, minimum ``start``, maximum ``end`` and rows."""
    ranked = Timeline.of(rows, ["cell"], order).scan(rows, rank=sum_before(F.lit(1)))
    bundles = ranked.groupBy("cell", F.floor(F.col("rank") / BUNDLE_ROWS))
    return materialize(
        bundles.agg(
            F.min(start),
            F.max(end),
            F.collect_list(F.struct(*rows.drop("cell").columns)),
        )
    )


class _BitmapIndex:
    """A bitmap index for range queries on a bundle. Bitmaps are integers with one bit per row, at the given offset."""

    def __init__(self, bundle: pa.RecordBatch, bit_offsets: np.ndarray) -> None:
        self._bundle = bundle
        self._bits = 1 << bit_offsets.astype(object)

    def below(
        self, name: str, thresholds: pa.Array, or_equal: bool = False
    ) -> np.ndarray:
        """Return, for each threshold, a bitmap of the rows whose column value is below it."""
        values = self._bundle[name].to_numpy()
        order = values.argsort()
        bitmaps = np.append(0, self._bits[order].cumsum())
        return bitmaps[
            values[order].searchsorted(thresholds, "right" if or_equal else "left")
        ]

    def above(
        self, name: str, thresholds: pa.Array | np.ndarray, or_equal: bool = False
    ) -> np.ndarray:
        """Return, for each threshold, a bitmap of the rows whose column value is above it."""
        values = self._bundle[name].to_numpy()
        order = values.argsort()
        bitmaps = np.append(0, self._bits[order[::-1]].cumsum())[::-1]
        return bitmaps[
            values[order].searchsorted(thresholds, "left" if or_equal else "right")
        ]


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.fromiter(map(int.bit_count, bitmaps), np.int64, len(bitmaps))


def _count_zones(
    positions: pa.RecordBatch, versions: pa.RecordBatch, ages_s: Sequence[float]
) -> pa.RecordBatch:
    zones = _BitmapIndex(versions, np.arange(len(versions)))
    seq, lat, lon, ingested_at = (positions[name] for name in _POSITION)
    matches = zones.below("valid_from", seq) & zones.above(
        "valid_to", seq, or_equal=True
    )
    matches &= zones.below("west", lon) & zones.above("east", lon)
    matches &= zones.below("south", lat) & zones.above("north", lat)

    has_match = matches != 0
    matches = matches[has_match]
    seq = seq.filter(has_match)
    ingested_at = ingested_at.to_numpy()[has_match]
    recent = zones.above(
        "set_at", ingested_at[:, None] - np.array(ages_s), or_equal=True
    )
    counts_by_age = pa.ListArray.from_arrays(
        np.arange(len(ingested_at) + 1) * len(ages_s),
        _bit_counts((matches[:, None] & recent).ravel()),
    )
    return pa.record_batch(
        {
            "seq": seq,
            "ingestion_timestamp": ingested_at,
            "zones": _bit_counts(matches),
            "younger": counts_by_age,
        }
    )


def _count_traffic(
    positions: pa.RecordBatch, versions: pa.RecordBatch, stale_after_s: float
) -> pa.RecordBatch:
    positions = positions.sort_by("icao24")
    versions = versions.sort_by([("first_set", "ascending"), ("version", "ascending")])
    addresses = positions["icao24"].dictionary_encode(null_encoding="encode")
    aircraft_indices = addresses.indices.to_numpy()
    # Reserve a carry bit after each aircraft's position bits.
    bit_offsets = np.arange(len(positions)) + aircraft_indices
    last_rows = np.bincount(aircraft_indices).cumsum() - 1

    traffic = _BitmapIndex(positions, bit_offsets)
    matches = traffic.above("seq", versions["valid_from"]) & traffic.below(
        "seq", versions["valid_to"], or_equal=True
    )
    matches &= traffic.above("longitude", versions["west"]) & traffic.below(
        "longitude", versions["east"]
    )
    matches &= traffic.above("latitude", versions["south"]) & traffic.below(
        "latitude", versions["north"]
    )
    stale = matches & traffic.above(
        "ingestion_timestamp", versions["set_at"].to_numpy() + stale_after_s
    )

    zones, starts, n_versions = np.unique(
        versions["first_set"], return_index=True, return_counts=True
    )
    matches, stale = (
        np.bitwise_or.reduceat(bitmaps, starts) for bitmaps in (matches, stale)
    )
    latest = versions.take(starts + n_versions - 1)
    is_complete_zone = np.array(latest["lasting"]) & (
        latest["version"].to_numpy() == n_versions
    )
    hashes = positions["address_hash"].to_numpy()[last_rows]
    is_complete_aircraft = (
        (hashes.min() < hashes)
        & (hashes < hashes.max())
        & np.array(addresses.dictionary.is_valid())
    )

    aircraft_in_zone = _any_bit_per_segment(matches, bit_offsets[last_rows] + 1)
    is_listed = aircraft_in_zone & ~(is_complete_zone[:, None] & is_complete_aircraft)
    n_listed = is_listed.sum(axis=1)
    listed_addresses = pa.ListArray.from_arrays(
        np.append(0, n_listed.cumsum()),
        addresses.dictionary.take(is_listed.nonzero()[1]),
    )
    counts = {
        "positions": _bit_counts(matches),
        "stale": _bit_counts(stale),
        "unlisted": aircraft_in_zone.sum(axis=1) - n_listed,
    }
    return pa.record_batch(
        {"first_set": zones, **counts, "listed": listed_addresses}
    ).filter(matches != 0)


def _any_bit_per_segment(bitmaps: np.ndarray, carry_offsets: np.ndarray) -> np.ndarray:
    """Return whether each bitmap segment has any bit set. Adding all ones to a nonzero segment sets its carry bit."""
    n_bits = int(carry_offsets[-1]) + 1
    ones = (1 << n_bits) - 1 - (1 << carry_offsets.astype(object)).sum()
    packed_sums = b"".join(
        total.to_bytes(n_bits // 8 + 1, "little") for total in bitmaps + ones
    )
    masks = (1 << carry_offsets % 8).astype(np.uint8)
    return (
        np.frombuffer(packed_sums, np.uint8).reshape(len(bitmaps), -1)[
            :, carry_offsets // 8
        ]
        & masks
        != 0
    )
