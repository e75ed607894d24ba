"""Compute exact spatiotemporal neighbour counts without generating a row per neighbour pair.

In a dense outbreak nearly all reports are neighbours, and a self-join would produce every such pair. Instead, the
sites in each grid cell are grouped into size-limited *batches* (identified by ``bundle``) along a Z-order curve
over space and time, so denser sites give tighter batch bounds. When all site pairs across two batches are within
the threshold, each batch's total weight is added to the other's counts. Only batch pairs that may match partially
are distributed across tasks for a pairwise matrix comparison in NumPy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    EARTH_RADIUS_KM,
    box_from_columns,
    radius_bounding_box,
    point_from_columns,
    unit_vector,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.operators.cell_join import Probes, Spans, join_matching_pairs
from skyhazard.operators.timeline import Timeline, sum_before
from skyhazard.session import spread
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

# Maximum number of sites per batch, which limits the comparison matrix to 8 MB.
BUNDLE_SITES = 1024

_CURVE_BITS = 10
# Tolerance well above the floating-point error in a distance between unit vectors.
_CHORD_MARGIN = 1e-7

_FIELDS = ["unit", "site_id", "weight", "at", "x", "y", "z"]
_FINDINGS = "id bigint, other bigint, weight bigint"

SiteBatch = dict[str, np.ndarray]


@dataclass(frozen=True)
class NeighbourThreshold:
    """Maximum distance and time difference for two sites to count as neighbours."""

    km: float
    seconds: float


def find_neighbours(
    sites: DataFrame, threshold: NeighbourThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return weighted neighbour counts ``(site_id, neighbours)`` and adjacent unit pairs ``(unit, other_unit)``.

    Each site needs a ``site_id``, a position, a time ``at``, a positive ``weight`` and a ``unit`` grouping key.
    A site counts as its own neighbour. Each unit pair appears once, lower ID first. ``sites`` is read twice.
    """
    compare = partial(
        _compare_site_batches,
        min_cosine=math.cos(threshold.km / EARTH_RADIUS_KM),
        seconds=threshold.seconds,
    )
    batches = _bundles(sites, threshold)
    pairs = materialize(_candidate_batch_pairs(batches, threshold))
    batch_sites = batches.select("bundle", "sites")
    partial_pairs = (
        pairs.filter(~F.col("whole"))
        .join(batch_sites, "bundle")
        .join(batch_sites.toDF("later", "later_sites"), "later")
    )
    compared = (
        spread(partial_pairs, "bundle", "later")
        .select("sites", "later_sites")
        .mapInArrow(compare, _FINDINGS)
    )
    results = compared.union(
        _aggregate_fully_matched_pairs(pairs.filter("whole").drop("whole"), batch_sites)
    )
    results = materialize(
        results.groupBy("id", "other").agg(F.sum("weight").alias("weight"))
    )
    is_count = F.col("id") == F.col("other")
    return (
        results.filter(is_count).select("id", "weight").toDF("site_id", "neighbours"),
        results.filter(~is_count).select("id", "other").toDF("unit", "other_unit"),
    )


def _bundles(sites: DataFrame, threshold: NeighbourThreshold) -> DataFrame:
    """Return one row per batch with its cell, time range, extent, search bounding box and ``sites`` sorted by unit."""
    scaled_time = F.col("at") / threshold.seconds
    indexed = sites.withColumns(
        {
            "cell": DEGREE_GRID.cell(point_from_columns()),
            "period": F.floor(scaled_time),
            "curve": _z_order(*point_from_columns(), scaled_time),
        }
    )
    ranked = Timeline.of(indexed, ["cell"], ["period", "curve", "site_id"]).scan(
        indexed, rank=sum_before(F.lit(1))
    )
    return materialize(
        ranked.withColumns(
            {
                **unit_vector(point_from_columns()),
                **radius_bounding_box(point_from_columns(), threshold.km).columns(),
            }
        )
        .groupBy("cell", F.floor(F.col("rank") / BUNDLE_SITES).alias("nth"))
        .agg(
            F.min("site_id").alias("bundle"),
            F.min("at").alias("earliest"),
            F.max("at").alias("latest"),
            *(F.min(side).alias(side) for side in ("west", "south")),
            *(F.max(side).alias(side) for side in ("east", "north")),
            F.array(*(F.array(F.min(axis), F.max(axis)) for axis in "xyz")).alias(
                "extent"
            ),
            F.sort_array(F.collect_list(F.struct(*_FIELDS))).alias("sites"),
        )
    )


def _z_order(*coordinates: Column) -> Column:
    """Compute the Z-order (Morton) index by interleaving the bits of the coordinates' fractional parts."""
    bit_strings = (
        F.bin(F.floor(F.pmod(value, F.lit(1.0)) * 2**_CURVE_BITS))
        for value in coordinates
    )
    # Parsing a binary string as octal spaces its digits three bits apart.
    return sum(
        F.conv(bits, 8, 10).cast("bigint") * 2**axis
        for axis, bits in enumerate(bit_strings)
    )


def _candidate_batch_pairs(
    batches: DataFrame, threshold: NeighbourThreshold
) -> DataFrame:
    """Pair each batch with itself and every ``later`` batch in range. ``whole`` means all their site pairs match."""
    start = F.col("earliest")
    end = F.col("latest") + (threshold.seconds + 1)
    later_start = F.col("later_start")
    later_batches = batches.select("cell", "bundle", "earliest", "latest", "extent")
    is_ordered = (later_start > start) | (F.col("later") >= F.col("bundle"))

    extent = F.col("extent")
    later_extent = F.col("later_extent")
    min_deltas, max_deltas = (
        [extent[axis][side] - later_extent[axis][1 - side] for axis in range(3)]
        for side in (0, 1)
    )
    min_distance = F.sqrt(
        sum(
            F.greatest(low, -high, F.lit(0.0)) ** 2
            for low, high in zip(min_deltas, max_deltas)
        )
    )
    max_distance = F.sqrt(
        sum(F.greatest(-low, high) ** 2 for low, high in zip(min_deltas, max_deltas))
    )
    chord = 2 * math.sin(threshold.km / EARTH_RADIUS_KM / 2)
    max_time_diff = F.greatest(
        F.col("later_end") - start, F.col("latest") - later_start
    )
    is_full_match = (
        (max_distance <= chord - _CHORD_MARGIN)
        & (max_time_diff <= threshold.seconds)
        & (F.col("later") != F.col("bundle"))
    )
    return join_matching_pairs(
        Probes(
            later_batches.toDF(
                "cell", "later", "later_start", "later_end", "later_extent"
            ),
            later_start,
            key=("later",),
        ),
        Spans(DEGREE_GRID.cover(batches.drop("sites"), box_from_columns()), start, end),
        later_start.between(start, end)
        & is_ordered
        & (min_distance <= chord + _CHORD_MARGIN),
    ).select("bundle", "later", is_full_match.alias("whole"))


def _aggregate_fully_matched_pairs(
    pairs: DataFrame, batch_sites: DataFrame
) -> DataFrame:
    """Compute the equivalent of ``_compare_site_batches`` for batch pairs in which all site pairs match."""
    total_weight = F.aggregate(
        "sites.weight", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    totals = batch_sites.select(
        "bundle",
        total_weight.alias("weight"),
        F.array_distinct("sites.unit").alias("units"),
    )
    symmetric_pairs = pairs.union(pairs.select("later", "bundle")).join(
        totals.withColumnRenamed("bundle", "later"), "later"
    )
    neighbour_weights = (
        symmetric_pairs.groupBy("bundle")
        .agg(F.sum("weight").alias("gain"))
        .join(batch_sites, "bundle")
    )
    counts = neighbour_weights.select(
        F.explode("sites.site_id").alias("id"), "gain"
    ).select("id", "id", "gain")
    edges = (
        symmetric_pairs.select("bundle", F.explode("units").alias("other"))
        .distinct()
        .join(totals, "bundle")
        .select(F.explode("units").alias("id"), "other", F.lit(0))
    )
    return counts.union(edges.filter(F.col("id") < F.col("other")))


def _compare_site_batches(
    batches: Iterator[pa.RecordBatch], min_cosine: float, seconds: float
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of ``(site, site, neighbour weight)`` counts and ``(lower unit, higher unit, 0)`` edges."""
    for record_batch in batches:
        results = []
        for left, right in zip(
            _unpack_site_batches(record_batch["sites"]),
            _unpack_site_batches(record_batch["later_sites"]),
        ):
            adjacency = left["vector"] @ right["vector"].T >= min_cosine
            adjacency &= np.abs(left["at"][:, None] - right["at"]) <= seconds
            if not adjacency.any():
                continue
            results += [
                _neighbour_weights(adjacency, left, right),
                _adjacent_units(adjacency, left, right),
            ]
            if left["site_id"][0] != right["site_id"][0]:
                results.append(_neighbour_weights(adjacency.T, right, left))
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), names=["id", "other", "weight"]
            )


def _unpack_site_batches(batches: pa.ListArray) -> Iterator[SiteBatch]:
    sites = batches.flatten()
    columns = {name: sites.field(name).to_numpy() for name in _FIELDS}
    columns["vector"] = np.column_stack([columns.pop(axis) for axis in "xyz"])
    offsets = batches.offsets.to_numpy() - batches.offsets[0].as_py()
    for start, end in zip(offsets, offsets[1:]):
        yield {name: values[start:end] for name, values in columns.items()}


def _neighbour_weights(
    adjacency: np.ndarray, left: SiteBatch, right: SiteBatch
) -> np.ndarray:
    weights = np.einsum("ij,j->i", adjacency, right["weight"])
    return np.stack([left["site_id"], left["site_id"], weights])[:, weights > 0]


def _adjacent_units(
    adjacency: np.ndarray, left: SiteBatch, right: SiteBatch
) -> np.ndarray:
    left_units, left_offsets = np.unique(left["unit"], return_index=True)
    right_units, right_offsets = np.unique(right["unit"], return_index=True)
    rows, columns = np.logical_or.reduceat(
        np.logical_or.reduceat(adjacency, right_offsets, axis=1), left_offsets
    ).nonzero()
    low, high = np.sort([left_units[rows], right_units[columns]], axis=0)
    return np.stack([low, high, np.zeros_like(low)])[:, low != high]
