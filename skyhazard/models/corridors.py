"""Cluster complete flight paths into the common corridors of each route.

A path is represented by its cross-track offsets (positive to the right of the direct line) at a few evenly spaced
stations. Within each route, paths are binned by these offsets at a fraction of the corridor width, and the bins are
clustered greedily, busiest first. There are no pairwise flight comparisons, so the cost per flight does not grow
even on routes with millions of flights. Routes are processed independently.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    Point,
    offset_km,
    point_from_columns,
    point_from_struct,
)
from skyhazard.functions.kernels import register_pickle_by_value
from skyhazard.functions.numbers import clamp
from skyhazard.operators.legs import (
    LEG_KEYS,
    ROUTE_KEYS,
    assign_legs,
    route_key_columns,
    is_plausible_fix,
)
from skyhazard.sources.workspace import materialize

register_pickle_by_value(__name__)

_NUM_STATIONS = 7
_BINS_PER_WIDTH = 4


def build_flight_paths(flights: DataFrame, min_fixes: int) -> DataFrame:
    """Return each leg with its route between half-degree cells, and its ``offsets_km`` or an ``unassigned`` reason."""
    fixes = materialize(
        assign_legs(flights)
        .withColumn("sound", is_plausible_fix())
        .drop("previous", "seq")
    )
    position = F.when(
        F.col("sound"), F.struct("time_position", "latitude", "longitude")
    )
    is_round_trip = (F.col("from_lat_cell") == F.col("to_lat_cell")) & (
        F.col("from_lon_cell") == F.col("to_lon_cell")
    )
    legs = materialize(
        fixes.groupBy(*LEG_KEYS)
        .agg(
            F.max("callsign").alias("callsign"),
            F.min(position).alias("origin"),
            F.max(position).alias("destination"),
            F.count_if("sound").alias("fixes"),
        )
        .select(
            *LEG_KEYS,
            "callsign",
            "fixes",
            *route_key_columns(
                point_from_struct("origin"), point_from_struct("destination")
            ),
        )
        .withColumn(
            "unassigned",
            F.when(F.col("fixes") < min_fixes, "too_few_fixes").when(
                is_round_trip, "round_trip"
            ),
        )
    )

    origin = _cell_centre("from")
    destination = _cell_centre("to")
    (north, east), (route_north, route_east) = offset_km(
        origin, point_from_columns()
    ), offset_km(origin, destination)
    route_km = F.greatest(F.hypot(route_north, route_east), F.lit(1.0))
    projected = (
        fixes.where("sound")
        .join(legs.where(F.isnull("unassigned")), LEG_KEYS)
        .withColumns(
            {
                "progress": clamp(
                    (north * route_north + east * route_east) / route_km**2, 0.0, 1.0
                ),
                "offset": (east * route_north - north * route_east) / route_km,
            }
        )
    )

    def offset_at(station: int) -> Column:
        # The Gaussian kernel gives every fix a non-zero weight, so coverage gaps never leave a station null.
        weight = F.exp(-((F.col("progress") * (_NUM_STATIONS + 1) - station) ** 2))
        return F.sum(weight * F.col("offset")) / F.sum(weight)

    offsets = F.array(*(offset_at(station) for station in range(1, _NUM_STATIONS + 1)))
    return legs.join(
        projected.groupBy(*LEG_KEYS).agg(offsets.alias("offsets_km")), LEG_KEYS, "left"
    )


def find_corridors(
    paths: DataFrame, width_km: float = 10
) -> tuple[DataFrame, DataFrame]:
    """Return each route's corridors, ranked by descending flight count, and all paths with their ``corridor``.

    An assigned path is within ``width_km`` of its corridor's centre line at every station.
    """
    if not width_km > 0:
        raise ValueError(f"width_km must be positive, not {width_km}")
    bin_indices = F.transform(
        "offsets_km", lambda km: F.floor(km * _BINS_PER_WIDTH / width_km)
    )
    binned = materialize(paths.withColumn("bin", bin_indices))

    def agg_per_station(agg_fn: Callable[[Column], Column]) -> Column:
        return F.array(
            *(agg_fn(F.col("offsets_km")[station]) for station in range(_NUM_STATIONS))
        )

    bins = (
        binned.dropna(subset="bin")
        .groupBy(*ROUTE_KEYS, "bin")
        .agg(
            F.count("*").alias("flights"),
            agg_per_station(F.min).alias("low"),
            agg_per_station(F.avg).alias("mean"),
            agg_per_station(F.max).alias("high"),
        )
    )
    schema = bins.select(
        *ROUTE_KEYS, "bin", "flights", F.col("mean").alias("centre_line_km")
    ).schema
    clustered = materialize(
        bins.groupBy(*ROUTE_KEYS).applyInPandas(
            lambda route: _assign_corridors(route, width_km), schema
        )
    )

    rank_window = Window.partitionBy(*ROUTE_KEYS).orderBy(
        F.desc("corridor_flights"), "centre_line_km"
    )
    corridors = materialize(
        clustered.groupBy(*ROUTE_KEYS, "centre_line_km")
        .agg(F.sum("flights").alias("corridor_flights"))
        .withColumn("corridor", F.row_number().over(rank_window))
    )
    deviation = F.array_max(
        F.zip_with(
            "offsets_km",
            "centre_line_km",
            lambda offset, centre: F.abs(offset - centre),
        )
    )
    assigned = binned.join(
        clustered.join(corridors, [*ROUTE_KEYS, "centre_line_km"]),
        [*ROUTE_KEYS, "bin"],
        "left",
    ).select(
        *LEG_KEYS,
        "callsign",
        *ROUTE_KEYS,
        "corridor",
        "corridor_flights",
        deviation.alias("deviation_km"),
        "unassigned",
    )
    return corridors, assigned


def _cell_centre(prefix: str) -> Point:
    return Point(
        F.col(f"{prefix}_lat_cell") / 2 + 0.25, F.col(f"{prefix}_lon_cell") / 2 + 0.25
    )


def _assign_corridors(bins: pd.DataFrame, width_km: float) -> pd.DataFrame:
    """Assign a corridor centre line to each bin of a route by greedy clustering.

    The busiest unassigned bin seeds a corridor, which takes every unassigned bin within ``width_km`` of its centre.
    """
    bins = bins.iloc[np.lexsort([*np.stack(bins["bin"]).T, -bins["flights"]])]
    low, mean, high = (np.stack(bins[name]) for name in ("low", "mean", "high"))
    flight_counts, centres, unassigned = (
        bins["flights"].to_numpy(),
        np.empty_like(mean),
        np.arange(len(bins)),
    )

    def is_within_width(centre: np.ndarray) -> np.ndarray:
        return (
            np.maximum(high[unassigned] - centre, centre - low[unassigned]).max(axis=1)
            <= width_km
        )

    while len(unassigned):
        neighbours = unassigned[is_within_width(mean[unassigned[0]])]
        centroid = np.average(
            mean[neighbours], axis=0, weights=flight_counts[neighbours]
        )
        centre = centroid if is_within_width(centroid)[0] else mean[unassigned[0]]
        in_corridor = is_within_width(centre)
        centres[unassigned[in_corridor]], unassigned = centre, unassigned[~in_corridor]
    return bins.drop(columns=["low", "mean", "high"]).assign(
        centre_line_km=list(centres)
    )
