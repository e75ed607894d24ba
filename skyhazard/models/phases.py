"""Flight phase clustering using k-means on standardised altitude, speed and vertical rate."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.models.training import fit_clusters
from skyhazard.sources.workspace import materialize


class PhaseFeature(NamedTuple):
    """A clustering feature: its input column, valid range and centroid output column."""

    column: str
    low: float
    high: float
    centre: str


PHASE_FEATURES = (
    PhaseFeature("baro_altitude", -500, 20000, "centre_altitude"),
    PhaseFeature("velocity", 0, 400, "centre_velocity"),
    PhaseFeature("vertical_rate", -100, 100, "centre_vertical_rate"),
)

_BINS_PER_RANGE = 64
_RESTARTS = 4


def filter_valid_airborne(flights: DataFrame) -> DataFrame:
    """Return the airborne rows whose features are all within their valid ranges."""
    airborne = flights.filter(~F.col("on_ground"))
    for feature in PHASE_FEATURES:
        airborne = airborne.filter(
            F.col(feature.column).between(feature.low, feature.high)
        )
    return airborne


def fit_phase_model(df: DataFrame, num_phases: int = 4) -> pa.Table:
    """Return one row per phase, by ascending altitude, with its unscaled centroid and each feature's mean and stddev.

    A single pass aggregates the rows into a fixed-size histogram. K-means then runs several times on the weighted
    bins, so its runtime is independent of the row count, and the run with the lowest training cost is kept.
    """
    moments = [
        F.zeroifnull(agg_func(feature.column))
        for agg_func in (F.avg, F.stddev_pop)
        for feature in PHASE_FEATURES
    ]
    mean, stddev = np.reshape(df.agg(*moments).first(), (2, -1))
    model = fit_clusters(
        _build_histogram(df, mean, stddev),
        num_phases,
        _RESTARTS,
        weightCol="rows",
        tol=0.01,
    )
    centroids = (
        np.array(sorted(model.clusterCenters(), key=tuple))
        if model
        else np.zeros((1, len(PHASE_FEATURES)))
    )

    columns = {"phase": pa.array(range(len(centroids)), pa.int32())}
    for axis, feature in enumerate(PHASE_FEATURES):
        columns[feature.centre] = mean[axis] + centroids[:, axis] * stddev[axis]
        columns[f"{feature.column}_mean"] = np.full(len(centroids), mean[axis])
        columns[f"{feature.column}_stddev"] = np.full(len(centroids), stddev[axis])
    return pa.table(columns)


def assign_phases(df: DataFrame, model: pa.Table) -> DataFrame:
    """Return each row's ``seq`` with its nearest phase and that phase's centroid."""

    def build_candidate(phase: dict) -> Column:
        deltas = [
            _standardise(F.col(f.column), phase[f.centre], phase[f"{f.column}_stddev"])
            for f in PHASE_FEATURES
        ]
        phase_columns = [
            F.lit(phase[name]).alias(name)
            for name in ("phase", *(f.centre for f in PHASE_FEATURES))
        ]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("distance"), *phase_columns
        )

    nearest = F.array_min(F.array(*map(build_candidate, model.to_pylist())))
    return (
        df.select("seq", nearest.alias("nearest"))
        .select("seq", "nearest.*")
        .drop("distance")
    )


def _build_histogram(df: DataFrame, mean: np.ndarray, stddev: np.ndarray) -> DataFrame:
    """Return each non-empty bin's standardised mean as ``features`` and its row count as ``rows``."""
    bins = [
        F.floor(F.col(f.column) * _BINS_PER_RANGE / (f.high - f.low))
        for f in PHASE_FEATURES
    ]
    scaled = F.array(
        *(
            _standardise(F.avg(f.column), *scaling)
            for f, *scaling in zip(PHASE_FEATURES, mean, stddev)
        )
    )
    return materialize(
        df.groupBy(*bins).agg(
            array_to_vector(scaled).alias("features"), F.count("*").alias("rows")
        )
    )


def _standardise(value: Column, origin: float, stddev: float) -> Column:
    return (value - float(origin)) / float(stddev) if stddev > 0 else F.lit(0.0)
