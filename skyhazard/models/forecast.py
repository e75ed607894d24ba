"""Forecast aircraft positions about five minutes ahead.

The model learns the residuals of a constant-velocity baseline: climbing aircraft accelerate,
descending aircraft decelerate, and turning aircraft continue to turn for a while.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    KM_PER_DEGREE,
    Point,
    distance_km,
    offset_km,
    point_from_columns,
    point_from_struct,
    wrap_degrees,
)
from skyhazard.functions.numbers import clamp, is_finite
from skyhazard.functions.times import seconds_between
from skyhazard.models.medians import Bins, MedianModel
from skyhazard.operators.fixes import (
    deduplicate_fixes,
    track_range_window,
    add_overlap_rows,
    drop_overlap_rows,
)
from skyhazard.session import run_concurrently

_MIN_HORIZON_S, _MAX_HORIZON_S = 240, 360
_HISTORY_S = 180

_CLIMB_BINS = Bins("vertical_rate", -9, 3, 6)
_SPEED_BINS = Bins("velocity", 60, 260, 25)
_ALONG_TRACK_FEATURES = (
    _CLIMB_BINS,
    Bins("acceleration", -0.325, 0.3, 0.05),
    _SPEED_BINS,
    Bins("baro_altitude", 0, 12000, 2000),
)
_CROSS_TRACK_FEATURES = (
    Bins("turn_rate", -0.0425, 0.04, 0.005),
    _CLIMB_BINS,
    _SPEED_BINS,
)


def build_forecast_examples(flights: DataFrame) -> DataFrame:
    """Return moving airborne fixes with a ``target`` fix four to six minutes later, plus acceleration and turn rate."""
    motion_cols = ["velocity", "true_track", "vertical_rate", "baro_altitude"]
    fixes = add_overlap_rows(
        deduplicate_fixes(flights, "on_ground", *motion_cols),
        _HISTORY_S,
        _MAX_HORIZON_S,
    )

    def first_fix_between(start_s: int, end_s: int, *columns: str) -> Column:
        return F.first(F.struct("time_position", *columns)).over(
            track_range_window().rangeBetween(start_s, end_s)
        )

    paired = fixes.withColumns(
        {
            "target": first_fix_between(
                _MIN_HORIZON_S, _MAX_HORIZON_S, "latitude", "longitude"
            ),
            "past": first_fix_between(-_HISTORY_S, -1, "velocity", "true_track"),
        }
    )
    is_moving = (
        ~F.col("on_ground")
        & F.col("velocity").between(0, 400)
        & is_finite("true_track")
    )
    elapsed_s = seconds_between("past.time_position", "time_position")
    track_change = (
        F.pmod(F.col("true_track") - F.col("past.true_track") + 180, F.lit(360)) - 180
    )
    return (
        drop_overlap_rows(paired)
        .filter(is_moving & F.isnotnull("target"))
        .select(
            "seq",
            "latitude",
            "longitude",
            *motion_cols,
            "target",
            (F.col("target.time_position") - F.col("time_position")).alias("horizon_s"),
            ((F.col("velocity") - F.col("past.velocity")) / elapsed_s).alias(
                "acceleration"
            ),
            (track_change / elapsed_s).alias("turn_rate"),
        )
    )


def fit_forecast_models(
    examples: DataFrame, path: str
) -> tuple[MedianModel, MedianModel]:
    """Fit and save models of the along-track (surge) and rightward cross-track (drift) velocity residuals.

    Both residuals are in m/s, averaged over the forecast horizon.
    """
    north, east = (
        km * 1000 / F.col("horizon_s")
        for km in offset_km(point_from_columns(), point_from_struct("target"))
    )
    course = F.radians("true_track")
    surge = north * F.cos(course) + east * F.sin(course) - F.col("velocity")
    drift = east * F.cos(course) - north * F.sin(course)
    surge_model, drift_model = run_concurrently(
        examples.sparkSession,
        lambda: MedianModel.fit(
            examples, surge, _ALONG_TRACK_FEATURES, f"{path}/surge"
        ),
        lambda: MedianModel.fit(
            examples, drift, _CROSS_TRACK_FEATURES, f"{path}/drift"
        ),
    )
    return surge_model, drift_model


def load_forecast_models(
    spark: SparkSession, path: str
) -> tuple[MedianModel, MedianModel]:
    """Load the surge and drift models saved by ``fit_forecast_models``."""
    surge_model = MedianModel.load(spark, _ALONG_TRACK_FEATURES, f"{path}/surge")
    return surge_model, MedianModel.load(spark, _CROSS_TRACK_FEATURES, f"{path}/drift")


def predict_positions(
    examples: DataFrame, surge_model: MedianModel, drift_model: MedianModel
) -> DataFrame:
    """Add ``predicted_lat`` and ``predicted_lon``."""
    with_residuals = drift_model.predict(
        surge_model.predict(examples, "surge"), "drift"
    )
    position = _extrapolate_position(
        F.col("velocity") + F.zeroifnull("surge"), F.zeroifnull("drift")
    )
    return with_residuals.withColumns(
        {"predicted_lat": position.lat, "predicted_lon": position.lon}
    )


def evaluate_forecast(predictions: DataFrame) -> dict[str, float | None]:
    """Return the median position error of the model and of the constant-velocity baseline."""

    def median_error(prediction: Point) -> Column:
        return F.percentile_approx(
            distance_km(prediction, point_from_struct("target")), 0.5
        )

    metrics = predictions.agg(
        F.count("*").alias("held_out_rows"),
        median_error(point_from_columns("predicted_lat", "predicted_lon")).alias(
            "median_error_km"
        ),
        median_error(_extrapolate_position(F.col("velocity"), F.lit(0.0))).alias(
            "straight_flight_error_km"
        ),
    )
    return metrics.first().asDict()


def _extrapolate_position(along_track_mps: Column, cross_track_mps: Column) -> Point:
    origin = point_from_columns()
    course = F.radians("true_track")
    degrees_per_mps = F.col("horizon_s") / (1000 * KM_PER_DEGREE)
    north = (
        along_track_mps * F.cos(course) - cross_track_mps * F.sin(course)
    ) * degrees_per_mps
    east = (
        along_track_mps * F.sin(course) + cross_track_mps * F.cos(course)
    ) * degrees_per_mps
    cos_lat = F.greatest(F.cos(F.radians(origin.lat)), F.lit(1e-6))
    return Point(
        clamp(origin.lat + north, -90.0, 90.0),
        wrap_degrees(origin.lon + east / cos_lat),
    )
