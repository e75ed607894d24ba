"""Estimate geometric altitude from barometric altitude and location.

A pressure level is higher in warm air than in cold air, so the relative offset between the two altitudes decreases
from the equator to the poles. The model combines a linear latitude trend, which generalises to unseen locations,
with a median correction for each region in the training data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.numbers import clamp
from skyhazard.models.medians import Bins, MedianModel
from skyhazard.schemas import DOUBLE, make_schema
from skyhazard.sources.tables import write_table

_TREND_SCHEMA = make_schema(share_at_equator=DOUBLE, share_per_degree=DOUBLE)
_REGION_BINS = (
    Bins("latitude", -90, 90, 3),
    Bins("longitude", -180, 180, 10),
    Bins("baro_altitude", 0, 12000, 3000),
)

# Near the ground the difference is mostly noise, which a small denominator would inflate into a huge relative offset.
_MIN_ALTITUDE_M = 1000.0

# Weather cannot explain a larger relative offset, so such rows are excluded from the trend fit as outliers.
_MAX_RELATIVE_OFFSET = 0.25


@dataclass(frozen=True, eq=False)
class AltitudeModel:
    """Model of the relative offset between the two altitudes: a latitude trend plus regional corrections."""

    trend: Column
    regions: MedianModel


def fit_altitude_model(examples: DataFrame, path: str) -> AltitudeModel:
    """Fit the model on rows that have both altitudes and save it to ``path``."""
    rel_offset = (F.col("geo_altitude") - F.col("baro_altitude")) / _clamped_altitude()
    abs_latitude = F.abs("latitude")
    coefs = examples.filter(
        (F.col("baro_altitude") > _MIN_ALTITUDE_M)
        & (F.abs(rel_offset) < _MAX_RELATIVE_OFFSET)
    ).agg(
        F.zeroifnull(F.regr_intercept(rel_offset, abs_latitude)).alias(
            "share_at_equator"
        ),
        F.zeroifnull(F.regr_slope(rel_offset, abs_latitude)).alias("share_per_degree"),
    )
    trend = _latitude_trend(write_table(coefs, f"{path}/trend"))
    return AltitudeModel(
        trend,
        MedianModel.fit(examples, rel_offset - trend, _REGION_BINS, f"{path}/regions"),
    )


def load_altitude_model(spark: SparkSession, path: str) -> AltitudeModel:
    """Load the model saved by ``fit_altitude_model``."""
    coefs = spark.read.schema(_TREND_SCHEMA).parquet(f"{path}/trend")
    return AltitudeModel(
        _latitude_trend(coefs), MedianModel.load(spark, _REGION_BINS, f"{path}/regions")
    )


def estimate_altitudes(df: DataFrame, model: AltitudeModel) -> DataFrame:
    """Add ``estimated_altitude``, which is finite for every row with a position and a barometric altitude."""
    estimate = (
        F.col("baro_altitude")
        + (model.trend + F.zeroifnull("correction")) * _clamped_altitude()
    )
    return model.regions.predict(df, "correction").withColumn(
        "estimated_altitude", estimate
    )


def evaluate_altitude_model(held_out: DataFrame) -> dict[str, float | None]:
    """Return the median absolute error of the model and of the uncorrected barometric baseline."""

    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("geo_altitude")), 0.5
        )

    metrics = held_out.agg(
        F.count("*").alias("held_out_rows"),
        median_error("estimated_altitude").alias("median_error_m"),
        median_error("baro_altitude").alias("barometric_error_m"),
    )
    return metrics.first().asDict()


def _latitude_trend(coefs: DataFrame) -> Column:
    intercept, slope = coefs.first()
    return clamp(
        intercept + slope * F.abs("latitude"),
        -_MAX_RELATIVE_OFFSET,
        _MAX_RELATIVE_OFFSET,
    )


def _clamped_altitude() -> Column:
    return F.greatest("baro_altitude", F.lit(_MIN_ALTITUDE_M))
