"""Feature engineering for the turbulence models. ``reports`` is the output of ``deduplicate_reports``."""

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.intensity import intensity_level, is_rough
from skyhazard.functions.numbers import clamp, finite_or_null, floor_to_multiple
from skyhazard.functions.times import HOUR_S
from skyhazard.operators.keys import alias_columns

_TYPICAL_ALTITUDE_FT = 25000.0


def build_severity_examples(reports: DataFrame) -> tuple[DataFrame, Transformer]:
    """Return one example per report, labelled ``rough`` (null if unknown), and the feature encoder.

    The features exclude the report's intensity and text to avoid target leakage. Reported severity depends on
    aircraft type (light aircraft are affected more), turbulence type, altitude and location.
    """

    def grid_cell_key(degrees: int) -> Column:
        return F.concat_ws(
            "/",
            floor_to_multiple("latitude", degrees),
            floor_to_multiple("longitude", degrees),
        )

    altitude = F.coalesce(
        finite_or_null("altitude_ft_msl"), F.lit(_TYPICAL_ALTITUDE_FT)
    )
    features = {
        "aircraft": F.upper(F.trim("aircraft_type")),
        "kind": F.upper(F.trim("turbulence_type")),
        "height": (clamp(altitude, 0.0, 60000.0) - _TYPICAL_ALTITUDE_FT) / 10000,
        "region": grid_cell_key(5),
        "place": grid_cell_key(1),
    }
    label = F.when(intensity_level() > 0, is_rough())
    examples = reports.select(
        "report_id", label.alias("rough"), *alias_columns(features)
    )
    return examples, FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**15
    )


def build_nowcast_examples(
    flights: DataFrame, reports: DataFrame
) -> tuple[DataFrame, Transformer]:
    """Return one example per cell and hour with traffic, labelled ``rough_next``, and the feature encoder.

    Features use only the current and earlier hours. Rows are pre-aggregated by cell and hour, so each window
    partition has one row per hour regardless of traffic volume.
    """
    keys = ["hour_start", "lat_cell", "lon_cell"]
    key_exprs = [
        floor_to_multiple("ingestion_timestamp", HOUR_S).alias("hour_start"),
        *alias_columns(map_cell_columns(point_from_columns())),
    ]
    position_counts = (
        flights.filter(point_from_columns().located)
        .groupBy(*key_exprs)
        .agg(F.count("*").alias("positions"))
    )
    report_counts = reports.filter(point_from_columns().located).groupBy(*key_exprs)
    report_counts = report_counts.agg(
        F.count_if(is_rough()).alias("rough"), F.count_if(~is_rough()).alias("calm")
    )

    cell_offsets = F.explode(F.lit([-1, 0, 1]))
    neighbourhood_counts = (
        report_counts.filter(F.col("rough") > 0)
        .select(
            *keys, F.col("rough").alias("rough_around"), cell_offsets.alias("north")
        )
        .withColumn("east", cell_offsets)
        .withColumn("lat_cell", F.col("lat_cell") + F.col("north"))
        .withColumn(
            "lon_cell",
            F.pmod(F.col("lon_cell") + F.col("east") + 180, F.lit(360)) - 180,
        )
    )
    hourly_counts = (
        position_counts.unionByName(report_counts, allowMissingColumns=True)
        .unionByName(neighbourhood_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("positions", "rough", "calm", "rough_around")
            )
        )
    )

    cell_window = Window.partitionBy("lat_cell", "lon_cell").orderBy("hour_start")

    def rolling_sum(value: Column | str, first_hour: int, last_hour: int = 0) -> Column:
        return F.zeroifnull(
            F.sum(value).over(
                cell_window.rangeBetween(first_hour * HOUR_S, last_hour * HOUR_S)
            )
        )

    def log_base_rate(name: str) -> Column:
        """Return the log of the smoothed fraction of the cell's active hours in the past week with ``name`` > 0."""
        week_start = -7 * 24
        return F.log(
            (rolling_sum(F.signum(name), week_start) + 0.2)
            / (rolling_sum(F.lit(1), week_start) + 3)
        )

    features = {
        "traffic_now": F.log1p("positions"),
        "rough_now": F.log1p("rough"),
        "calm_now": F.log1p("calm"),
        "rough_around_now": F.log1p("rough_around"),
        "rough_lately": F.log1p(rolling_sum("rough", -3, -1)),
        "rough_around_lately": F.log1p(rolling_sum("rough_around", -3, -1)),
        "usually_rough": log_base_rate("rough"),
        "usually_calm": log_base_rate("calm"),
    }
    examples = hourly_counts.select(
        *keys,
        "positions",
        (rolling_sum("rough", 1, 1) > 0).alias("rough_next"),
        *alias_columns(features)
    )
    return examples.filter(F.col("positions") > 0), VectorAssembler(
        inputCols=list(features), outputCol="features"
    )
