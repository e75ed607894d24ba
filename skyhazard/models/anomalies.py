"""Flight anomaly detection using robust z-scores.

Each leg has several metrics that are small for a normal flight. A metric's score is its distance above the median
of all legs, divided by a robust estimate of spread. A leg's anomaly score is its highest metric score, and that
metric is reported as the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import distance_km, point_from_columns, point_from_struct
from skyhazard.functions.numbers import finite_or_null
from skyhazard.models.medians import Bins, MedianModel
from skyhazard.operators.fixes import step_seconds
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.legs import LEG_KEYS, assign_legs, is_plausible_fix
from skyhazard.sources.tables import write_table
from skyhazard.sources.workspace import materialize

# Lower bound on each metric's spread, in case nearly all flights have the same value.
MIN_SPREADS = {
    "detour": 0.02,
    "speed": 1.0,
    "altitude_swings": 100.0,
    "climb_rate": 1.0,
}

_SPEED_FEATURES = (
    Bins("baro_altitude", 0, 13000, 1000),
    Bins("vertical_rate", -9, 3, 6),
)

# The upper quartile of a normal distribution, in standard deviations.
_QUARTILE_SIGMAS = 0.6745


def compute_leg_metrics(
    flights: DataFrame, model_path: str, min_fixes: int
) -> DataFrame:
    """Compute anomaly metrics for each leg. Also fits and saves the expected-speed model.

    Legs with fewer than ``min_fixes`` plausible airborne fixes get null metrics and an ``unscored`` reason.

    * ``detour``: the log ratio of the distance flown to the direct distance.
    * ``speed``: the RMS deviation, in m/s, from the expected speed for the altitude and vertical rate.
    * ``altitude_swings``: the vertical distance, in metres, in excess of a single climb and descent.
    * ``climb_rate``: the maximum absolute rate of altitude change, in m/s.
    """
    fixes = assign_legs(
        flights, "on_ground", "baro_altitude", "velocity", "vertical_rate"
    )
    altitude = finite_or_null("baro_altitude")
    prev_altitude = finite_or_null("previous.baro_altitude")
    enriched = materialize(
        fixes.withColumns(
            {
                "flown": ~F.col("on_ground") & is_plausible_fix(),
                "km": distance_km(point_from_struct("previous"), point_from_columns()),
                "climb_m": altitude - prev_altitude,
                "seconds": step_seconds(),
            }
        ).drop("previous")
    )
    legs = enriched.groupBy(*LEG_KEYS).agg(
        F.max("time_position").alias("ended_at"), F.max("callsign").alias("callsign")
    )
    airborne = enriched.filter("flown")
    speed_model = MedianModel.fit(
        airborne, F.col("velocity"), _SPEED_FEATURES, f"{model_path}/usual_speed"
    )

    position = F.struct("time_position", "latitude", "longitude")
    climb = F.col("climb_m")
    leg_stats = (
        speed_model.predict(airborne, "usual_speed")
        .groupBy(*LEG_KEYS)
        .agg(
            F.count("*").alias("fixes"),
            F.min(position).alias("origin"),
            F.max(position).alias("destination"),
            F.sum("km").alias("flown_km"),
            F.sqrt(
                F.avg((finite_or_null("velocity") - F.col("usual_speed")) ** 2)
            ).alias("speed"),
            (F.sum(F.abs(climb)) - _baseline_vertical_distance(altitude)).alias(
                "altitude_swings"
            ),
            F.max(F.abs(climb) / F.greatest("seconds", F.lit(10.0))).alias(
                "climb_rate"
            ),
        )
    )
    direct_km = distance_km(
        point_from_struct("origin"), point_from_struct("destination")
    )
    smoothing_km = 10
    leg_metrics = legs.join(leg_stats, LEG_KEYS, "left").withColumns(
        {
            "fixes": F.zeroifnull("fixes"),
            "detour": F.log(
                (F.col("flown_km") + smoothing_km) / (direct_km + smoothing_km)
            ),
        }
    )
    has_min_fixes = F.col("fixes") >= max(min_fixes, 1)
    metric_cols = alias_columns(
        {name: F.when(has_min_fixes, F.col(name)) for name in MIN_SPREADS}
    )
    unscored = (
        F.when(F.col("fixes") == 0, "not_airborne")
        .when(~has_min_fixes, "too_few_fixes")
        .alias("unscored")
    )
    return leg_metrics.select(
        *LEG_KEYS, "ended_at", "callsign", "fixes", unscored, *metric_cols
    )


def score_legs(legs: DataFrame, model_path: str) -> DataFrame:
    """Fit and save each metric's median and spread, then score each leg, with its top metric as ``reason``."""
    legs = materialize(legs)

    def compute_baseline(name: str) -> Column:
        quantiles = F.percentile_approx(name, [0.5, 0.75])
        spread = F.greatest(
            (quantiles[1] - quantiles[0]) / _QUARTILE_SIGMAS, F.lit(MIN_SPREADS[name])
        )
        return F.struct(quantiles[0].alias("median"), spread.alias("spread")).alias(
            name
        )

    baselines = write_table(
        legs.agg(*map(compute_baseline, MIN_SPREADS)), f"{model_path}/norms"
    ).first()
    scores = {
        name: F.when(
            F.isnull("unscored"),
            F.greatest((F.col(name) - F.lit(median)) / spread, F.lit(0.0)),
        )
        for name, (median, spread) in baselines.asDict().items()
    }
    top_metric = F.greatest(
        *(
            F.struct(scores[name].alias("score"), F.lit(name).alias("reason"))
            for name in scores
        )
    )
    return legs.select(
        *(name for name in legs.columns if name not in scores),
        *alias_columns({f"{name}_score": score for name, score in scores.items()}),
        top_metric.score.alias("anomaly_score"),
        F.when(top_metric.score > 0, top_metric.reason).alias("reason"),
    )


def _baseline_vertical_distance(altitude: Column) -> Column:
    """Return the vertical distance of one climb from the first altitude to the maximum and one descent to the last."""
    observed_at = F.when(altitude.isNotNull(), F.col("time_position"))
    return (
        2 * F.max(altitude)
        - F.min_by(altitude, observed_at)
        - F.max_by(altitude, observed_at)
    )
