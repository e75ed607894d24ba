"""Model training jobs. Each saves its model, plus holdout metrics when labels are available.

The holdout set is always the most recent data, to match how a model is used in production.
"""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.numbers import finite_or_null
from skyhazard.models.altitude import (
    evaluate_altitude_model,
    estimate_altitudes,
    fit_altitude_model,
)
from skyhazard.models.anomalies import compute_leg_metrics, score_legs
from skyhazard.models.corridors import find_corridors, build_flight_paths
from skyhazard.models.forecast import (
    fit_forecast_models,
    build_forecast_examples,
    evaluate_forecast,
    predict_positions,
)
from skyhazard.models.phases import (
    assign_phases,
    fit_phase_model,
    filter_valid_airborne,
)
from skyhazard.models.training import (
    Classifier,
    evaluate_classifier,
    in_top_fraction,
    report_metrics,
)
from skyhazard.models.turbulence import build_nowcast_examples, build_severity_examples
from skyhazard.operators.reports import deduplicate_reports
from skyhazard.session import run_concurrently
from skyhazard.sources.tables import read_table, write_table
from skyhazard.sources.workspace import materialize, resolve_output_dir


def turbulence_severity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for moderate or worse turbulence, then score the 20% holdout and unlabelled reports."""
    examples, encoder = build_severity_examples(
        deduplicate_reports(read_table(spark, data_dir, "turbulence_reports"))
    )
    examples = materialize(examples)
    should_score = F.isnull("rough") | in_top_fraction(
        examples.filter(F.isnotnull("rough")), "report_id", one_in=5
    )
    scored = _train_and_score_classifier(
        examples,
        "rough",
        encoder,
        should_score,
        f"{resolve_output_dir(spark, output_dir)}/severity",
    )
    return scored.select("report_id", "rough", "probability")


def turbulence_nowcast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether each grid cell with traffic will have a moderate or worse turbulence report in the next hour.

    Only the latest 25% of hours are scored.
    """
    reports = deduplicate_reports(read_table(spark, data_dir, "turbulence_reports"))
    examples, encoder = build_nowcast_examples(
        read_table(spark, data_dir, "flights"), reports
    )
    examples = materialize(examples)
    should_score = in_top_fraction(
        examples.select("hour_start").distinct(), "hour_start", one_in=4
    )
    scored = _train_and_score_classifier(
        examples,
        "rough_next",
        encoder,
        should_score,
        f"{resolve_output_dir(spark, output_dir)}/nowcast",
    )
    return scored.select(
        "hour_start", "lat_cell", "lon_cell", "rough_next", "probability"
    )


def position_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train models to forecast aircraft position about five minutes ahead, then score the 20% holdout of fixes."""
    artifact_dir = f"{resolve_output_dir(spark, output_dir)}/forecast"
    examples = materialize(
        build_forecast_examples(read_table(spark, data_dir, "flights"))
    )
    is_holdout = in_top_fraction(examples, "seq", one_in=5)
    models = fit_forecast_models(examples.filter(~is_holdout), f"{artifact_dir}/model")
    predictions = predict_positions(examples.filter(is_holdout), *models)
    report_metrics(spark, evaluate_forecast(predictions), f"{artifact_dir}/quality")
    return predictions.select("seq", "horizon_s", "predicted_lat", "predicted_lon")


def geo_altitude_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate geometric altitude for rows where it is missing and for a 20% holdout of the remaining rows."""
    artifact_dir = f"{resolve_output_dir(spark, output_dir)}/altitude"
    flights = read_table(spark, data_dir, "flights").filter(
        point_from_columns().located & F.col("baro_altitude").between(-500, 20000)
    )
    has_label = finite_or_null("geo_altitude").isNotNull()
    is_holdout = F.col("held_out")
    flights = flights.withColumn(
        "held_out",
        has_label & in_top_fraction(flights.filter(has_label), "seq", one_in=5),
    )
    model = fit_altitude_model(
        flights.filter(has_label & ~is_holdout), f"{artifact_dir}/model"
    )
    predictions = estimate_altitudes(flights.filter(is_holdout | ~has_label), model)
    report_metrics(
        spark,
        evaluate_altitude_model(predictions.filter(is_holdout)),
        f"{artifact_dir}/quality",
    )
    return predictions.select("seq", "held_out", "estimated_altitude")


def flight_phase_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster airborne rows into four flight phases, such as climb, cruise and descent, and label each row."""
    airborne = filter_valid_airborne(read_table(spark, data_dir, "flights"))
    model = fit_phase_model(airborne)
    write_table(
        spark.createDataFrame(model),
        f"{resolve_output_dir(spark, output_dir)}/phases/model",
    )
    return assign_phases(airborne, model)


def route_corridor_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width_km: float = 10,
    min_fixes: int = 5,
) -> DataFrame:
    """Cluster complete flight paths into common route corridors and assign each flight to one.

    Every leg is returned. Round trips and legs with fewer than ``min_fixes`` fixes get a reason instead of a corridor.
    """
    corridors, assignments = find_corridors(
        build_flight_paths(read_table(spark, data_dir, "flights"), min_fixes), width_km
    )
    write_table(corridors, f"{resolve_output_dir(spark, output_dir)}/corridors/model")
    return assignments


def track_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_fixes: int = 5,
) -> DataFrame:
    """Model normal flight behaviour and score each flight for anomalous detours, speeds and altitude changes.

    Every leg is returned. Legs with fewer than ``min_fixes`` airborne fixes get null scores and a reason.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/anomalies/model"
    return score_legs(
        compute_leg_metrics(
            read_table(spark, data_dir, "flights"), model_path, min_fixes
        ),
        model_path,
    )


def _train_and_score_classifier(
    examples: DataFrame,
    label_col: str,
    encoder: Transformer,
    should_score: Column,
    artifact_dir: str,
) -> DataFrame:
    spark = examples.sparkSession
    classifier = Classifier.fit(examples.filter(~should_score), label_col, encoder)
    scored = classifier.score(examples.filter(should_score))
    holdout = scored.filter(F.isnotnull(label_col))
    run_concurrently(
        spark,
        lambda: classifier.save(f"{artifact_dir}/model"),
        lambda: report_metrics(
            spark, evaluate_classifier(holdout, label_col), f"{artifact_dir}/quality"
        ),
    )
    return scored
