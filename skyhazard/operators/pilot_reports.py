"""Parse pilot reports (GeoJSON features or flat objects) into cleaned turbulence reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.json_values import JsonValue
from skyhazard.operators.feeds import PIREP, item, explode_items, stamp_ingestion_time
from skyhazard.schemas import STRING

# Default used when a report's intensity or type key is absent.
UNKNOWN = "Unknown"


def decode_pirep_polls(polls: DataFrame) -> DataFrame:
    """Decode polls into one row per item, with the report columns and an ``accepted`` flag."""
    items = filter_turbulence_reports(unwrap_reports(explode_items(polls, PIREP)))
    return (
        items.transform(normalize_turbulence)
        .transform(extract_report_position)
        .transform(stamp_ingestion_time)
    )


def unwrap_reports(items: DataFrame) -> DataFrame:
    """Add a ``fields`` column holding the item's ``properties`` if that key exists, otherwise the item itself."""
    return evaluate_once(
        items, fields=F.coalesce(item()["properties"].value, item().value)
    )


def fields() -> JsonValue:
    """Return the ``fields`` column added by ``unwrap_reports``."""
    return JsonValue("fields")


def filter_turbulence_reports(items: DataFrame) -> DataFrame:
    """Flag well-formed turbulence items as ``accepted`` and set a rejection ``reason`` on malformed items."""
    geometry = item()["geometry"]
    reason = (
        F.when(item().is_non_object, "not_object")
        .when(fields().is_non_object, "bad_properties")
        .when(geometry.is_non_object, "bad_geometry")
        .when(
            ~geometry["coordinates"][1].present & geometry["coordinates"].present,
            "bad_coordinates",
        )
    )
    return evaluate_once(items, reason=reason).withColumn(
        "accepted", F.isnull("reason") & _has_turbulence_key()
    )


def normalize_turbulence(items: DataFrame) -> DataFrame:
    """Map the descriptive source fields to their report table columns."""
    return items.withColumns(
        {
            "raw_text": fields()["raw_text"].text,
            "aircraft_type": fields()["ac_type"].text,
            "time_observed": fields()["obs_time"].text_or_digits,
            "altitude_ft_msl": fields()["alt_ft_msl"].number,
            "turbulence_intensity": fields()["turb_int"].typed_or(STRING, UNKNOWN),
            "turbulence_type": fields()["turb_type"].typed_or(STRING, UNKNOWN),
        }
    )


def extract_report_position(items: DataFrame) -> DataFrame:
    """Extract latitude and longitude from the item's geometry, defaulting to (0, 0) if coordinates are absent."""
    coordinates = item()["geometry"]["coordinates"]

    def get_coordinate(index: int) -> Column:
        return F.coalesce(coordinates[index].number, F.when(~coordinates.present, 0.0))

    return items.withColumns(
        {"latitude": get_coordinate(1), "longitude": get_coordinate(0)}
    )


def audit_filter(polls: DataFrame) -> DataFrame:
    """Count items per poller and turbulence filter outcome, including how many lack geometry coordinates.

    The filter checks for ``turb-int`` while the intensity is read from ``turb_int``, so some reports are
    kept without their intensity and others are dropped even though they have one.
    """
    is_well_formed = fields().is_object
    has_intensity = fields()["turb_int"].present
    outcome = (
        F.when(~is_well_formed, "malformed")
        .when(
            _has_turbulence_key(),
            F.when(has_intensity, "kept").otherwise("kept_as_unknown"),
        )
        .otherwise(
            F.when(has_intensity, "dropped_with_intensity").otherwise("not_turbulence")
        )
    )
    missing_coordinates = is_well_formed & ~item()["geometry"]["coordinates"].present
    return (
        unwrap_reports(explode_items(polls, PIREP).filter(item().present))
        .groupBy("poller_id", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("items"),
            F.count_if(missing_coordinates).alias("without_position"),
            F.count_if(
                missing_coordinates & fields()["lat"].present & fields()["lon"].present
            ).alias("with_own_position"),
        )
    )


def _has_turbulence_key() -> Column:
    return fields()["turb"].present | fields()["turb-int"].present
