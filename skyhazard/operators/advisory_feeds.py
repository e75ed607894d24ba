"""Parse weather advisory feeds (flat items or GeoJSON features) into a common advisory schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.numbers import DECIMAL_PATTERN
from skyhazard.operators.feeds import Feed, item, explode_items, stamp_ingestion_time
from skyhazard.schemas import STRING

# Default advisory type, used only when the hazard key is absent.
UNKNOWN_HAZARD = "UNKNOWN"


def decode_advisory_polls(polls: DataFrame, feed: Feed) -> DataFrame:
    """Decode an advisory feed's polls into one row per item, with the advisory columns and an ``accepted`` flag."""
    items = build_advisory_geometry(validate_advisories(explode_items(polls, feed)))
    return stamp_ingestion_time(normalize_advisories(items), "ingested_at")


def validate_advisories(items: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to non-objects and features with invalid properties; mark the rest ``accepted``."""
    has_invalid_properties = F.col("wrapped") & item()["properties"].is_non_object
    reason = F.when(item().is_non_object, "not_object").when(
        has_invalid_properties, "bad_properties"
    )
    return evaluate_once(items, reason=reason).withColumn(
        "accepted", item().present & F.isnull("reason")
    )


def ring_from_points(text: Column) -> Column:
    """Parse vertices from ``lat,lon lat,lon ...``; null if a token is malformed or there are fewer than three."""
    return _parse_ring(text, separator=",", leftover="")


def ring_from_latlonpairs(text: Column) -> Column:
    """Parse ``lat lon lat lon ...`` like ``ring_from_points``. An unpaired last token is skipped without validation."""
    return _parse_ring(text, separator=r"\s++", leftover=r"\S*+\s*+")


def build_advisory_geometry(items: DataFrame) -> DataFrame:
    """Add a flat item's ``ring`` and its ``encoding``. A ``points`` string takes precedence even if it is invalid."""
    extracted = evaluate_once(
        items, points=item()["points"].text, latlonpairs=item()["latlonpairs"].text
    )
    points = F.col("points")
    pairs = F.col("latlonpairs")
    return evaluate_once(
        extracted,
        encoding=F.when(points.isNotNull(), "points").when(
            pairs.isNotNull(), "latlonpairs"
        ),
        ring=F.when(points.isNotNull(), ring_from_points(points)).otherwise(
            ring_from_latlonpairs(pairs)
        ),
    ).drop("points", "latlonpairs")


def normalize_advisories(items: DataFrame) -> DataFrame:
    """Add the advisory columns, parsing each item as a GeoJSON feature or a flat item based on its poll's format."""
    feature_columns = _feature_columns()
    flat_columns = _flat_columns()
    columns = {
        name: F.when(F.col("wrapped"), feature_columns[name]).otherwise(
            flat_columns[name]
        )
        for name in flat_columns
    }
    return items.withColumns({"source": F.upper("feed"), **columns})


def explode_ring_vertices(polls: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per vertex of each flat item with a valid ring, indexed in source order."""
    items = build_advisory_geometry(
        explode_items(polls, feed).filter(~F.col("wrapped"))
    )
    vertices = items.select("*", F.posexplode("ring").alias("vertex_index", "vertex"))
    source = F.upper("feed").alias("source")
    return vertices.select(
        source, "poll_id", "item_index", "vertex_index", "encoding", "vertex.*"
    )


def _feature_columns() -> dict[str, Column]:
    geometry = item()["geometry"]
    exterior_ring = F.when(
        geometry["type"].text == "Polygon", geometry["coordinates"][0].elements
    )
    return {
        "type": item()["properties"]["hazard"].typed_or(STRING, UNKNOWN_HAZARD),
        "geometry": geometry.json,
        "properties": item()["properties"].json,
        "vertex_count": F.zeroifnull(F.array_size(exterior_ring)),
    }


def _flat_columns() -> dict[str, Column]:
    # Stored rings keep the source axis order, [lat, lon], which is the reverse of GeoJSON.
    vertices = F.transform("ring", lambda vertex: F.array(vertex.lat, vertex.lon))
    polygon = F.to_json(
        F.struct(F.lit("Polygon").alias("type"), F.array(vertices).alias("coordinates"))
    )
    return {
        "type": item()["hazard"].typed_or(STRING, UNKNOWN_HAZARD),
        "geometry": F.when(F.col("ring").isNotNull(), polygon).otherwise("null"),
        "properties": item().json,
        "vertex_count": F.zeroifnull(F.array_size("ring")),
    }


def _parse_ring(text: Column, separator: str, leftover: str) -> Column:
    # Possessive quantifiers keep matching time linear and stack depth constant, regardless of ring length.
    vertex_pattern = rf"({DECIMAL_PATTERN}){separator}({DECIMAL_PATTERN})(?:\s++|\z)"
    lats, lons = (
        F.regexp_extract_all(text, F.lit(f"(?U){vertex_pattern}"), group).cast(
            "array<double>"
        )
        for group in (1, 2)
    )
    is_valid = text.rlike(rf"(?U)\A\s*+(?:{vertex_pattern}){{3,}}+{leftover}\z")
    return F.when(
        is_valid, F.arrays_zip(lats, lons).cast("array<struct<lat:double,lon:double>>")
    )
