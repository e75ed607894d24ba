"""Bounding box and age filters for positions and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.times import observed_at


def filter_bbox(
    df: DataFrame, *, south: float, west: float, north: float, east: float
) -> DataFrame:
    """Return the rows inside the inclusive bounding box. All four predicates are pushed down to the Parquet scan."""
    return df.filter(_in_box(south, west, north, east))


def filter_report_age(reports: DataFrame, max_age_s: float) -> DataFrame:
    """Return the reports at most ``max_age_s`` seconds old when fetched, adding ``observed_at`` and ``age_s``.

    Reports with a future, missing or unparseable observation time are dropped.
    """
    with_age = reports.withColumn("observed_at", observed_at()).withColumn(
        "age_s", _age(F.col("observed_at"))
    )
    return with_age.filter(F.col("age_s").between(0, max_age_s))


def passes_filters(box: str | None = None, max_age_s: float | None = None) -> Column:
    """Combine the given filters into a predicate that is never null. ``box`` has the form ``south,west,north,east``."""
    predicate = F.lit(True)
    if box is not None:
        if len(bounds := box.split(",")) != 4:
            raise ValueError(f"a box is written south,west,north,east, not {box!r}")
        predicate &= _in_box(*map(float, bounds))
    if max_age_s is not None:
        predicate &= _age(observed_at()).between(0, max_age_s)
    return F.coalesce(predicate, F.lit(False))


def _in_box(south: float, west: float, north: float, east: float) -> Column:
    if south > north or west > east:
        raise ValueError("a box needs south <= north and west <= east")
    return F.col("latitude").between(south, north) & F.col("longitude").between(
        west, east
    )


def _age(observation_time: Column) -> Column:
    return F.col("ingestion_timestamp") - observation_time
