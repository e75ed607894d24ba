"""Merge overlapping intervals and measure their union per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.operators.timeline import Timeline, min_before
from skyhazard.sources.workspace import materialize

_NUM_SALT_BUCKETS = 64


def salt_bucket(column: Column | str) -> Column:
    """Compute a ``salt`` for ``merge_intervals`` from any column that distinguishes intervals with the same key."""
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALT_BUCKETS))


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``[low, high]`` intervals that overlap or share an endpoint, counting them in ``members``.

    Intervals are first merged within each ``salt`` bucket, so a hot key is reduced in parallel before a single
    task performs the final merge.
    """
    return _merge_overlapping(_merge_within_salt(intervals, keys), keys)


def measure_union(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the interval count (``members``) and union ``length`` per key, from the same input as ``merge_intervals``.

    Any number of disjoint time intervals can remain after the salted merge, so hot keys are also split by range.
    """
    partially_merged = materialize(_merge_within_salt(intervals, keys))
    scanned = Timeline.of(partially_merged, keys, ["low", "salt"]).scan(
        partially_merged, negated_reach=min_before(-F.col("high"))
    )
    added_length = F.greatest(
        F.col("high") - F.greatest("low", -F.col("negated_reach")), F.lit(0.0)
    )
    return scanned.groupBy(*keys).agg(
        F.sum("members").alias("members"), F.sum(added_length).alias("length")
    )


def _merge_within_salt(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _merge_overlapping(
        intervals.withColumn("members", F.lit(1)), [*keys, "salt"]
    )


def _merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("low")
    previous_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens_at",
            F.when(F.col("low") <= previous_max_high, None).otherwise(F.col("low")),
        )
        .withColumn("low", F.max("_opens_at").over(window))
        .groupBy(*keys, "low")
        .agg(F.max("high").alias("high"), F.sum("members").alias("members"))
    )
