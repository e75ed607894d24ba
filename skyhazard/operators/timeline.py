"""Skew-aware window aggregations that stay parallel when one key holds much of the table.

A plain window sends all rows of a key to one task, and a default transponder address or an untimed zone id
can account for a third of all rows. A ``Timeline`` detects such hot keys, range-partitions their rows into slices,
and scans each slice independently. One summary row per slice then propagates values across slice boundaries.
Results are the same as with a plain window, which is used directly when there are no hot keys.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyhazard.operators.keys import null_safe_join, alias_columns
from skyhazard.session import get_shuffle_partitions
from skyhazard.sources.workspace import MAX_BROADCAST_ROWS, materialize

# A key is hot if its row count exceeds both this and the average number of rows per shuffle partition.
MIN_HOT_ROWS = 20_000

_MAX_HOT_KEYS = 1000
_MAX_SLICES = 8192

# Integers below this are exactly representable as doubles.
_EXACT_DOUBLES = 2**53


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """A window aggregate over a key's rows that can be computed per slice and then merged.

    ``window`` applies the window function, both to the rows within a slice and to the slice summaries.
    ``summary`` reduces a slice to one value. ``combine`` merges the result from a row's own
    slice with the result from the other slices.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return WindowAggregate(
        value,
        window=lambda v, rows: F.last(v, True).over(
            rows.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowAggregate:
    """Build an aggregate for the value in the next row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        window=lambda v, rows: F.lead(v).over(rows),
        summary=F.min_by,
        combine=F.coalesce,
    )


def first_per_key(value: Column) -> WindowAggregate:
    """Build an aggregate for the value in the key's first row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        window=lambda v, rows: F.first(v).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.min_by,
        combine=lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


def min_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the minimum non-null value in the preceding rows."""
    return WindowAggregate(
        value,
        window=lambda v, rows: F.min(v).over(
            rows.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda v, order: F.min(v),
        combine=F.least,
    )


def sum_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the sum over the preceding rows, which is 0 for the first row."""
    return WindowAggregate(
        value,
        window=lambda v, rows: F.zeroifnull(
            F.sum(v).over(rows.rowsBetween(Window.unboundedPreceding, -1))
        ),
        summary=lambda v, order: F.sum(v),
        combine=lambda in_slice, cross_slice: in_slice + F.zeroifnull(cross_slice),
    )


def sum_per_key(value: Column) -> WindowAggregate:
    """Build an aggregate for the sum over all of the key's rows."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        value,
        window=lambda v, rows: F.sum(v).over(rows.rowsBetween(*unbounded_frame)),
        summary=lambda v, order: F.sum(v),
        combine=lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


@dataclass(frozen=True)
class SplitPoints:
    """Range boundaries for one order column, and the skewed (``crowded``) values that the next column splits further."""

    at: Sequence[float]
    crowded: Sequence[float] = ()

    @classmethod
    def from_quantiles(cls, quantiles: Sequence[float]) -> SplitPoints:
        """Split at every quantile. A value that spans several quantiles exceeds one slice, so it gets its own range."""
        skewed_values = [
            value
            for value, count in Counter(quantiles).items()
            if count > 1 and abs(value) < _EXACT_DOUBLES
        ]
        return cls(
            sorted(
                {
                    *quantiles,
                    *(math.nextafter(value, math.inf) for value in skewed_values),
                }
            ),
            skewed_values,
        )


@dataclass(frozen=True)
class Timeline:
    """A window's partition keys and ordering, with the split points for its hot keys.

    The ``order`` columns must be numeric or boolean, non-null, and together unique within a key.
    Set ``wide_values`` if aggregated values can be large, so that their summaries are never broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_hashes: Sequence[int] = ()
    cuts: Sequence[SplitPoints] = ()
    wide_values: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        wide_values: bool = False,
    ) -> Timeline:
        """Estimate hot keys and balanced split points in one pass, using fixed-size sketches.

        The timeline can then scan these rows or any derived from them. Sketch error only affects load balancing.
        """
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_slices = min(4 * num_partitions, _MAX_SLICES)
        probabilities = F.expr(
            f"array({', '.join(f'{step / num_slices}D' for step in range(1, num_slices))})"
        )
        total_rows, top_keys, *quantiles = (
            rows.select(
                F.xxhash64(*keys).alias("_key"),
                *(F.col(name).cast("double") for name in order),
            )
            .coalesce(num_partitions)
            .agg(
                F.count("*"),
                F.expr(f"approx_top_k(_key, {min(num_partitions, _MAX_HOT_KEYS)})"),
                *(
                    F.percentile_approx(name, probabilities, 4 * num_slices)
                    for name in order
                ),
            )
            .first()
        )
        hot_hashes = [
            key
            for key, count in top_keys
            if count > max(MIN_HOT_ROWS, total_rows / num_partitions)
        ]
        return cls(
            keys,
            order,
            hot_hashes,
            [SplitPoints.from_quantiles(values or ()) for values in quantiles],
            wide_values,
        )

    def scan(self, rows: DataFrame, /, **aggregates: WindowAggregate) -> DataFrame:
        """Add one new column per aggregate. Consecutive scans share a single shuffle of the rows."""
        if not self.hot_hashes:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: agg.window(agg.value, window)
                    for name, agg in aggregates.items()
                }
            )

        sliced = self._sliced(rows)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        in_slice = sliced.withColumns(
            {name: agg.window(agg.value, window) for name, agg in aggregates.items()}
        )
        joined = null_safe_join(
            in_slice,
            self._across_slices(sliced, aggregates),
            [*self.keys, "_slice"],
            "left",
        )
        merged_cols = {
            name: agg.combine(F.col(name), F.col(f"_outside.{name}"))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged_cols).drop("_outside")

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize a scan's result if there are hot keys, because the next scan then reads its input twice."""
        return materialize(rows) if self.hot_hashes else rows

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hot_hashes))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        # ``_slice`` is kept after a scan so that Spark can reuse the partitioning for the next one.
        if "_slice" in rows.columns:
            return rows
        sliced = rows
        slice_id = F.lit(0)
        needs_split = self._is_hot()
        for name, splits in zip(self.order, self.cuts):
            bucketizer = Bucketizer(
                splits=[-math.inf, *splits.at, math.inf],
                inputCol="_value",
                outputCol=f"_{name}_cut",
            )
            value = F.col(name).cast("double")
            # Adding zero normalizes -0.0 to 0.0. The window treats them as equal, but the bucketizer does not.
            sliced = bucketizer.transform(sliced.withColumn("_value", value + 0.0))
            slice_id = slice_id * (len(splits.at) + 1) + F.when(
                needs_split, F.col(f"_{name}_cut").cast("bigint")
            ).otherwise(0)
            if not splits.crowded:
                break
            needs_split &= value.isin(list(splits.crowded))
        return sliced.select(*rows.columns, slice_id.alias("_slice"))

    def _across_slices(
        self, sliced: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        order = F.struct(*self.order)
        summaries = (
            sliced.filter(self._is_hot())
            .groupBy(*self.keys, "_slice")
            .agg(
                *alias_columns(
                    {
                        name: agg.summary(agg.value, order)
                        for name, agg in aggregates.items()
                    }
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        cross_slice = F.struct(
            *alias_columns(
                {
                    name: agg.window(F.col(name), window)
                    for name, agg in aggregates.items()
                }
            )
        )
        cross_slice_df = summaries.select(
            *self.keys, "_slice", cross_slice.alias("_outside")
        )
        max_slices = 0
        for splits in reversed(self.cuts):
            max_slices = len(splits.at) + 1 + len(splits.crowded) * max_slices
        max_rows = len(self.hot_hashes) * max_slices
        return (
            cross_slice_df
            if self.wide_values or max_rows > MAX_BROADCAST_ROWS
            else F.broadcast(cross_slice_df)
        )
