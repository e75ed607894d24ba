"""Spatiotemporal join that matches positions to whatever was nearby at the same time.

*Probes* are point-in-time rows and *spans* are rows with a time interval. Both have a ``cell`` column from the
one-degree grid and are matched with an equi-join, which avoids nested loop joins. Skew is handled in two ways:

* Time bucketing: a hot cell is split into time slices as long as its average span. A probe is then compared
  with little more than the spans active at its timestamp, regardless of history length, and each span is
  replicated about twice.
* Salting: a cell with more than a task's share of the work has its probes hashed across several salt buckets
  (the ``_lane`` column), and its spans are replicated to each bucket.

Both are planned from one row of statistics per cell. The grid has 65,160 cells, which bounds the data that is
collected and broadcast. Each input is read twice, so materialize inputs that are expensive to compute.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.numbers import clamp
from skyhazard.operators.keys import alias_columns
from skyhazard.session import spread, get_shuffle_partitions

# Only cells with more spans than this are split into time slices.
MIN_SLICED_SPANS = 32

# Any cell may use this many salt buckets. It gets more only if its workload justifies the extra span replication.
_FREE_LANES = 8
_COMPARISONS_PER_COPY = 256

_SHARES_PER_TASK = 8
_IDLE_LANES = 2**20
_END_OF_TIME = 2.0**63

# Partition keys of the join output. An aggregation that includes them in its grouping keys needs no shuffle.
LANE = ["_lane", "_time_slice"]


@dataclass(frozen=True, eq=False)
class Probes:
    """Rows with a ``cell`` and a timestamp. ``key`` lists the unique key columns; a null cell matches nothing."""

    rows: DataFrame
    at: Column
    key: tuple[str, ...] = ("seq",)


@dataclass(frozen=True, eq=False)
class Spans:
    """Rows with a ``cell`` and an inclusive time interval. A null ``end`` means the interval is open-ended."""

    rows: DataFrame
    start: Column
    end: Column


def join_matching_pairs(probes: Probes, spans: Spans, condition: Column) -> DataFrame:
    """Return one row per probe and span that share a cell and satisfy ``condition``.

    ``condition`` must be the complete predicate, including the time check, and may be true only within the
    span's interval. The two sides must not share any column name other than ``cell``.
    """
    return salted_cell_join(probes, spans, condition, "inner").drop(*LANE)


def summarize_matches(
    probes: Probes, spans: Spans, condition: Column, **aggregates: Column
) -> DataFrame:
    """Return one row per probe, aggregating over its matching spans, or over one null row if it is unmatched."""
    return aggregate_per_probe(
        salted_cell_join(probes, spans, condition, "left"), probes, **aggregates
    )


def aggregate_per_probe(
    matches: DataFrame, probes: Probes, **aggregates: Column
) -> DataFrame:
    """Aggregate ``salted_cell_join`` output per probe. A probe's matches are co-located, so no shuffle is needed."""
    non_key_columns = [
        name for name in probes.rows.columns if name not in (*probes.key, "cell")
    ]
    return (
        matches.groupBy(*probes.key, *non_key_columns, *LANE)
        .agg(*alias_columns(aggregates))
        .drop(*LANE)
    )


def salted_cell_join(
    probes: Probes, spans: Spans, condition: Column, how: str
) -> DataFrame:
    """Inner or left join probes to spans, keeping the ``LANE`` columns. See ``join_matching_pairs``."""
    partition_plan = F.broadcast(_plan_cell_partitions(probes, spans))

    def time_slice(timestamp: Column) -> Column:
        # ``least`` skips nulls, so an open-ended interval ends in the cell's last slice, where later probes also fall.
        return F.floor(
            F.least(_clamp_timestamp(timestamp), "_latest") / F.col("_slice_length")
        )

    key_hash = F.xxhash64(*probes.key)
    unmatched_salt = -1 - F.pmod(key_hash, F.lit(_IDLE_LANES))
    left = probes.rows.join(partition_plan, "cell", how).select(
        *probes.rows.columns,
        F.coalesce(
            F.col("_first_lane") + F.pmod(key_hash, "_lanes"), unmatched_salt
        ).alias("_lane"),
        time_slice(probes.at).alias("_time_slice"),
    )
    right = (
        spans.rows.join(partition_plan, "cell")
        .withColumn(
            "_time_slice",
            F.explode(F.sequence(time_slice(spans.start), time_slice(spans.end))),
        )
        .withColumn(
            "_lane",
            F.explode(
                F.sequence("_first_lane", F.col("_first_lane") + F.col("_lanes") - 1)
            ),
        )
        .drop(*partition_plan.columns)
    )
    left, right = spread(left, *LANE), spread(right, *LANE)
    key_conditions = [left[key] == right[key] for key in LANE]
    # Both sides grow with the data. A sort-merge join spills to disk where a hash join would run out of memory.
    joined = left.join(right.hint("merge"), [*key_conditions, condition], how)
    return joined.drop(*(right[key] for key in LANE))


def _clamp_timestamp(timestamp: Column) -> Column:
    """Convert a timestamp to an order-preserving double, clamped so that sums of durations cannot overflow."""
    return F.when(F.isnotnull(timestamp), clamp(timestamp, -_END_OF_TIME, _END_OF_TIME))


def _plan_cell_partitions(probes: Probes, spans: Spans) -> DataFrame:
    """Compute the time slice length and salt buckets for each cell that has both probes and spans."""
    spark = probes.rows.sparkSession
    statistics = _cell_statistics(probes, spans).toArrow()
    probe_count, span_count, mean_length, earliest, latest = (
        statistics[name].to_numpy().astype(float)
        for name in ("probes", "spans", "mean_length", "earliest", "latest")
    )

    slice_length = np.where(
        span_count > MIN_SLICED_SPANS, np.fmax(mean_length, 1.0), np.inf
    )
    comparisons = probe_count * (
        1 + span_count / (1 + (latest - earliest) / slice_length)
    )
    work_fraction = np.fmax(
        probe_count / max(probe_count.sum(), 1), comparisons / max(comparisons.sum(), 1)
    )
    target_buckets = np.ceil(
        work_fraction * _SHARES_PER_TASK * get_shuffle_partitions(spark)
    )
    bucket_limit = (
        np.fmax(probe_count, comparisons / _COMPARISONS_PER_COPY) // span_count
    )
    num_buckets = np.clip(target_buckets, 1, np.fmax(bucket_limit, _FREE_LANES)).astype(
        np.int64
    )

    partition_plan = {
        "cell": statistics["cell"],
        "_latest": latest,
        "_slice_length": slice_length,
        "_lanes": num_buckets,
        "_first_lane": np.cumsum(num_buckets) - num_buckets,
    }
    return spark.createDataFrame(pa.table(partition_plan))


def _cell_statistics(probes: Probes, spans: Spans) -> DataFrame:
    intervals = spans.rows.select(
        "cell",
        *alias_columns(
            {"start": _clamp_timestamp(spans.start), "end": _clamp_timestamp(spans.end)}
        ),
    )
    start, end = F.col("start"), F.col("end")
    latest = F.max(F.coalesce(end, start))
    open_start = F.when(end.isNull(), start)
    open_length = F.count(open_start) * F.zeroifnull(latest - F.avg(open_start))
    return (
        intervals.unionByName(probes.rows.select("cell"), allowMissingColumns=True)
        .filter(F.col("cell").isNotNull())
        .groupBy("cell")
        .agg(
            F.count_if(start.isNull()).alias("probes"),
            F.count(start).alias("spans"),
            F.min(start).alias("earliest"),
            latest.alias("latest"),
            F.try_divide(
                F.zeroifnull(F.sum(end - start)) + open_length, F.count(start)
            ).alias("mean_length"),
        )
        .filter((F.col("probes") > 0) & (F.col("spans") > 0))
    )
