"""Null-safe joins and per-key aggregations."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, keeping the left side's key columns."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, with ``extra_aggs`` computed over all of the key's rows.

    Uses an aggregation instead of a window, which reduces a hot key to one row per task before the shuffle and
    also supports streaming DataFrames.
    """
    return _select_row_per_key(df, keys, F.max_by, order_by, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. See ``latest_per_key``."""
    return _select_row_per_key(df, keys, F.min_by, order_by, extra_aggs)


def composite_sort_key(names: Sequence[str]) -> Column | str:
    """Combine the named columns into a single sort key."""
    return F.struct(*names) if len(names) > 1 else names[0]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Column | str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    fields = [field for field in df.schema if field.name not in (*keys, *extra_aggs)]
    if isinstance(order_by, str) and all(
        isinstance(field.dataType, NumericType | BooleanType) for field in fields
    ):
        # Spark uses hash aggregation for fixed-width values, but falls back to sort aggregation for a struct.
        field_aggs = {field.name: agg_func(field.name, order_by) for field in fields}
        return df.groupBy(*keys).agg(
            *alias_columns(field_aggs), *alias_columns(extra_aggs)
        )
    row_agg = agg_func(F.struct(*(field.name for field in fields)), order_by).alias(
        "_row"
    )
    return (
        df.groupBy(*keys)
        .agg(row_agg, *alias_columns(extra_aggs))
        .select(*keys, "_row.*", *extra_aggs)
    )
