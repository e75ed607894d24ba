"""Helpers for evaluating an expensive expression only once per row.

Spark inlines a derived column into every filter and conditional branch that uses it. The cost is negligible
for arithmetic, but a JSON string would be parsed again for every field read from it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator, which blocks predicate pushdown on them."""
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline_outer(F.array(values))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
