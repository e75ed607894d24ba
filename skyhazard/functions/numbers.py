"""Validation and arithmetic helpers for doubles and numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "nan", "1d" and hexadecimal notation.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round down to a multiple of ``step``, returning null on BIGINT overflow."""
    return F.try_multiply(F.floor(column(value) / step), F.lit(step))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high]. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
