"""Percent change and clipping for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from `old` to `new`, or null if `old` is zero."""
    new, old = as_column(new), as_column(old)
    return try_divide(new - old, old) * 100


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
