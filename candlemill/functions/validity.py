"""Validation predicates for bars and trades.

Spark treats NaN as greater than any number, so NaN passes `> 0`. The staging rule preserves that
behaviour; the stricter rule used by reports and models also requires finite values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, length

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
MAX_SYMBOL_LENGTH = 10

_INFINITY = float("inf")

# Defined as SQL strings so the staging view and the staging function share the same rule.
VALUE_RANGE_RULE = (
    "open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0 AND high >= low"
)
STAGING_RULE = f"{VALUE_RANGE_RULE} AND date IS NOT NULL"


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(column) < _INFINITY


def is_valid_price(column: str) -> Column:
    """Check that a price is finite and positive."""
    return (col(column) > 0) & (col(column) < _INFINITY)


def has_null_ohlcv() -> Column:
    """Check whether any OHLCV column is null."""
    return expr(" OR ".join(f"{column} IS NULL" for column in OHLCV_COLUMNS))


def passes_staging() -> Column:
    """Return the staging model's filter condition, which can be null if an operand is null."""
    return expr(STAGING_RULE)


def has_valid_ohlcv() -> Column:
    """Check for finite positive prices, a finite non-negative volume and `high >= low`."""
    return expr(VALUE_RANGE_RULE) & (greatest(*OHLCV_COLUMNS) < _INFINITY)


def is_valid_bar(time_column: str = "date") -> Column:
    """Check that a bar has a non-null symbol and time, and valid OHLCV values."""
    return col("symbol").isNotNull() & col(time_column).isNotNull() & has_valid_ohlcv()


def is_valid_trade() -> Column:
    """Check that a trade has a non-null symbol and timestamp, a valid price and a positive quantity."""
    return (
        col("symbol").isNotNull()
        & col("ts").isNotNull()
        & is_valid_price("price")
        & (col("qty") > 0)
    )


def is_symbol_too_long(symbol_column: str = "symbol") -> Column:
    """Check whether a symbol exceeds the raw table's length limit."""
    return length(symbol_column) > MAX_SYMBOL_LENGTH
