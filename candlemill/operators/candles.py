"""Aggregate trades into OHLCV bars and resample bars to longer intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Bar intervals supported by the loader, in seconds.
INTERVAL_SECONDS = {"1m": MINUTE, "5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}
INTRADAY_INTERVALS = tuple(
    name for name, seconds in INTERVAL_SECONDS.items() if seconds < DAY
)

# Maps each output column to its per-trade expression and aggregate function. `first` and `last` are structs
# that include the trade's sort key, so partial aggregates for the same time bucket can be merged later.
_TRADE_TOTALS = {
    "first": ("struct(ts, trade_id, price)", F.min),
    "last": ("struct(ts, trade_id, price)", F.max),
    "high": ("price", F.max),
    "low": ("price", F.min),
    "qty": ("qty", F.sum),
    "trade_count": ("1L", F.sum),
    "turnover": ("price * qty", F.sum),
}


def trade_aggregates() -> list[Column]:
    """Return expressions that aggregate trades into bar totals. Ties on `ts` are broken by trade ID."""
    return [
        agg_func(F.expr(expr)).alias(name)
        for name, (expr, agg_func) in _TRADE_TOTALS.items()
    ]


def single_trade_totals() -> list[Column]:
    """Return the `trade_aggregates` columns for each individual trade, without aggregating."""
    return [F.expr(expr).alias(name) for name, (expr, _) in _TRADE_TOTALS.items()]


def combined_aggregates() -> list[Column]:
    """Return expressions that merge partial `trade_aggregates` results into the same columns."""
    return [agg_func(name).alias(name) for name, (_, agg_func) in _TRADE_TOTALS.items()]


def bar_values() -> list[Column]:
    """Return the OHLCV columns derived from the results of `trade_aggregates`."""
    return [
        col("first.price").alias("open"),
        col("high"),
        col("low"),
        col("last.price").alias("close"),
        col("qty").cast("double").alias("volume"),
    ]


def bar_aggregates(time_col: str) -> list[Column]:
    """Return expressions that resample bars to a longer interval. `time_col` must be unique within each group."""
    return [
        min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]
