"""Build OHLCV bars at multiple intervals from trades or one-minute bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from candlemill.functions.times import (
    day_of,
    time_bucket_index,
    time_bucket_start_from_index,
)
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.intraday.cleaning import latest_minute_bars, sound_trades
from candlemill.operators import candles
from candlemill.operators.candles import INTERVAL_SECONDS, MINUTE
from candlemill.operators.skew import aggregate_with_skew_handling

# A bar never spans more than one symbol or day.
_SYMBOL_DAY_KEY = ("symbol", "day")


def _aggregate_bars(
    bars: DataFrame,
    order_by: str,
    intervals: Sequence[str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Roll up bars indexed by `minute` into one bar per interval and time bucket, including `extra_aggs`."""
    interval_minutes = {name: INTERVAL_SECONDS[name] // MINUTE for name in intervals}
    bucket_exprs = ", ".join(
        f"'{name}', minute - minute % {length}"
        for name, length in interval_minutes.items()
    )
    bar_start = time_bucket_start_from_index("first_minute", MINUTE).alias("bar_start")
    return (
        bars.selectExpr(
            "*",
            f"stack({len(interval_minutes)}, {bucket_exprs}) AS (bar_interval, first_minute)",
        )
        .groupBy(*_SYMBOL_DAY_KEY, "bar_interval", "first_minute")
        .agg(
            *candles.bar_aggregates(order_by),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .select("symbol", "bar_interval", bar_start, *OHLCV_COLUMNS, *extra_aggs)
    )


def bars_from_trades(
    trades: DataFrame, intervals: Sequence[str] = tuple(INTERVAL_SECONDS)
) -> DataFrame:
    """Aggregate trades into one bar per symbol, interval and non-empty time bucket.

    Trades are sorted only once, to build one-minute bars. Those have unique start times, so longer bars
    need no tiebreaker and are rolled up with a hash aggregation.
    """
    extra_aggs = {name: F.sum(name) for name in ("trade_count", "turnover")}

    def build_bars(raw_trades: DataFrame) -> DataFrame:
        by_minute = sound_trades(raw_trades).groupBy(
            time_bucket_index("ts", MINUTE).alias("minute"), *_SYMBOL_DAY_KEY
        )
        bars = by_minute.agg(*candles.trade_aggregates()).select(
            *_SYMBOL_DAY_KEY, "minute", *candles.bar_values(), *extra_aggs
        )
        return _aggregate_bars(bars, "minute", intervals, extra_aggs)

    interval_bars = aggregate_with_skew_handling(
        trades.withColumn("day", day_of("ts")), _SYMBOL_DAY_KEY, build_bars
    )
    return interval_bars.withColumn("vwap", expr("turnover / volume")).drop("turnover")


def resample(
    minute_bars: DataFrame, intervals: Sequence[str] = ("5m", "1h", "1d")
) -> DataFrame:
    """Resample the latest valid version of each minute bar to longer intervals. Missing minutes are not filled."""

    def build_bars(raw_bars: DataFrame) -> DataFrame:
        bars = latest_minute_bars(raw_bars, "day").withColumn(
            "minute", time_bucket_index("ts", MINUTE)
        )
        return _aggregate_bars(bars, "ts", intervals, {"minutes": count("*")})

    return aggregate_with_skew_handling(
        minute_bars.withColumn("day", day_of("ts")), _SYMBOL_DAY_KEY, build_bars
    )
