"""Datasets for standard screeners and charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    try_divide,
    weekday,
)

from candlemill.functions.labels import first_matching_label
from candlemill.functions.numbers import percent_change
from candlemill.functions.signals import OVERBOUGHT_LEVEL, OVERSOLD_LEVEL, is_extreme
from candlemill.models.indicators import LOOKBACK_BARS, SMA_COLUMNS, daily_indicators
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import daily_series_window

CHARTS = {
    "price": ("close", *SMA_COLUMNS),
    "volume": ("volume", "avg_volume_20"),
    "macd": ("macd",),
    "rsi": ("rsi_14", "upper_band", "lower_band"),
}


def get_latest_for_symbol(df: DataFrame, symbol: str, count: int) -> DataFrame:
    """Return a symbol's latest rows, newest first. The filter is pushed down, even past per-symbol windows."""
    return df.filter(col("symbol") == symbol).orderBy(desc("date")).limit(count)


def _recency_rank() -> Column:
    return row_number().over(Window.partitionBy("symbol").orderBy(desc("date")))


def get_latest_per_symbol(df: DataFrame, count: int) -> DataFrame:
    """Return the latest rows per symbol from a stored table. Each task drops older rows before the shuffle."""
    return (
        df.filter("symbol IS NOT NULL")
        .withColumn("age", _recency_rank())
        .filter(col("age") <= count)
        .drop("age")
    )


def newest_indicators(bars: DataFrame, count: int) -> DataFrame:
    """Return each symbol's latest bars with all indicators. Bars beyond the lookback are dropped before windowing."""
    recent_bars = bars.withColumn("age", _recency_rank()).filter(
        col("age") <= count + LOOKBACK_BARS
    )
    return daily_indicators(recent_bars).filter(col("age") <= count).drop("age")


def get_rsi_extremes(rsi_df: DataFrame) -> DataFrame:
    """Return all overbought and oversold bars, newest first."""
    extremes_df = rsi_df.filter(is_extreme())
    return extremes_df.select(*BAR_KEY, "close", "rsi_14", "rsi_signal").orderBy(
        desc("date"), "symbol"
    )


def chart_series(indicators: DataFrame) -> DataFrame:
    """Unpivot the indicators to long format, with one row per bar and chart series."""
    stack_args = [
        f"'{series}', '{chart}', {series}"
        for chart, series_names in CHARTS.items()
        for series in series_names
    ]
    with_bands_df = indicators.withColumns(
        {"upper_band": lit(OVERBOUGHT_LEVEL), "lower_band": lit(OVERSOLD_LEVEL)}
    )
    return with_bands_df.selectExpr(
        *BAR_KEY,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (series, chart, value)",
    )


def daily_candles(bars: DataFrame) -> DataFrame:
    """Add candlestick columns to each bar: direction, body, wicks and the opening gap from the previous close."""
    return bars.withColumns(
        {
            "direction": first_matching_label(
                {"Up": "close > open", "Down": "close < open"}, otherwise="Flat"
            ),
            "body": expr("abs(close - open)"),
            "upper_wick": expr("greatest(high - greatest(open, close), 0)"),
            "lower_wick": expr("greatest(least(open, close) - low, 0)"),
            "gap_pct": percent_change("open", lag("close").over(daily_series_window())),
        }
    )


def volume_heatmap(bars: DataFrame) -> DataFrame:
    """Compute the mean volume per symbol and weekday (Monday = 1), and its ratio to the symbol's overall mean."""
    symbol_window = Window.partitionBy("symbol")
    overall_mean = F.sum("volume").over(symbol_window) / F.sum("bars").over(
        symbol_window
    )
    return (
        bars.groupBy("symbol", (weekday("date") + 1).alias("day_of_week"))
        .agg(F.count("*").alias("bars"), F.sum("volume").alias("volume"))
        .withColumn("avg_volume", expr("volume / bars"))
        .withColumn("relative_volume", try_divide("avg_volume", overall_mean))
        .drop("volume")
    )
