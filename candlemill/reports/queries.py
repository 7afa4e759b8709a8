"""Predefined queries for lookups, chart data and summary tables.

Queries with an optional `data_dir` read the models published in `layer` when a warehouse `location` is given.
Otherwise, they compute the models from the raw prices in `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.functions.validity import passes_staging
from candlemill.models.indicators import (
    SIGNAL_COLUMNS,
    SMA_COLUMNS,
    daily_indicators,
    with_averages,
    with_rsi,
)
from candlemill.models.staging import (
    BAR_KEY,
    deduplicate_bars,
    read_bars_with_symbol,
    read_valid_bars,
    staged_bars,
)
from candlemill.operators.rolling import daily_series_window
from candlemill.reports import dashboards, sketches, summaries
from candlemill.sources.tables import read_table
from candlemill.warehouse import ANALYTICS, Warehouse


def _read_published_model(
    spark: SparkSession, location: str, layer: str, model: str
) -> DataFrame:
    return Warehouse(spark, location).table(layer, model).read()


def _get_latest_indicators(
    spark: SparkSession,
    data_dir: str | None,
    location: str | None,
    layer: str,
    count: int,
) -> DataFrame:
    if location:
        return dashboards.get_latest_per_symbol(
            _read_published_model(spark, location, layer, "technical_indicators"), count
        )
    return dashboards.newest_indicators(read_bars_with_symbol(spark, data_dir), count)


def newest_moving_averages(
    spark: SparkSession,
    data_dir: str | None,
    *,
    symbol: str = defaults.SYMBOL,
    count: int = 10,
    location: str | None = None,
    layer: str = ANALYTICS,
) -> DataFrame:
    """Return moving averages and MACD for a symbol's latest `count` days, newest first."""
    if location:
        averages = _read_published_model(spark, location, layer, "moving_averages")
    else:
        bars = deduplicate_bars(
            read_table(spark, data_dir, "raw_prices").filter(passes_staging())
        )
        averages = with_averages(bars, daily_series_window())
    latest_df = dashboards.get_latest_for_symbol(averages, symbol, count)
    return latest_df.select(*BAR_KEY, "close", "sma_7", "sma_20", "sma_50", "macd")


def extreme_rsi_days(
    spark: SparkSession,
    data_dir: str | None,
    *,
    location: str | None = None,
    layer: str = ANALYTICS,
) -> DataFrame:
    """Screen all symbols for overbought and oversold days, newest first."""
    if location:
        return dashboards.get_rsi_extremes(
            _read_published_model(spark, location, layer, "rsi_signals")
        )
    return dashboards.get_rsi_extremes(
        with_rsi(
            staged_bars(read_table(spark, data_dir, "raw_prices")),
            daily_series_window(),
        )
    )


def newest_indicators(
    spark: SparkSession,
    data_dir: str | None,
    *,
    count: int = 20,
    location: str | None = None,
    layer: str = ANALYTICS,
) -> DataFrame:
    """Return the combined indicators and signals for each symbol's latest `count` days."""
    latest_df = _get_latest_indicators(spark, data_dir, location, layer, count)
    return latest_df.select(*BAR_KEY, "close", "sma_20", "rsi_14", *SIGNAL_COLUMNS)


def latest_signals(
    spark: SparkSession,
    data_dir: str | None,
    *,
    location: str | None = None,
    layer: str = ANALYTICS,
) -> DataFrame:
    """Return the performance table: one row per symbol with its latest close, indicators and signals."""
    indicator_columns = (
        *SMA_COLUMNS,
        "macd",
        "avg_volume_20",
        "rsi_14",
        *SIGNAL_COLUMNS,
    )
    latest_df = _get_latest_indicators(spark, data_dir, location, layer, 1)
    return latest_df.select(
        *BAR_KEY, "close", "volume", "daily_return_pct", *indicator_columns
    )


def chart_series(
    spark: SparkSession,
    data_dir: str | None,
    *,
    location: str | None = None,
    layer: str = ANALYTICS,
) -> DataFrame:
    """Return the named series for the price, volume, MACD and RSI charts in long format."""
    if location:
        indicators = _read_published_model(
            spark, location, layer, "technical_indicators"
        ).filter("symbol IS NOT NULL")
    else:
        indicators = daily_indicators(read_bars_with_symbol(spark, data_dir))
    return dashboards.chart_series(indicators)


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candlestick chart data: each bar with its direction, body, wicks and opening gap."""
    return dashboards.daily_candles(read_valid_bars(spark, data_dir))


def volume_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trading volume by symbol and day of the week."""
    return dashboards.volume_heatmap(read_valid_bars(spark, data_dir))


def period_candles(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish weekly and monthly candles, rolled up from daily bars."""
    candles = summaries.period_candles(read_valid_bars(spark, data_dir))
    return Warehouse(spark, location).publish(ANALYTICS, "period_candles", candles)


def daily_market_summary(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish a daily summary across all symbols: breadth, turnover, mean return and the top mover."""
    summary = summaries.market_summary(read_valid_bars(spark, data_dir))
    return Warehouse(spark, location).publish(
        ANALYTICS, "daily_market_summary", summary
    )


def symbol_statistics(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish each symbol's price range, average volume, volatility, total return and maximum drawdown."""
    statistics = summaries.symbol_statistics(read_valid_bars(spark, data_dir))
    return Warehouse(spark, location).publish(
        ANALYTICS, "symbol_statistics", statistics
    )


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of trade price and size per symbol."""
    return sketches.trade_percentiles(read_table(spark, data_dir, "trades"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each day's returns across symbols."""
    return sketches.return_percentiles(read_table(spark, data_dir, "raw_prices"))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish hourly sketches of traded symbols and use them to estimate distinct counts per hour, day and week."""
    hourly_sketches = sketches.hourly_symbol_sketches(
        read_table(spark, data_dir, "trades")
    )
    return sketches.active_symbols(
        Warehouse(spark, location).publish(
            ANALYTICS, "hourly_symbol_sketches", hourly_sketches
        )
    )
