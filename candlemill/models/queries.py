"""Query entry points for the daily models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.models import levels, smoothing
from candlemill.models.analytics import build_models, join_models
from candlemill.models.incremental import maintain_indicators, upsert_loads
from candlemill.models.oscillators import oscillators
from candlemill.models.returns import market_betas
from candlemill.models.staging import (
    register_raw_prices,
    define_staging_view,
    read_valid_bars,
)
from candlemill.sources.tables import read_table
from candlemill.warehouse import ANALYTICS, RAW, Warehouse


def stage_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Define and read the staging view, which drops invalid raw bars and adds the daily range and return."""
    warehouse = Warehouse(spark, location)
    register_raw_prices(warehouse, data_dir)
    return define_staging_view(warehouse, run_ts).read()


def _build_and_read_model(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_ts: datetime,
    location: str | None,
) -> DataFrame:
    warehouse = Warehouse(spark, location)
    build_models(warehouse, read_table(spark, data_dir, "raw_prices"), run_ts, [name])
    return warehouse.table(ANALYTICS, name).read()


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Publish the 7, 20, 50 and 200-bar moving averages, average volume and MACD per symbol and day."""
    return _build_and_read_model(spark, data_dir, "moving_averages", run_ts, location)


def rsi_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Publish the 14-bar relative strength index and its signal per symbol and day."""
    return _build_and_read_model(spark, data_dir, "rsi_signals", run_ts, location)


def technical_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Publish one wide row per symbol and day: prices, moving averages, RSI, and trend and volume signals."""
    return _build_and_read_model(
        spark, data_dir, "technical_indicators", run_ts, location
    )


def joined_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Join the stored narrow tables into wide indicator rows, rebuilding only the tables that are stale."""
    return join_models(
        Warehouse(spark, location), read_table(spark, data_dir, "raw_prices"), run_ts
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger bands at two standard deviations from the average close."""
    return levels.bollinger_bands(read_valid_bars(spark, data_dir))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 20-bar and year-to-date volume-weighted average price."""
    return levels.volume_weighted_prices(read_valid_bars(spark, data_dir))


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support and resistance from the previous 20 bars' lows and highs, and flag breakouts."""
    return levels.support_and_resistance(read_valid_bars(spark, data_dir))


def range_and_volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range, stochastic oscillator and on-balance volume per symbol and day."""
    return oscillators(read_valid_bars(spark, data_dir))


def exponential_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD, signal line and histogram from true exponential moving averages."""
    return smoothing.exponential_macd(read_valid_bars(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, as used by charting tools, alongside the simple-average RSI."""
    return smoothing.wilder_rsi(read_valid_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the mean daily return of all symbols."""
    return market_betas(read_valid_bars(spark, data_dir))


def upsert_price_loads(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Upsert each daily load into the stored prices, retaining history older than the lookback period."""
    table = Warehouse(spark, location).table(RAW, "accumulated_prices")
    upsert_loads(
        table,
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "price_loads"),
    )
    return table.read()


def incremental_indicators(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Update an indicator table incrementally, recomputing only the rows affected by each daily load."""
    table = Warehouse(spark, location).table(ANALYTICS, "incremental_indicators")
    maintain_indicators(
        table,
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "price_loads"),
    )
    return table.read()
