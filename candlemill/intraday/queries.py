"""Predefined queries on trades and one-minute bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.intraday import bars, indicators
from candlemill.sources.tables import read_table
from candlemill.warehouse import RAW, Warehouse


def bars_from_trades(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Aggregate trades into bars at each interval the loader supports (1m, 5m, 1h and 1d) and publish them."""
    trade_bars = bars.bars_from_trades(read_table(spark, data_dir, "trades"))
    return Warehouse(spark, location).publish(RAW, "trade_bars", trade_bars)


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the source's one-minute bars to 5m, 1h and 1d, using the latest correction of each minute."""
    return bars.resample(read_table(spark, data_dir, "minute_bars"))


def minute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, RSI and signals on one-minute bars."""
    return indicators.minute_indicators(read_table(spark, data_dir, "minute_bars"))


def trade_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change and the 20- and 200-trade moving averages for each trade."""
    return indicators.trade_averages(read_table(spark, data_dir, "trades"))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the running volume-weighted average price (VWAP) for its symbol and session."""
    return indicators.session_vwap(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "trading_days"),
    )
