"""Queries that run a streaming job over all available input in a data directory and return its result table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.streaming.jobs import JOBS
from candlemill.streaming.quotes import quote_columns
from candlemill.warehouse import Warehouse


def stream_trade_bars(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build one-minute bars from the deduplicated trade feed, quarantining late trades."""
    bars = JOBS["trade_bars"].catch_up(Warehouse(spark, location), data_dir)
    return bars.select("symbol", "bar_start", *OHLCV_COLUMNS, "trade_count")


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compute each symbol's volume-weighted average price over 15-minute windows that slide every 5 minutes."""
    windows = JOBS["sliding_vwap"].catch_up(Warehouse(spark, location), data_dir)
    return windows.select(
        "symbol", "span_start", "span_end", "trade_count", "total_qty", "vwap"
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Return each symbol's latest trade and its running bar for that day."""
    return (
        JOBS["latest_quotes"]
        .catch_up(Warehouse(spark, location), data_dir)
        .select("symbol", *quote_columns())
    )


def stream_landing_upsert(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Upsert incoming daily bar files and return the latest valid bar per symbol and date."""
    return JOBS["landing_upsert"].catch_up(Warehouse(spark, location), data_dir)


def stream_bar_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of one-minute bars as the source redelivers and corrects them."""
    return JOBS["bar_history"].catch_up(Warehouse(spark, location), data_dir)


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Emit an alert whenever a symbol's RSI on one-minute bars enters or leaves the overbought or oversold zone."""
    return JOBS["rsi_alerts"].catch_up(Warehouse(spark, location), data_dir)


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Detect gaps in each symbol's one-minute bars during a trading session."""
    return JOBS["feed_gaps"].catch_up(Warehouse(spark, location), data_dir)
