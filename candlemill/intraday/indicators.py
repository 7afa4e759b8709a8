"""Technical indicators over minute bars and trades. Skewed symbols are split into chunks."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lag

from candlemill.functions.times import day_of
from candlemill.functions.validity import is_valid_trade
from candlemill.intraday.cleaning import (
    TRADE_ORDER,
    each_once,
    latest_minute_bars,
    sound_trades,
)
from candlemill.models.indicators import (
    LOOKBACK_BARS,
    SIGNAL_COLUMNS,
    SMA_COLUMNS,
    with_indicators,
)
from candlemill.operators.rolling import with_moving_averages
from candlemill.operators.series import Series

TRADE_AVERAGES = {"sma_20": ("price", 20), "sma_200": ("price", 200)}

_TRADE_COLUMNS = ("trade_id", "symbol", "ts", "price")


def minute_indicators(minute_bars: DataFrame) -> DataFrame:
    """Compute the daily model's moving averages, RSI and signals on minute bars. Windows span nights and outages."""
    series = Series.measure(minute_bars, ["symbol"], ["ts"])
    return series.apply(
        minute_bars, with_indicators, clean=latest_minute_bars, lookback=LOOKBACK_BARS
    ).select(
        "symbol",
        "ts",
        "close",
        *SMA_COLUMNS,
        "macd",
        "avg_volume_20",
        "rsi_14",
        *SIGNAL_COLUMNS
    )


def _with_trade_averages(trades: DataFrame, window: WindowSpec) -> DataFrame:
    changes = trades.withColumn(
        "price_change", col("price") - lag("price").over(window)
    )
    return with_moving_averages(changes, window, TRADE_AVERAGES)


def trade_averages(trades: DataFrame) -> DataFrame:
    """Return each trade with its per-symbol sequence number, price change and moving averages of price."""
    series = Series.measure(trades, ["symbol"], TRADE_ORDER)
    lookback = max(length for _, length in TRADE_AVERAGES.values()) - 1
    prices = trades.filter(is_valid_trade()).select(*_TRADE_COLUMNS)
    averaged = series.apply(
        prices,
        _with_trade_averages,
        clean=each_once,
        lookback=lookback,
        position="trade_no",
    )
    return averaged.select(*_TRADE_COLUMNS, "trade_no", "price_change", *TRADE_AVERAGES)


def filter_to_sessions(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep rows whose `ts` falls within a trading session and add the session `date`."""
    # The calendar has one row per date, so it is small enough to broadcast.
    return (
        df.withColumn("date", day_of("ts"))
        .join(broadcast(calendar), "date")
        .filter("ts >= session_open AND ts < session_close")
        .drop("session_open", "session_close")
    )


def session_vwap(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each in-session trade with the cumulative quantity and VWAP since the session opened."""
    session_trades = filter_to_sessions(trades, calendar)
    series = Series.measure(session_trades, ["symbol", "date"], TRADE_ORDER)
    totals = {"running_qty": col("qty"), "turnover": expr("price * qty")}
    cumulative = series.running_totals(session_trades, totals, clean=sound_trades)
    return cumulative.selectExpr(
        *_TRADE_COLUMNS, "running_qty", "turnover / running_qty AS vwap"
    )
