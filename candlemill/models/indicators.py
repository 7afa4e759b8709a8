"""Moving averages, RSI and trading signals.

The `with_` functions take a window spec, so they work on daily bars, minute bars and chunks of a long
series. They all share a single shuffle and sort for that window, and Spark prunes any columns the
caller doesn't select.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from candlemill.functions import signals
from candlemill.functions.times import moment
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.models.staging import BAR_KEY, with_daily_metrics
from candlemill.operators.rolling import (
    daily_series_window,
    trailing_window,
    with_moving_averages,
)

# Moving averages as (input column, period in bars). Despite their names, ema_12 and ema_26 are also simple moving
# averages; the true exponential moving averages are in the `smoothing` module.
AVERAGES = {
    "sma_7": ("close", 7),
    "sma_20": ("close", 20),
    "sma_50": ("close", 50),
    "sma_200": ("close", 200),
    "avg_volume_20": ("volume", 20),
    "ema_12": ("close", 12),
    "ema_26": ("close", 26),
}
SMA_COLUMNS = ("sma_7", "sma_20", "sma_50", "sma_200")
SIGNAL_COLUMNS = ("rsi_signal", "trend_signal", "volume_signal")

# Maximum number of preceding bars that any indicator depends on.
LOOKBACK_BARS = max(period for _, period in AVERAGES.values()) - 1

_AVERAGE_COLUMNS = (*SMA_COLUMNS, "ema_12", "ema_26", "macd", "avg_volume_20")
_RSI_COLUMNS = ("rsi_14", "rsi_signal")


def with_averages(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the `AVERAGES` columns and `macd`. Periods count bars, not days, and early bars use partial windows."""
    return with_moving_averages(bars, window, AVERAGES).withColumn(
        "macd", expr("ema_12 - ema_26")
    )


def _with_gains_and_losses(bars: DataFrame, window: WindowSpec) -> DataFrame:
    price_changes = bars.withColumn(
        "price_change", col("close") - lag("close").over(window)
    )
    return price_changes.withColumns(
        {"gain": signals.gain("price_change"), "loss": signals.loss("price_change")}
    )


def _with_rsi_columns(price_changes: DataFrame, window: WindowSpec) -> DataFrame:
    rsi_window = trailing_window(window, signals.RSI_PERIOD)
    return (
        price_changes.withColumns(
            {
                "gain": F.sum("gain").over(rsi_window),
                "loss": F.sum("loss").over(rsi_window),
            }
        )
        .withColumn("rsi_14", signals.rsi("gain", "loss"))
        .withColumn("rsi_signal", signals.rsi_signal("rsi_14"))
        .drop("gain", "loss")
    )


def with_rsi(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `price_change`, `rsi_14` (from simple averages of gains and losses) and `rsi_signal`.

    The RSI is 100 when the last 14 bars contain no loss, so a series always starts overbought.
    """
    return _with_rsi_columns(_with_gains_and_losses(bars, window), window)


def _trading_signals() -> dict[str, Column]:
    return {
        "trend_signal": signals.trend_signal("sma_7", "sma_20"),
        "volume_signal": signals.volume_signal("volume", "avg_volume_20"),
    }


def with_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the moving averages, RSI, and trend and volume signals."""
    return _with_rsi_columns(
        with_averages(_with_gains_and_losses(bars, window), window), window
    ).withColumns(_trading_signals())


def daily_indicators(bars: DataFrame) -> DataFrame:
    """Compute all daily metrics and indicators that the models select from. Expects one row per symbol and date."""
    return with_daily_metrics(with_indicators(bars, daily_series_window()))


def moving_average_model(indicators: DataFrame, run_ts: datetime) -> DataFrame:
    """Select the moving-average table's columns. Bars with a null symbol are treated as one series."""
    columns = (*BAR_KEY, "close", "volume", "daily_return_pct", *AVERAGES, "macd")
    return indicators.select(*columns, moment(run_ts).alias("transformed_at"))


def rsi_model(indicators: DataFrame, run_ts: datetime) -> DataFrame:
    """Select the RSI table's columns. Bars with a null symbol are treated as one series."""
    return indicators.select(
        *BAR_KEY,
        "close",
        "price_change",
        *_RSI_COLUMNS,
        moment(run_ts).alias("transformed_at"),
    )


def indicator_model(indicators: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the wide table of bars, moving averages and RSI. As in a left join, null symbols get null indicators."""
    indicator_exprs = (
        f"IF(symbol IS NULL, NULL, {name}) AS {name}"
        for name in (*_AVERAGE_COLUMNS, *_RSI_COLUMNS)
    )
    wide_df = indicators.selectExpr(
        *BAR_KEY, *OHLCV_COLUMNS, "daily_range", "daily_return_pct", *indicator_exprs
    )
    return wide_df.withColumns({**_trading_signals(), "created_at": moment(run_ts)})


def indicator_model_from_tables(
    bars: DataFrame, averages: DataFrame, rsi: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build the `indicator_model` rows by joining bars to the stored moving-average and RSI tables."""
    joined = (
        with_daily_metrics(bars)
        .join(averages.select(*BAR_KEY, *_AVERAGE_COLUMNS), list(BAR_KEY), "left")
        .join(rsi.select(*BAR_KEY, *_RSI_COLUMNS), list(BAR_KEY), "left")
    )
    return indicator_model(joined, run_ts)
