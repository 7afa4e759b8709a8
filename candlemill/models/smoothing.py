"""Indicators that use recursive smoothing, so each value depends on all earlier bars in the series."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number, when

from candlemill.functions import signals
from candlemill.models.indicators import with_rsi
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import daily_series_window, cumulative_window
from candlemill.operators.tasks import map_daily_series

# MACD periods for the fast EMA, slow EMA and signal line.
FAST_BARS, SLOW_BARS, SIGNAL_BARS = 12, 26, 9

_CLOSES_SCHEMA = "symbol string, date date, close double"


def _compute_ewma(series: pd.DataFrame, column: str, alpha: float) -> pd.Series:
    """Compute the EWMA per symbol as `alpha * value + (1 - alpha) * previous`, seeded with the first non-null value."""
    return (
        series.groupby("symbol", sort=False)[column]
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .droplevel(0)
    )


def _with_exponential_averages(series: pd.DataFrame) -> pd.DataFrame:
    fast_ema = _compute_ewma(series, "close", 2 / (FAST_BARS + 1))
    slow_ema = _compute_ewma(series, "close", 2 / (SLOW_BARS + 1))
    series = series.assign(
        ema_exact_12=fast_ema, ema_exact_26=slow_ema, macd_exact=fast_ema - slow_ema
    )
    return series.assign(
        signal_line=_compute_ewma(series, "macd_exact", 2 / (SIGNAL_BARS + 1))
    )


def exponential_macd(bars: DataFrame) -> DataFrame:
    """Compute exact EMAs of the close, along with the MACD line, signal line and histogram."""
    schema = f"{_CLOSES_SCHEMA}, ema_exact_12 double, ema_exact_26 double, macd_exact double, signal_line double"
    smoothed = map_daily_series(
        bars.select(*BAR_KEY, "close"), _with_exponential_averages, schema
    )
    return smoothed.withColumn("histogram", expr("macd_exact - signal_line"))


def _with_smoothed_gains_and_losses(series: pd.DataFrame) -> pd.DataFrame:
    return series.assign(
        **{
            name: _compute_ewma(series, name, 1 / signals.RSI_PERIOD)
            for name in ("avg_gain", "avg_loss")
        }
    )


def wilder_rsi(bars: DataFrame) -> DataFrame:
    """Compute Wilder's RSI, seeded with the mean gain and loss of the first 14 changes and smoothed with alpha 1/14.

    This matches charting tools. The simple-average `rsi_14` is also returned, but the signal uses only `rsi_wilder`.
    """
    window = daily_series_window()
    price_changes = with_rsi(bars, window).withColumns(
        {
            "change": col("close") - lag("close").over(window),
            "move_no": row_number().over(window) - 1,
        }
    )
    seeded_cols = (
        when(col("move_no") > signals.RSI_PERIOD, change)
        .when(
            col("move_no") == signals.RSI_PERIOD,
            F.sum(change).over(cumulative_window(window)) / signals.RSI_PERIOD,
        )
        .alias(name)
        for name, change in {
            "avg_gain": signals.gain("change"),
            "avg_loss": signals.loss("change"),
        }.items()
    )
    schema = f"{_CLOSES_SCHEMA}, avg_gain double, avg_loss double, rsi_14 double"
    return (
        map_daily_series(
            price_changes.select(*BAR_KEY, "close", *seeded_cols, "rsi_14"),
            _with_smoothed_gains_and_losses,
            schema,
        )
        .withColumn("rsi_wilder", signals.rsi("avg_gain", "avg_loss"))
        .withColumn("rsi_signal", signals.rsi_signal("rsi_wilder"))
        .select(
            *BAR_KEY,
            "close",
            "avg_gain",
            "avg_loss",
            "rsi_wilder",
            "rsi_signal",
            "rsi_14",
        )
    )
