"""Relative strength index (RSI) and indicator-based trading signals. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from candlemill.functions.labels import first_matching_label
from candlemill.functions.ties import at_least, at_most, exceeds

# RSI lookback period and inclusive thresholds.
RSI_PERIOD = 14
OVERBOUGHT_LEVEL = 70.0
OVERSOLD_LEVEL = 30.0

# Labels for the RSI, trend and volume signals.
OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
NEUTRAL = "Neutral"
BULLISH, BEARISH = "Bullish", "Bearish"
HIGH_VOLUME = "High Volume"
NORMAL_VOLUME = "Normal Volume"


def gain(change: str) -> Column:
    """Return the change if positive, otherwise 0. NaN counts as positive and null yields 0."""
    return expr(f"IF({change} > 0, {change}, 0)")


def loss(change: str) -> Column:
    """Return the absolute value of a negative change, otherwise 0."""
    return expr(f"IF({change} < 0, -{change}, 0)")


def rsi(gains: str, losses: str) -> Column:
    """Compute the RSI from summed or averaged gains and losses. Return 100 if losses are zero."""
    return expr(
        f"IF({losses} = 0, 100, 100 - 100 / (1 + try_divide({gains}, {losses})))"
    )


def rsi_signal(rsi_column: str) -> Column:
    """Classify the RSI as Overbought, Oversold or Neutral, preserving nulls."""
    return first_matching_label(
        {
            OVERBOUGHT: at_least(rsi_column, OVERBOUGHT_LEVEL),
            OVERSOLD: at_most(rsi_column, OVERSOLD_LEVEL),
            NEUTRAL: f"{rsi_column} IS NOT NULL",
        }
    )


def is_extreme(signal: str = "rsi_signal") -> Column:
    """Check whether the signal is Overbought or Oversold."""
    return col(signal).isin(OVERBOUGHT, OVERSOLD)


def trend_signal(fast: str, slow: str) -> Column:
    """Return Bullish if the fast moving average is above the slow one, Bearish if below, otherwise Neutral."""
    return first_matching_label(
        {BULLISH: exceeds(fast, slow), BEARISH: exceeds(slow, fast)}, otherwise=NEUTRAL
    )


def volume_signal(volume: str, mean_volume: str) -> Column:
    """High Volume above the mean, else Normal Volume."""
    return first_matching_label(
        {HIGH_VOLUME: exceeds(volume, mean_volume)}, otherwise=NORMAL_VOLUME
    )
