"""Validate and deduplicate the raw trade and minute bar feeds."""

from pyspark.sql import DataFrame

from candlemill.functions.validity import is_valid_bar, is_valid_trade
from candlemill.models.staging import BAR_RANKING
from candlemill.operators.dedupe import deduplicate_by_rank

TRADE_ORDER = ("ts", "trade_id")


def each_once(deliveries: DataFrame) -> DataFrame:
    """Deduplicate redelivered trades. They are exact copies, so they are combined map-side before any shuffle."""
    return deliveries.drop("received_at").distinct()


def sound_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades with duplicates removed."""
    return each_once(trades.filter(is_valid_trade()))


def latest_minute_bars(minute_bars: DataFrame, *slots: str) -> DataFrame:
    """Return the last valid bar received per symbol and minute, so an invalid resend never replaces a valid bar.

    `slots` names time bucket columns derived from `ts` that the input may already be partitioned by.
    """
    valid_bars = minute_bars.filter(is_valid_bar("ts"))
    return deduplicate_by_rank(
        valid_bars, ["symbol", *slots, "ts"], ["received_at", *BAR_RANKING]
    ).drop("received_at")
