"""Point-in-time signals that keep backtests free of look-ahead bias from later corrections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from candlemill.functions.validity import is_valid_bar
from candlemill.history.reads import prices_as_of
from candlemill.models.indicators import (
    LOOKBACK_BARS,
    SIGNAL_COLUMNS,
    SMA_COLUMNS,
    with_indicators,
)
from candlemill.models.staging import BAR_KEY


def signals_as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each symbol's latest valid bar and indicators, using the versions in effect at each timestamp."""
    series_window = Window.partitionBy("as_of", "symbol")
    lookback_bars = (
        prices_as_of(versions, timestamps)
        .filter(is_valid_bar())
        .withColumn("age", row_number().over(series_window.orderBy(desc("date"))))
        .filter(col("age") <= 1 + LOOKBACK_BARS)
    )
    latest_bars = with_indicators(lookback_bars, series_window.orderBy("date")).filter(
        "age = 1"
    )
    return latest_bars.select(
        "as_of", *BAR_KEY, "close", *SMA_COLUMNS, "macd", "rsi_14", *SIGNAL_COLUMNS
    )
