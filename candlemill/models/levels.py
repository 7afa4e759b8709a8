"""Price chart overlays: Bollinger bands, volume-weighted average price (VWAP), and support and resistance."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_samp, struct, try_divide, year

from candlemill.functions.labels import first_matching_label
from candlemill.functions.ties import exceeds
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import (
    daily_series_window,
    trailing_window,
    cumulative_window,
)


def bollinger_bands(
    bars: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands and the close's position relative to them. Bands are null on a symbol's first bar."""
    window = trailing_window(daily_series_window(), period)
    sma_column = f"sma_{period}"
    position_conditions = {
        "Above": exceeds("close", "upper_band"),
        "Below": exceeds("lower_band", "close"),
        "Inside": "width IS NOT NULL",
    }
    return (
        bars.withColumns(
            {
                sma_column: avg("close").over(window),
                "width": num_stddevs * stddev_samp("close").over(window),
            }
        )
        .withColumns(
            {
                "upper_band": col(sma_column) + col("width"),
                "lower_band": col(sma_column) - col("width"),
            }
        )
        .select(
            *BAR_KEY,
            "close",
            sma_column,
            "upper_band",
            "lower_band",
            first_matching_label(position_conditions).alias("band_position"),
        )
    )


def _vwap(window: WindowSpec) -> Column:
    return try_divide(F.sum("turnover").over(window), F.sum("volume").over(window))


def volume_weighted_prices(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute rolling and year-to-date VWAP from the typical price. VWAP is null if its window has no volume."""
    ytd_window = cumulative_window(
        Window.partitionBy("symbol", year("date")).orderBy("date")
    )
    return (
        bars.withColumn("typical_price", expr("(high + low + close) / 3"))
        .withColumn("turnover", expr("typical_price * volume"))
        .withColumn(
            f"vwap_{period}", _vwap(trailing_window(daily_series_window(), period))
        )
        .select(
            *BAR_KEY,
            "typical_price",
            f"vwap_{period}",
            _vwap(ytd_window).alias("vwap_ytd"),
        )
    )


def support_and_resistance(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute support and resistance over the preceding `period` bars, with last-touch dates and a breakout label."""
    lookback_window = daily_series_window().rowsBetween(-period, -1)
    extremes = {
        "floor": F.max(struct((-col("low")).alias("depth"), "date")).over(
            lookback_window
        ),
        "ceiling": F.max(struct("high", "date")).over(lookback_window),
    }
    breakout = first_matching_label(
        {"Up": "close > resistance", "Down": "close < support"}, otherwise="Inside"
    )
    return (
        bars.withColumns(extremes)
        .selectExpr(
            *BAR_KEY,
            "close",
            "-floor.depth AS support",
            "floor.date AS support_date",
            "ceiling.high AS resistance",
            "ceiling.date AS resistance_date",
        )
        .withColumn("breakout", breakout)
    )
