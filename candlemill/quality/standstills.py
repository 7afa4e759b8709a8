"""Detect flatlines (periods of constant price). They pass staging, and the RSI classifies them as overbought."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from candlemill.functions.labels import first_matching_label
from candlemill.operators.rolling import daily_series_window, cumulative_window

MIN_FLATLINE_BARS = 3


def find_price_flatlines(
    bars: DataFrame, min_bars: int = MIN_FLATLINE_BARS
) -> DataFrame:
    """Return one row per sequence of bars with identical prices: `halt` if volume is zero, otherwise `frozen`."""
    window = daily_series_window()
    flat_price = expr(
        "IF(least(open, high, low, close) = greatest(open, high, low, close), close, NULL)"
    )
    return (
        bars.withColumn("price", flat_price)
        .withColumn("has_moved", ~lag("price").over(window).eqNullSafe(col("price")))
        .withColumn("stretch", count_if("has_moved").over(cumulative_window(window)))
        .filter("price IS NOT NULL")
        .groupBy("symbol", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            F.max("price").alias("price"),
            first_matching_label({"halt": "max(volume) = 0"}, otherwise="frozen").alias(
                "kind"
            ),
        )
        .filter(col("bars") >= min_bars)
        .drop("stretch")
    )
