"""Freshness and completeness checks of each symbol's bars against the trading calendar."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from candlemill.functions.validity import has_valid_ohlcv
from candlemill.operators.rolling import daily_series_window
from candlemill.operators.skew import repartition_unless_skewed


def freshness(raw: DataFrame, calendar: DataFrame, run_date: date) -> DataFrame:
    """Return the date of each symbol's latest valid bar as of `run_date` and its lag in trading days."""
    is_in_range = col("date") <= run_date
    latest_dates = (
        raw.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.max(when(is_in_range & has_valid_ohlcv(), col("date"))).alias("last_date")
        )
    )
    # The lag lookup has one row per distinct date, so it is small enough for a single partition and a broadcast.
    later_days_window = Window.orderBy(desc("last_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lags = (
        latest_dates.select("last_date", lit(False).alias("is_trading_day"))
        .union(calendar.filter(is_in_range).select("date", lit(True)))
        .groupBy("last_date")
        .agg(bool_or("is_trading_day").alias("is_trading_day"))
        .select(
            "last_date",
            count_if("is_trading_day")
            .over(later_days_window)
            .cast("int")
            .alias("days_behind"),
        )
    )
    return latest_dates.join(broadcast(lags), "last_date", "left").selectExpr(
        "symbol", "last_date", "days_behind", "days_behind <=> 0 AS is_fresh"
    )


def missing_days(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the gaps of one or more trading days between each symbol's valid bars.

    `days_rejected` counts the days in a gap that received only invalid rows. Gaps are detected by
    comparing the trading day numbers of adjacent rows, so no rows are generated for missing days.
    """
    # The calendar has one row per date, so it is small enough for a single partition and a broadcast.
    date_window = Window.orderBy("date")
    trading_days = calendar.select(
        "date",
        row_number().over(date_window).alias("day_no"),
        lag("date").over(date_window).alias("day_before"),
        lead("date").over(date_window).alias("day_after"),
    )
    flagged = raw.filter("symbol IS NOT NULL").select(
        "symbol", "date", has_valid_ohlcv().alias("is_sound")
    )
    observed_days = (
        repartition_unless_skewed(flagged, ["symbol"])
        .groupBy("symbol", "date")
        .agg(bool_or("is_sound").alias("is_sound"))
        .join(broadcast(trading_days), "date")
        .withColumn("delivery_no", row_number().over(daily_series_window()))
    )
    return (
        observed_days.filter("is_sound")
        .withColumn(
            "previous",
            lag(struct("day_no", "delivery_no", "day_after")).over(
                daily_series_window()
            ),
        )
        .filter("day_no > previous.day_no + 1")
        .selectExpr(
            "symbol",
            "previous.day_after AS gap_start",
            "day_before AS gap_end",
            "day_no - previous.day_no - 1 AS missing_days",
            "delivery_no - previous.delivery_no - 1 AS days_rejected",
        )
    )
