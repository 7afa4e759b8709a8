"""Frequency, duration and stability of RSI signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from candlemill.functions.numbers import percent_change
from candlemill.functions.signals import NEUTRAL, OVERBOUGHT, OVERSOLD, is_extreme
from candlemill.functions.times import start_of_month
from candlemill.history.snapshots import with_rsi_by_load
from candlemill.models.indicators import with_rsi
from candlemill.models.staging import BAR_KEY, sound_bars
from candlemill.operators.rolling import daily_series_window, cumulative_window


def _with_signal_entries(bars: DataFrame) -> DataFrame:
    """Add the RSI and an `is_entry` flag marking each symbol's first bar and every signal change."""
    previous_signal = lag("rsi_signal").over(daily_series_window())
    return with_rsi(bars, daily_series_window()).withColumn(
        "is_entry", ~previous_signal.eqNullSafe(col("rsi_signal"))
    )


def signal_episodes(bars: DataFrame) -> DataFrame:
    """Return one row per run of consecutive overbought or oversold bars, with its extreme RSI and return."""
    bars_with_episode = _with_signal_entries(bars).withColumns(
        {
            "episode": count_if("is_entry").over(
                cumulative_window(daily_series_window())
            ),
            "next_date": lead("date").over(daily_series_window()),
        }
    )
    extreme_rsi = when(col("rsi_signal") == OVERBOUGHT, F.max("rsi_14")).otherwise(
        F.min("rsi_14")
    )
    return (
        bars_with_episode.filter(is_extreme())
        .groupBy("symbol", "episode", "rsi_signal")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            max_by("next_date", "date").alias("exit_date"),
            count("*").alias("bars"),
            extreme_rsi.alias("extreme_rsi"),
            percent_change(max_by("close", "date"), min_by("close", "date")).alias(
                "return_pct"
            ),
        )
        .select(
            "symbol",
            "start_date",
            "rsi_signal",
            "end_date",
            "exit_date",
            "bars",
            "extreme_rsi",
            "return_pct",
        )
    )


def signal_frequency(bars: DataFrame) -> DataFrame:
    """Count bars, symbols and entries per month and signal, with zeros for signals that did not occur."""
    symbol_counts = (
        _with_signal_entries(bars)
        .groupBy(start_of_month("date").alias("month_start"), "rsi_signal", "symbol")
        .agg(count("*").alias("bars"), count_if("is_entry").alias("entries"))
    )
    count_structs = []
    for signal in (OVERBOUGHT, OVERSOLD, NEUTRAL):
        matches_signal = col("rsi_signal") == signal
        totals = (
            F.sum(when(matches_signal, col(name)).otherwise(0)).alias(name)
            for name in ("bars", "entries")
        )
        count_structs.append(
            struct(
                lit(signal).alias("rsi_signal"),
                count_if(matches_signal).alias("symbols"),
                *totals
            )
        )
    month_window = Window.partitionBy("rsi_signal").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        symbol_counts.groupBy("month_start")
        .agg(F.sum("bars").alias("all_bars"), array(*count_structs).alias("counts"))
        .select("month_start", "all_bars", inline("counts"))
        .select(
            "month_start",
            "rsi_signal",
            "bars",
            "symbols",
            "entries",
            expr("bars / all_bars").alias("bar_share"),
            when(
                is_consecutive_month, col("entries") - lag("entries").over(month_window)
            ).alias("entries_change"),
        )
    )


def signal_restatements(loads: DataFrame) -> DataFrame:
    """Find bars whose RSI signal changed between loads, due to corrections or the sliding lookback window."""
    rsi_by_load = with_rsi_by_load(sound_bars(loads, ["symbol", "run_ts", "date"]))
    previous_signal = lag("rsi_signal").over(
        Window.partitionBy(*BAR_KEY).orderBy("run_ts")
    )
    return (
        rsi_by_load.withColumn(
            "flipped_at", when(previous_signal != col("rsi_signal"), col("run_ts"))
        )
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("loads"),
            count("flipped_at").alias("flips"),
            F.min("flipped_at").alias("first_flip_at"),
            min_by("rsi_signal", "run_ts").alias("first_signal"),
            max_by("rsi_signal", "run_ts").alias("last_signal"),
            min_by("rsi_14", "run_ts").alias("first_rsi"),
            max_by("rsi_14", "run_ts").alias("last_rsi"),
        )
        .filter("flips > 0")
    )
