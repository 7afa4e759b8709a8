"""Aggregate tables: weekly and monthly candles, daily market summaries and per-symbol statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    max_by,
    median,
    min_by,
    stddev_samp,
    struct,
    trunc,
    when,
)

from candlemill.functions.numbers import percent_change
from candlemill.functions.ties import exceeds
from candlemill.operators.candles import bar_aggregates
from candlemill.operators.rolling import (
    global_cumulative_window,
    daily_series_window,
    cumulative_window,
)


def period_candles(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up bars into candles per symbol and period, with open-to-close return and period-over-period change.

    Supported grains are `week` (starting on Monday), `month`, `quarter` and `year`.
    """
    periods = (
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol", "grain").orderBy("period_start")
    )
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(*bar_aggregates("date"), count("*").alias("bars"))
        .withColumn("return_pct", percent_change("close", "open"))
        .withColumn("change_pct", percent_change("close", previous_close))
    )


def market_summary(bars: DataFrame) -> DataFrame:
    """Compute daily breadth, volume, turnover, mean return, most traded symbol, advance-decline line and top mover.

    Near ties for top mover are detected by comparing with each day's largest move, broadcast as one row per date.
    """
    moves = bars.withColumn("return_pct", percent_change("close", "open")).withColumn(
        "move", F.abs("return_pct")
    )
    largest_moves = moves.groupBy("date").agg(F.max("move").alias("largest_move"))
    top_mover_candidate = when(
        ~expr(exceeds("largest_move", "move")), struct("symbol", "return_pct")
    )
    volume_sort_key = struct((-col("volume")).alias("rank"), "symbol")
    return (
        moves.withColumn("previous_close", lag("close").over(daily_series_window()))
        .join(broadcast(largest_moves), "date")
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(expr("close > previous_close")).alias("advancers"),
            count_if(expr("close < previous_close")).alias("decliners"),
            count_if(expr("close = previous_close")).alias("unchanged"),
            F.sum("volume").alias("total_volume"),
            F.sum(expr("close * volume")).alias("turnover"),
            avg("return_pct").alias("mean_return_pct"),
            F.min(volume_sort_key)["symbol"].alias("most_traded"),
            F.min(top_mover_candidate).alias("top"),
        )
        .withColumn(
            "advance_decline_line",
            F.sum(expr("advancers - decliners")).over(global_cumulative_window("date")),
        )
        .withColumns(
            {
                "top_mover": col("top.symbol"),
                "top_mover_return_pct": col("top.return_pct"),
            }
        )
        .drop("top")
    )


def symbol_statistics(bars: DataFrame) -> DataFrame:
    """Compute per-symbol date and price ranges, close and volume stats, volatility, total return and max drawdown."""
    enriched_bars = bars.withColumns(
        {
            "previous_close": lag("close").over(daily_series_window()),
            "peak": F.max("close").over(cumulative_window(daily_series_window())),
        }
    )
    # The exact median buffers a symbol's closes in memory, but that is only one value per day.
    return enriched_bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        avg("close").alias("avg_close"),
        median("close").alias("median_close"),
        avg("volume").alias("avg_volume"),
        stddev_samp(percent_change("close", "previous_close")).alias("volatility_pct"),
        percent_change(max_by("close", "date"), min_by("close", "date")).alias(
            "total_return_pct"
        ),
        F.max(expr("100 * (peak - close) / peak")).alias("max_drawdown_pct"),
    )
