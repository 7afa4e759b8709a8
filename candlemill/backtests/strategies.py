"""Backtests of the RSI and trend signals, assuming fills at the close and no transaction costs."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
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
    product,
    row_number,
    struct,
    when,
)

from candlemill.functions.numbers import percent_change
from candlemill.functions.signals import (
    NEUTRAL,
    OVERBOUGHT,
    OVERSOLD,
    RSI_PERIOD,
    is_extreme,
    trend_signal,
)
from candlemill.functions.ties import exceeds
from candlemill.models.indicators import AVERAGES, with_indicators, with_rsi
from candlemill.operators.percentiles import exact_median
from candlemill.operators.rolling import daily_series_window, with_moving_averages
from candlemill.scratch import materialize

HORIZONS = (1, 5, 20)
CROSSOVER_PAIRS = ((7, 20), (50, 200))
SMA_LENGTHS = tuple(
    sorted(length for column, length in AVERAGES.values() if column == "close")
)

_, _TREND_BARS = AVERAGES["sma_20"]


def _with_close_smas(bars: DataFrame, lengths: Collection[int]) -> DataFrame:
    return with_moving_averages(
        bars,
        daily_series_window(),
        {f"sma_{length}": ("close", length) for length in lengths},
    )


def forward_returns(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Summarize forward returns by RSI signal, trend signal and horizon, skipping the slow SMA's warm-up period."""
    future_closes = {
        f"close_{horizon}": lead("close", horizon).over(daily_series_window())
        for horizon in horizons
    }
    return_structs = (
        struct(
            lit(horizon).alias("horizon"),
            percent_change(f"close_{horizon}", "close").alias("return_pct"),
        )
        for horizon in horizons
    )
    numbered_bars = bars.withColumns(
        {"bar_no": row_number().over(daily_series_window()), **future_closes}
    )
    returns = materialize(
        with_indicators(numbered_bars, daily_series_window())
        .filter(col("bar_no") >= _TREND_BARS)
        .select("rsi_signal", "trend_signal", inline(array(*return_structs)))
        .filter("return_pct IS NOT NULL")
    )
    group_columns = ["rsi_signal", "trend_signal", "horizon"]
    return (
        returns.groupBy(*group_columns)
        .agg(
            count("*").alias("cases"),
            avg("return_pct").alias("mean_return_pct"),
            (count_if(col("return_pct") > 0) / count("*")).alias("up_share"),
        )
        .join(
            exact_median(returns, group_columns, "return_pct", "median_return_pct"),
            group_columns,
        )
        .select(
            *group_columns, "cases", "mean_return_pct", "median_return_pct", "up_share"
        )
    )


def crossovers(
    bars: DataFrame, pairs: Sequence[tuple[int, int]] = CROSSOVER_PAIRS
) -> DataFrame:
    """Find bars where a fast SMA crosses a slow SMA, ignoring bars where the two are equal within tolerance."""
    sma_structs = (
        expr(
            f"struct({fast} AS fast, {slow} AS slow, sma_{fast} AS fast_sma, sma_{slow} AS slow_sma)"
        )
        for fast, slow in pairs
    )
    pair_window = Window.partitionBy("symbol", "fast", "slow").orderBy("date")
    return (
        _with_close_smas(bars, {length for pair in pairs for length in pair})
        .select("symbol", "date", "close", inline(array(*sma_structs)))
        .withColumn("trend_signal", trend_signal("fast_sma", "slow_sma"))
        .filter(col("trend_signal") != NEUTRAL)
        .withColumn("earlier_signal", lag("trend_signal").over(pair_window))
        .filter("trend_signal <> earlier_signal")
        .select(
            "symbol",
            "fast",
            "date",
            "slow",
            "trend_signal",
            "close",
            "fast_sma",
            "slow_sma",
        )
        .withColumn("previous_cross_date", lag("date").over(pair_window))
    )


def rsi_round_trips(bars: DataFrame) -> DataFrame:
    """Backtest buying when oversold and selling when next overbought. Open positions have null exit columns.

    A position is open if and only if the last extreme signal was Oversold. Trades therefore occur where
    an extreme signal differs from the previous one, so no state has to be tracked across rows.
    """
    window = daily_series_window()
    trades = (
        with_rsi(bars.withColumn("bar_no", row_number().over(window)), window)
        .filter((col("bar_no") > RSI_PERIOD) & is_extreme())
        .withColumn("earlier_signal", lag("rsi_signal", 1, OVERBOUGHT).over(window))
        .filter("rsi_signal <> earlier_signal")
    )
    return (
        trades.withColumn("sale", lead(struct("date", "close", "bar_no")).over(window))
        .filter(col("rsi_signal") == OVERSOLD)
        .select(
            "symbol",
            col("date").alias("entry_date"),
            col("close").alias("entry_price"),
            col("sale.date").alias("exit_date"),
            col("sale.close").alias("exit_price"),
            expr("sale.bar_no - bar_no").cast("long").alias("bars_held"),
            percent_change("sale.close", "close").alias("return_pct"),
        )
    )


def _is_bit_set(column: str, bit: int) -> Column:
    return expr(f"getbit({column}, {bit}) = 1")


def parameter_sweep(bars: DataFrame, lengths: Sequence[int] = SMA_LENGTHS) -> DataFrame:
    """Backtest each symbol and pair of SMA lengths, holding a long position on every bar after a bullish bar.

    All pairs are evaluated in one pass by packing each bar's signals into a bitmask, which fits up to 63 pairs.
    """
    pairs = list(combinations(sorted(set(lengths)), 2))
    if not 0 < len(pairs) < 64:
        raise ValueError("a sweep takes from 2 to 11 different lengths")
    bullish_conditions = (exceeds(f"sma_{fast}", f"sma_{slow}") for fast, slow in pairs)
    bullish_mask = expr(
        " + ".join(
            f"IF({condition}, {1 << bit}L, 0)"
            for bit, condition in enumerate(bullish_conditions)
        )
    )
    window = daily_series_window()
    positions = (
        _with_close_smas(bars, lengths)
        .select("symbol", "date", "close", bullish_mask.alias("bullish"))
        .withColumns(
            {
                "held": lag("bullish", 1, 0).over(window),
                "held_before": lag("bullish", 2, 0).over(window),
                "factor": col("close") / lag("close").over(window),
            }
        )
        .withColumn("entered", expr("held & ~held_before"))
    )
    result_structs = (
        struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            count_if(_is_bit_set("held", bit)).alias("bars_held"),
            count_if(_is_bit_set("entered", bit)).alias("entries"),
            product(when(_is_bit_set("held", bit), col("factor")).otherwise(1.0)).alias(
                "growth"
            ),
        )
        for bit, (fast, slow) in enumerate(pairs)
    )
    buy_and_hold_growth = max_by("close", "date") / min_by("close", "date")
    return (
        positions.groupBy("symbol")
        .agg(
            array(*result_structs).alias("results"),
            buy_and_hold_growth.alias("hold_growth"),
        )
        .select("symbol", inline("results"), "hold_growth")
    )
