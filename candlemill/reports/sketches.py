"""Approximate statistics using bounded-size sketches that can be merged across tasks and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from candlemill.functions.numbers import percent_change
from candlemill.functions.times import (
    day_of,
    start_of_day,
    time_bucket_index,
    time_bucket_start_from_index,
)
from candlemill.functions.validity import is_valid_bar, is_valid_trade
from candlemill.intraday.cleaning import sound_trades
from candlemill.models.staging import deduplicate_bars
from candlemill.operators.candles import HOUR
from candlemill.operators.skew import aggregate_with_skew_handling

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# HyperLogLog sketches use 2 ** REGISTER_BITS registers, for a standard error of 0.8%.
REGISTER_BITS = 14


def approximate_percentiles(
    df: DataFrame,
    group_key: str,
    columns: Sequence[str],
    percentiles: Sequence[int],
    count_alias: str,
) -> DataFrame:
    """Return one row per key and percentile, with the exact group count. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_exprs = (
        percentile_approx(name, fractions, RANK_ACCURACY).alias(name)
        for name in columns
    )
    return (
        df.groupBy(group_key)
        .agg(count("*").alias(count_alias), *percentile_exprs)
        .withColumn("percentile", lit(list(percentiles)))
        .select(group_key, count_alias, inline(arrays_zip("percentile", *columns)))
        .select(group_key, "percentile", count_alias, *columns)
    )


def trade_percentiles(
    trades: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of trade price and size per symbol."""

    def estimate_percentiles(raw_trades: DataFrame) -> DataFrame:
        return approximate_percentiles(
            sound_trades(raw_trades),
            "symbol",
            ["price", "qty"],
            percentiles,
            "trade_count",
        )

    return aggregate_with_skew_handling(trades, ["symbol"], estimate_percentiles)


def return_percentiles(
    raw_prices: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of open-to-close returns across symbols for each date."""
    returns = deduplicate_bars(raw_prices.filter(is_valid_bar())).withColumn(
        "return_pct", percent_change("close", "open")
    )
    return approximate_percentiles(
        returns, "date", ["return_pct"], percentiles, "symbols"
    )


def hourly_symbol_sketches(trades: DataFrame) -> DataFrame:
    """Build hourly HLL sketches of traded symbols. Duplicates don't affect a sketch, so deduplication is skipped."""
    # Hash the symbols because the sketch ignores empty strings.
    return (
        trades.filter(is_valid_trade())
        .groupBy(time_bucket_index("ts", HOUR).alias("hour"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            hll_sketch_agg(xxhash64("symbol"), REGISTER_BITS).alias("symbols"),
        )
        .select(
            time_bucket_start_from_index("hour", HOUR).alias("hour_start"),
            "first_ts",
            "last_ts",
            "symbols",
        )
    )


def active_symbols(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols per hour, day and week by merging the hourly sketches."""
    day = day_of("hour_start")
    period_starts = {
        "hour": col("hour_start"),
        "day": start_of_day(day),
        "week": start_of_day(trunc(day, "week")),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        hourly_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("active_symbols"),
        )
    )
