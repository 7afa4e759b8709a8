"""Back-adjust prices for splits and dividends where the source has not restated them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, lead, lit, product, struct

from candlemill.functions.times import day_of, moment
from candlemill.functions.validity import OHLCV_COLUMNS, PRICE_COLUMNS
from candlemill.history.revisions import detect_splits_and_adjustments
from candlemill.intraday.cleaning import sound_trades
from candlemill.models.staging import BAR_KEY, sound_bars
from candlemill.operators.rolling import cumulative_window
from candlemill.scratch import materialize

# `scd_id` prefixes that break timestamp ties: stored versions sort first, then the raw table, then the loads.
_STORED, _RAW, _LOADED = "0", "1", "2"

_CLOSE_COLUMNS = ("scd_id", *BAR_KEY, "valid_from", "close")


def loads_as_versions(
    raw_prices: DataFrame, raw_ts: datetime, loads: DataFrame
) -> DataFrame:
    """Convert valid bars to versions, effective from `raw_ts` for the raw table and from `run_ts` for each load."""
    raw_versions = raw_prices.withColumns(
        {"valid_from": moment(raw_ts), "scd_id": lit(_RAW)}
    )
    load_versions = loads.withColumnRenamed("run_ts", "valid_from").withColumn(
        "scd_id", lit(_LOADED)
    )
    return sound_bars(
        raw_versions.unionByName(load_versions), [*BAR_KEY, "valid_from", "scd_id"]
    )


def extend_close_history(history: DataFrame, load_versions: DataFrame) -> DataFrame:
    """Union the closing prices in a stored history with those from `loads_as_versions`."""
    stored_versions = history.withColumn("scd_id", concat(lit(_STORED), "scd_id"))
    return stored_versions.select(*_CLOSE_COLUMNS).union(
        load_versions.select(*_CLOSE_COLUMNS)
    )


def with_adjustment_factors(
    df: DataFrame, as_of: Column, restatements: DataFrame, effective_at: Column
) -> DataFrame:
    """Add the count of subsequent `restatements`, their cumulative `price_factor` and the split-only `split_factor`.

    A restatement applies if its `effective_at` is after the row's `as_of`. Factors are precomputed per interval
    between restatements, so each row matches at most one interval and the range join cannot fan out.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("until"))
    aggregations = {
        "restatements": (lit(1), F.sum),
        "price_factor": (col("factor"), product),
        "split_factor": (expr("IF(kind = 'adjustment', 1, factor)"), product),
    }
    event_factors = restatements.groupBy("symbol", effective_at.alias("until")).agg(
        *(agg_fn(value).alias(name) for name, (value, agg_fn) in aggregations.items())
    )
    factor_intervals = event_factors.select(
        col("symbol").alias("restated"),
        lead("until").over(latest_first_window).alias("since"),
        "until",
        *(
            agg_fn(name).over(cumulative_window(latest_first_window)).alias(name)
            for name, (_, agg_fn) in aggregations.items()
        ),
    )
    join_condition = (
        expr("symbol = restated")
        & (as_of < col("until"))
        & (col("since").isNull() | (as_of >= col("since")))
    )
    joined = df.join(materialize(factor_intervals), join_condition, "left").select(
        *df.columns, *aggregations
    )
    return joined.fillna({"restatements": 0, "price_factor": 1.0, "split_factor": 1.0})


def adjust_trades(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Adjust valid trades to the price basis of the latest bars. Trades on a restatement's date already reflect it."""
    restatements = detect_splits_and_adjustments(versions)
    trades_with_factors = with_adjustment_factors(
        sound_trades(trades), day_of("ts"), restatements, day_of("restated_at")
    )
    return trades_with_factors.selectExpr(
        "*",
        "price * price_factor AS adjusted_price",
        "qty / split_factor AS adjusted_qty",
    )


def back_adjust_bars(load_versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar from `loads_as_versions`, adjusted for subsequent restatements.

    Only source-reported values are read, never back-adjusted output, so no bar can be adjusted twice.
    """
    latest_version = F.max(struct("scd_id", "valid_from", *OHLCV_COLUMNS)).alias("last")
    bars = load_versions.groupBy(*BAR_KEY).agg(
        latest_version, F.max("valid_from").alias("told_at")
    )
    return with_adjustment_factors(
        bars,
        col("told_at"),
        detect_splits_and_adjustments(load_versions),
        col("restated_at"),
    ).select(
        *BAR_KEY,
        *(expr(f"last.{name} * price_factor").alias(name) for name in PRICE_COLUMNS),
        expr("last.volume / split_factor").alias("volume"),
        "told_at",
        "restatements",
        "price_factor",
    )
