"""Point-in-time join of trades to the previous daily close.

A version is eligible from the later of its `valid_from` and the midnight after its date, until its
`valid_to`. A symbol has hundreds of eligible versions at any time, and the latest date takes precedence.
Joining every trade to all of them would fan out the largest table, so the versions are first reduced to
candidates per symbol and day: the latest version eligible all day, plus any newer versions that start or
end within the day. Daily runs produce one or two candidates. Days with many candidates use an as-of
lookup per distinct trade timestamp instead of a range join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    greatest,
    struct,
    unix_date,
    when,
)

from candlemill.functions.numbers import percent_change
from candlemill.functions.times import day_of, start_of_day, to_micros
from candlemill.functions.validity import is_valid_trade
from candlemill.history.revisions import filter_valid_closes
from candlemill.operators.spans import max_over_covering_spans
from candlemill.scratch import materialize

# Up to this many candidates, a range join is cheaper than an as-of lookup.
MAX_RANGE_JOIN_CANDIDATES = 32

_SYMBOL_DAY_KEY = ["symbol", "day"]
_TRADE_COLUMNS = ("trade_id", "symbol", "ts", "price")


def _epoch_day(ts: Column | str) -> Column:
    return unix_date(day_of(ts))


def _candidates_by_day(versions: DataFrame, traded_days: DataFrame) -> DataFrame:
    """Return the candidate versions per symbol and traded day, with their intraday `start` and `end` bounds."""
    eligible_versions = filter_valid_closes(versions).select(
        "symbol",
        greatest("valid_from", start_of_day(date_add("date", 1))).alias("start"),
        col("valid_to").alias("end"),
        struct("date", "valid_from", "scd_id", "close").alias("version"),
    )
    start_day = _epoch_day("start")
    end_day = _epoch_day("end")
    starts_within_day = col("start") > start_of_day(day_of("start"))

    day_spans = eligible_versions.withColumns(
        {"first": start_day + starts_within_day.cast("int"), "last": end_day - 1}
    )
    full_day_candidates = materialize(
        max_over_covering_spans(
            traded_days, day_spans, ["symbol"], point="day", value="version"
        )
    )

    baselines = traded_days.join(
        full_day_candidates.withColumnRenamed("version", "to_beat"),
        _SYMBOL_DAY_KEY,
        "left",
    )
    partial_day_candidates = (
        eligible_versions.withColumn(
            "day", explode(array(when(starts_within_day, start_day), end_day))
        )
        .join(baselines, _SYMBOL_DAY_KEY)
        .filter("to_beat IS NULL OR version > to_beat")
        .withColumn("start", when(start_day >= col("day"), col("start")))
        .withColumn("end", when(end_day <= col("day"), col("end")))
        .groupBy(*_SYMBOL_DAY_KEY, "start", "end")
        .agg(F.max("version").alias("version"))
    )
    return partial_day_candidates.unionByName(
        full_day_candidates, allowMissingColumns=True
    )


def _range_join_candidates(trades: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join each trade to every candidate for its symbol and day that was eligible at trade time."""
    renamed = candidates.withColumnsRenamed({"symbol": "for_symbol", "day": "for_day"})
    condition = "symbol = for_symbol AND day = for_day AND (start IS NULL OR start <= ts) AND (end IS NULL OR ts < end)"
    return trades.join(renamed, expr(condition), "left").select(
        *_TRADE_COLUMNS, "version"
    )


def _asof_join_candidates(trades: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join each trade to its latest eligible candidate, at a cost independent of the candidate count."""
    join_keys = [*_SYMBOL_DAY_KEY, "moment"]
    keyed_trades = trades.withColumn("moment", to_micros("ts"))
    spans = candidates.withColumns(
        {"first": to_micros("start"), "last": to_micros("end") - 1}
    )
    latest_versions = max_over_covering_spans(
        materialize(keyed_trades.select(*join_keys).distinct()),
        spans,
        _SYMBOL_DAY_KEY,
        "moment",
        "version",
    )
    return keyed_trades.join(materialize(latest_versions), join_keys, "left").select(
        *_TRADE_COLUMNS, "version"
    )


def with_known_close(
    trades: DataFrame,
    versions: DataFrame,
    max_candidates: int = MAX_RANGE_JOIN_CANDIDATES,
) -> DataFrame:
    """Return one row per valid trade with the latest prior close known at trade time, or null if there was none."""
    valid_trades = trades.filter(is_valid_trade()).select(
        *_TRADE_COLUMNS, _epoch_day("ts").alias("day")
    )
    traded_days = materialize(valid_trades.select(*_SYMBOL_DAY_KEY).distinct())
    candidates = materialize(_candidates_by_day(versions, traded_days))

    skewed_days = (
        candidates.groupBy(*_SYMBOL_DAY_KEY)
        .count()
        .filter(col("count") > max_candidates)
    )
    if skewed_days.isEmpty():
        matches = _range_join_candidates(valid_trades, candidates)
    else:
        skewed_days = materialize(skewed_days)
        regular_inputs = (
            df.join(skewed_days, _SYMBOL_DAY_KEY, "left_anti")
            for df in (valid_trades, candidates)
        )
        skewed_inputs = (
            df.join(skewed_days, _SYMBOL_DAY_KEY, "left_semi")
            for df in (valid_trades, candidates)
        )
        matches = _range_join_candidates(*regular_inputs).union(
            _asof_join_candidates(*skewed_inputs)
        )

    # A single shuffle selects the latest version for each trade and deduplicates redelivered trades.
    return (
        matches.groupBy(*_TRADE_COLUMNS)
        .agg(F.max("version").alias("version"))
        .select(
            *_TRADE_COLUMNS,
            col("version.date").alias("known_date"),
            col("version.close").alias("known_close"),
            col("version.scd_id").alias("scd_id"),
            percent_change("price", "version.close").alias("change_pct"),
        )
    )
