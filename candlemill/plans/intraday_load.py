"""Intraday load: parse intraday vendor replies into timestamped bars and roll them up to daily bars."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    min_by,
    sort_array,
)

from candlemill.functions.times import day_of, start_of_day
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.models.staging import BAR_KEY, RAW_PRICES, deduplicate_bars
from candlemill.operators.candles import INTRADAY_INTERVALS, bar_aggregates
from candlemill.plans.daily_load import Source, get_outcomes_and_replies
from candlemill.session import run_concurrently
from candlemill.sources.replies import parse_intraday_bars
from candlemill.warehouse import QUALITY, RAW, EmptyBatchError, Warehouse

INTRADAY_PRICES = (RAW, "intraday_prices")
REJECTED_INTRADAY_ROWS = (QUALITY, "rejected_intraday_rows")
INTRADAY_SUMMARY = (QUALITY, "intraday_load_summary")

_SERIES_KEY = ("symbol", "bar_interval")


def roll_up_daily_bars(intraday: DataFrame) -> DataFrame:
    """Aggregate each symbol's finest interval per UTC day into one daily bar, with the source bar count in `bars`."""
    grouped = intraday.groupBy(*_SERIES_KEY, day_of("ts").alias("date"))
    daily_bars = grouped.agg(*bar_aggregates("ts"), count("*").alias("bars"))
    interval_rank = array_position(lit(list(INTRADAY_INTERVALS)), col("bar_interval"))
    return daily_bars.groupBy(*BAR_KEY).agg(
        *(min_by(name, interval_rank).alias(name) for name in (*OHLCV_COLUMNS, "bars"))
    )


def _build_load_summary(
    outcomes: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the request outcomes and the loaded and quarantined row counts per requested symbol and interval."""
    events = (
        outcomes.select(*_SERIES_KEY, "outcome")
        .unionByName(loaded.select(*_SERIES_KEY, "ts"), allowMissingColumns=True)
        .unionByName(rejected.select(*_SERIES_KEY, "reason"), allowMissingColumns=True)
    )
    return events.groupBy(*_SERIES_KEY).agg(
        concat_ws(",", sort_array(collect_set("outcome"))).alias("outcomes"),
        count("ts").alias("rows_loaded"),
        count("reason").alias("rows_quarantined"),
    )


def run_intraday_load(
    warehouse: Warehouse,
    requests: DataFrame,
    source: Source,
    run_ts: datetime | None = None,
) -> None:
    """Overwrite the intraday table and the raw daily table with a run's bars. Each overwrite is atomic.

    Invalid rows are quarantined and bars are deduplicated across replies. If no rows remain, both tables are left
    unchanged and `EmptyBatchError` is raised; the quarantine and summary tables are still written for debugging.
    """
    outcomes, replies = get_outcomes_and_replies(requests, source, run_ts)
    bars = parse_intraday_bars(replies)
    rejected = warehouse.publish(
        *REJECTED_INTRADAY_ROWS, bars.filter("reason IS NOT NULL")
    )
    valid_bars = deduplicate_bars(bars.filter("reason IS NULL"), [*_SERIES_KEY, "ts"])
    intraday_table = warehouse.table(*INTRADAY_PRICES)
    summary_table = warehouse.table(*INTRADAY_SUMMARY)
    try:
        intraday_table.replace(valid_bars, allow_empty=False)
    except EmptyBatchError:
        summary_table.replace(
            _build_load_summary(outcomes, valid_bars.limit(0), rejected)
        )
        raise
    loaded = intraday_table.read()
    run_concurrently(
        warehouse.spark,
        lambda: summary_table.replace(_build_load_summary(outcomes, loaded, rejected)),
        lambda: warehouse.table(*RAW_PRICES).replace(
            roll_up_daily_bars(loaded).drop("bars")
        ),
    )


def read_published_bars(warehouse: Warehouse) -> DataFrame:
    """Return the union of the intraday and daily tables, with the number of intraday `bars` each row covers."""
    intraday = warehouse.table(*INTRADAY_PRICES).read()
    daily = (
        warehouse.table(*RAW_PRICES)
        .read()
        .join(roll_up_daily_bars(intraday).select(*BAR_KEY, "bars"), list(BAR_KEY))
    )
    aligned_daily = daily.select(
        "symbol", lit("1d"), start_of_day("date"), *OHLCV_COLUMNS, "bars"
    )
    return intraday.withColumn("bars", lit(1).cast("long")).union(aligned_daily)
