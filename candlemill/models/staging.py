"""Staging layer: validate and deduplicate raw price rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.functions.times import moment_sql
from candlemill.functions.validity import (
    OHLCV_COLUMNS,
    STAGING_RULE,
    is_valid_bar,
    passes_staging,
)
from candlemill.operators.dedupe import deduplicate_by_rank
from candlemill.operators.skew import repartition_unless_skewed, measure_skew
from candlemill.sources.tables import read_table, get_schema, table_path
from candlemill.warehouse import RAW, STAGING, Table, Warehouse

RAW_PRICES = (RAW, "raw_prices")
STAGED_PRICES = (STAGING, "staged_prices")

BAR_KEY = ("symbol", "date")

# Deduplication keeps the row that ranks highest on these columns, compared in order.
BAR_RANKING = ("volume", "close", "high", "low", "open")

# The daily return is open-to-close, not close-to-close.
_DAILY_METRICS = (
    "high - low AS daily_range",
    "try_divide(close - open, open) * 100 AS daily_return_pct",
)


def with_daily_metrics(bars: DataFrame) -> DataFrame:
    """Add `daily_range` and `daily_return_pct`."""
    return bars.selectExpr("*", *_DAILY_METRICS)


def _staged_columns(run_ts: datetime) -> list[str]:
    return [
        *BAR_KEY,
        *OHLCV_COLUMNS,
        *_DAILY_METRICS,
        f"{moment_sql(run_ts)} AS loaded_at",
    ]


def stage(raw_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Drop rows that fail the staging rule and add daily metrics. Duplicate keys and null symbols are kept."""
    return raw_df.filter(passes_staging()).selectExpr(*_staged_columns(run_ts))


def define_staging_view(warehouse: Warehouse, run_ts: datetime) -> Table:
    """Define a view that applies the same logic as `stage` to the warehouse's raw table."""
    view = warehouse.table(*STAGED_PRICES)
    query = f"SELECT {', '.join(_staged_columns(run_ts))} FROM {{source}} WHERE {STAGING_RULE}"
    view.define_view(query, source=warehouse.table(*RAW_PRICES))
    return view


def register_raw_prices(warehouse: Warehouse, data_dir: str) -> None:
    """Register the raw prices in `data_dir` as the warehouse's raw table without copying them."""
    warehouse.table(*RAW_PRICES).adopt(
        table_path(data_dir, "raw_prices"), get_schema("raw_prices")
    )


def deduplicate_bars(df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Keep one bar per key, since duplicates would make window results depend on row order."""
    return deduplicate_by_rank(df.select(*keys, *OHLCV_COLUMNS), keys, BAR_RANKING)


def staged_bars(raw_df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return deduplicated bars that pass the staging rule, including those with NaN values or null symbols."""
    return deduplicate_bars(
        repartition_unless_skewed(raw_df, ["symbol"]).filter(passes_staging()), keys
    )


def range_partitioned_staged_bars(raw_df: DataFrame) -> DataFrame:
    """Return `staged_bars` range-partitioned by symbol, so downstream windows produce globally sorted output."""
    filtered_df = raw_df.filter(passes_staging())
    skew = measure_skew(raw_df, ["symbol"])
    if skew.is_even:
        return deduplicate_bars(filtered_df.repartitionByRange(skew.tasks, "symbol"))
    return deduplicate_bars(filtered_df).repartitionByRange(skew.tasks, "symbol")


def sound_bars(raw_df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return deduplicated bars that pass the staging rule, have a non-null symbol and contain only finite values."""
    return deduplicate_bars(
        repartition_unless_skewed(raw_df, ["symbol"]).filter(is_valid_bar()), keys
    )


def read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw prices in `data_dir` and return the valid, deduplicated bars."""
    return sound_bars(read_table(spark, data_dir, "raw_prices"))


def read_bars_with_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw prices in `data_dir` and return the staged bars with a non-null symbol."""
    return staged_bars(
        read_table(spark, data_dir, "raw_prices").filter(col("symbol").isNotNull())
    )
