"""Predefined queries on the loader's inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.sources import landing
from candlemill.sources.periods import filter_to_period
from candlemill.sources.replies import flatten_frames, request_outcomes
from candlemill.sources.requests import split_requests, explode_symbols
from candlemill.sources.tables import read_table
from candlemill.warehouse import Warehouse


def requested_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the loader's comma-separated symbol lists into one row per request and symbol."""
    return split_requests(read_table(spark, data_dir, "load_requests"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch outcome (success or failure reason) and attempt count for each run and requested symbol."""
    replies = read_table(spark, data_dir, "vendor_replies")
    requested_df = explode_symbols(read_table(spark, data_dir, "load_requests"))
    return request_outcomes(requested_df, replies).drop("bar_interval", "reply_id")


def flatten_wide_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the source's wide frames with (ticker, field) headers into one bar per ticker and day."""
    return flatten_frames(read_table(spark, data_dir, "vendor_replies"))


def load_landing_files(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Load landing files idempotently and return every stored line with its parsed values or rejection reason."""
    warehouse = Warehouse(spark, location)
    landing.load_lines(warehouse, read_table(spark, data_dir, "landing_lines"))
    loaded_lines = warehouse.table(*landing.LANDED_PRICES).read()
    rejected_lines = warehouse.table(*landing.REJECTED_LINES).read()
    all_lines = loaded_lines.unionByName(rejected_lines, allowMissingColumns=True)
    return all_lines.select("file_name", "line_no", *landing.FIELDS, "reason")


def lookback_period(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = defaults.LOOKBACK_PERIOD,
    as_of: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the raw prices filtered to the loader's lookback period."""
    calendar = read_table(spark, data_dir, "trading_days")
    return filter_to_period(
        read_table(spark, data_dir, "raw_prices"), period, as_of, calendar
    )
