"""Entry points for data quality tests and validations."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.models.staging import read_valid_bars
from candlemill.quality import coverage, feed, quarantine
from candlemill.quality.outliers import find_return_outliers
from candlemill.quality.price_tests import audit_prices
from candlemill.quality.standstills import MIN_FLATLINE_BARS, find_price_flatlines
from candlemill.sources.tables import read_table
from candlemill.warehouse import Warehouse


def data_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None
) -> DataFrame:
    """Run the not-null, uniqueness and non-empty tests on raw and staged prices, storing the report and failing rows."""
    return audit_prices(
        Warehouse(spark, location), read_table(spark, data_dir, "raw_prices"), run_ts
    )


def quarantine_bars(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Split raw bars into quarantined and accepted tables, and return the quarantined bars with all their reasons."""
    warehouse = Warehouse(spark, location)
    quarantine.write_quarantined_and_accepted(
        warehouse, read_table(spark, data_dir, "raw_prices")
    )
    return warehouse.table(*quarantine.QUARANTINED_BARS).read()


def dedupe_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars by symbol and date, flagging conflicting duplicates."""
    return quarantine.deduplicate_raw_bars(read_table(spark, data_dir, "raw_prices"))


def freshness_check(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Report how many trading days each symbol's latest valid bar lags behind the run date."""
    calendar = read_table(spark, data_dir, "trading_days")
    return coverage.freshness(
        read_table(spark, data_dir, "raw_prices"), calendar, run_date
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive trading days where a symbol has no valid bar."""
    return coverage.missing_days(
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "trading_days"),
    )


def price_standstills(
    spark: SparkSession, data_dir: str, *, min_bars: int = MIN_FLATLINE_BARS
) -> DataFrame:
    """Detect trading halts and frozen feeds: periods in which a symbol's price is constant."""
    return find_price_flatlines(read_valid_bars(spark, data_dir), min_bars)


def clip_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad prices that pass staging by iteratively sigma clipping each symbol's returns."""
    return find_return_outliers(read_valid_bars(spark, data_dir))


def reconcile_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades against the source's daily bar for each symbol and day."""
    return feed.reconcile(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "raw_prices")
    )


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly trade feed latency and duplicate deliveries, to help choose the watermark delay for live bars."""
    return feed.lateness_by_hour(read_table(spark, data_dir, "trades"))
