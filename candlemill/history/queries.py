"""Entry points for jobs and queries on the price and signal histories.

Queries that accept `data_dir=None` read the history published in the warehouse at `location` when it is
provided, and otherwise read from the data directory.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill import defaults
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.history import adjustments, monitoring, reads, revisions, snapshots
from candlemill.history.known_close import with_known_close
from candlemill.history.repair import QUARANTINED_VERSIONS, repair_history
from candlemill.history.retention import PRICE_ARCHIVE, archive_versions
from candlemill.history.snapshots import (
    PRICE_HISTORY,
    PRICE_TRACKING,
    SIGNAL_HISTORY,
    SIGNAL_TRACKING,
)
from candlemill.models.indicators import daily_indicators
from candlemill.models.staging import BAR_KEY, read_bars_with_symbol
from candlemill.operators.versions import status, build_versions_from_runs
from candlemill.scratch import materialize
from candlemill.sources.tables import read_table
from candlemill.warehouse import ANALYTICS, QUALITY, SNAPSHOTS, Warehouse
from candlemill.warehouse.progress import get_run_timestamps

log = logging.getLogger(__name__)


def _read_versions(
    spark: SparkSession, data_dir: str | None, location: str | None = None
) -> DataFrame:
    if location:
        return Warehouse(spark, location).table(*PRICE_HISTORY).read()
    return read_table(spark, data_dir, "price_versions")


def _read_loads_as_versions(
    spark: SparkSession, data_dir: str, raw_ts: datetime
) -> DataFrame:
    raw_prices = read_table(spark, data_dir, "raw_prices")
    loads = read_table(spark, data_dir, "price_loads")
    return materialize(adjustments.loads_as_versions(raw_prices, raw_ts, loads))


def merge_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None,
) -> DataFrame:
    """Merge today's staged bars into the price history, closing the versions of changed and deleted bars."""
    table = snapshots.import_price_history(Warehouse(spark, location), data_dir)
    records = snapshots.build_price_records(
        read_table(spark, data_dir, "raw_prices"), run_ts
    )
    snapshots.merge_snapshot(table, records, PRICE_TRACKING, run_ts)
    return table.read()


def merge_signal_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None,
) -> DataFrame:
    """Merge today's overbought and oversold bars into the signal history, closing changed and ended signals."""
    table = snapshots.import_signal_history(Warehouse(spark, location), data_dir)
    records = snapshots.build_signal_records(
        daily_indicators(read_bars_with_symbol(spark, data_dir))
    )
    snapshots.merge_snapshot(table, records, SIGNAL_TRACKING, run_ts)
    return table.read()


def replay_price_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build or incrementally update the price history from a series of daily loads."""
    table = Warehouse(spark, location).table(*PRICE_HISTORY)
    snapshots.replay_loads(
        table,
        read_table(spark, data_dir, "price_loads"),
        snapshots.price_records_by_load,
        PRICE_TRACKING,
    )
    return table.read()


def rsi_signal_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build or incrementally update the history of overbought and oversold bars from a series of daily loads."""
    table = Warehouse(spark, location).table(*SIGNAL_HISTORY)
    loads = read_table(spark, data_dir, "price_loads")
    snapshots.replay_loads(
        table, loads, snapshots.signal_records_by_load, SIGNAL_TRACKING
    )
    return table.read().select(
        *snapshots.SIGNAL_COLUMNS, "valid_from", "valid_to", status().alias("status")
    )


def archive_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None,
) -> DataFrame:
    """Archive versions closed over a year ago and return all versions, with `stored_in` naming their table."""
    warehouse = Warehouse(spark, location)
    history = snapshots.import_price_history(warehouse, data_dir)
    archive = warehouse.table(*PRICE_ARCHIVE)
    archive_versions(history, archive, run_ts)
    retained_versions = history.read().withColumn("stored_in", lit("history"))
    return retained_versions.unionByName(
        archive.read().withColumn("stored_in", lit("archive"))
    )


def reset_price_history(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = defaults.RUN_TS
) -> DataFrame:
    """Drop a working copy of the price history and rebuild its baseline from today's staged bars."""
    warehouse = Warehouse(spark)
    table = snapshots.import_price_history(warehouse, data_dir)
    records = snapshots.build_price_records(
        read_table(spark, data_dir, "raw_prices"), run_ts
    )
    snapshots.reset(table, records, PRICE_TRACKING, run_ts, drop_existing=True)
    log.info("tables in %s: %s", SNAPSHOTS, warehouse.tables(SNAPSHOTS))
    return table.read()


def current_prices(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Return the current version of every bar."""
    current = reads.current_versions(_read_versions(spark, data_dir, location))
    return current.select(
        "scd_id", *BAR_KEY, "close", "volume", "valid_from", "updated_at"
    )


def expired_versions(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Return superseded and deleted versions in order, with the number of days each was valid."""
    expired = reads.expired_versions(_read_versions(spark, data_dir, location))
    columns = ("scd_id", *BAR_KEY, "close", "valid_from", "valid_to", "days_valid")
    return expired.select(*columns).orderBy(*BAR_KEY, "valid_from")


def price_revisions(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Return the audit trail: every version with the close it replaced and the adjustment amount."""
    return reads.build_audit_trail(_read_versions(spark, data_dir, location))


def newest_price_revisions(
    spark: SparkSession,
    data_dir: str | None,
    *,
    symbol: str = defaults.SYMBOL,
    count: int = 20,
    location: str | None = None,
) -> DataFrame:
    """Return the latest `count` rows of a symbol's audit trail, newest first."""
    audit_trail = reads.build_audit_trail(
        _read_versions(spark, data_dir, location).filter(col("symbol") == symbol)
    )
    return reads.get_latest_versions(audit_trail, count)


def newest_signal_versions(
    spark: SparkSession,
    data_dir: str | None,
    *,
    symbol: str = defaults.SYMBOL,
    count: int = 20,
    location: str | None = None,
) -> DataFrame:
    """Return a symbol's latest `count` signal versions across the daily loads with their status, newest first."""
    if location:
        versions = (
            Warehouse(spark, location)
            .table(*SIGNAL_HISTORY)
            .read()
            .filter(col("symbol") == symbol)
        )
    else:
        loads = read_table(spark, data_dir, "price_loads")
        records = snapshots.signal_records_by_load(
            loads.filter(col("symbol") == symbol)
        )
        versions = build_versions_from_runs(
            records, SIGNAL_TRACKING, get_run_timestamps(loads)
        )
    latest_versions = reads.get_latest_versions(versions, count)
    return latest_versions.select(
        *BAR_KEY,
        "rsi_14",
        "rsi_signal",
        "valid_from",
        "valid_to",
        status().alias("status"),
    )


def preview_symbol_history(
    spark: SparkSession,
    data_dir: str | None,
    *,
    symbol: str = defaults.SYMBOL,
    count: int = 10,
    location: str | None = None,
) -> DataFrame:
    """Return up to `count` arbitrary current versions of a symbol, as a spot check that avoids a sort."""
    current = reads.current_versions(_read_versions(spark, data_dir, location)).filter(
        col("symbol") == symbol
    )
    return current.select("scd_id", *BAR_KEY, *OHLCV_COLUMNS, "valid_from").limit(count)


def prices_as_of(
    spark: SparkSession,
    data_dir: str | None,
    *,
    moments: Sequence[datetime] = defaults.AUDIT_TIMESTAMPS,
    location: str | None = None,
) -> DataFrame:
    """Return point-in-time snapshots of the price table, for audits and backtests."""
    return reads.prices_as_of(_read_versions(spark, data_dir, location), moments)


def check_history_integrity(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Return integrity violations: null keys, invalid intervals, overlaps and superseded versions left open."""
    return monitoring.find_integrity_violations(
        _read_versions(spark, data_dir, location)
    )


def repair_price_history(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Publish a repaired price history: truncate overlaps, close superseded versions and quarantine invalid ones."""
    warehouse = Warehouse(spark, location)
    history = (
        snapshots.import_price_history(warehouse, data_dir)
        if data_dir
        else warehouse.table(*PRICE_HISTORY)
    )
    repair_history(history, warehouse.table(*QUARANTINED_VERSIONS))
    return history.read()


def history_growth(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Count the versions opened and closed per day, with running totals."""
    return monitoring.growth_by_day(_read_versions(spark, data_dir, location))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars added, removed, changed and unchanged since the previous load, per daily load and symbol."""
    return monitoring.changes_between_loads(read_table(spark, data_dir, "price_loads"))


def revision_patterns(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Summarize revisions per symbol: delay after the trading day, columns changed and size of the change."""
    return revisions.revision_patterns(_read_versions(spark, data_dir, location))


def detect_splits(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Detect splits and dividend adjustments from runs that restated many of a symbol's closes at once."""
    return revisions.detect_splits_and_adjustments(
        _read_versions(spark, data_dir, location)
    )


def unexpected_revisions(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish alerts for large close corrections that are not part of a symbol-wide restatement."""
    alerts = revisions.unexpected_revisions(_read_versions(spark, data_dir))
    return Warehouse(spark, location).publish(QUALITY, "revision_alerts", alerts)


def revision_impact(
    spark: SparkSession, data_dir: str | None, *, location: str | None = None
) -> DataFrame:
    """Compare the 20-bar moving averages of first-reported and last-reported closes."""
    return revisions.revision_impact(_read_versions(spark, data_dir, location))


def trades_with_known_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the previous daily close known at trade time, ignoring later corrections."""
    return with_known_close(
        read_table(spark, data_dir, "trades"), _read_versions(spark, data_dir)
    )


def adjust_trades_for_splits(
    spark: SparkSession, data_dir: str, *, raw_ts: datetime = defaults.RUN_TS
) -> DataFrame:
    """Adjust trade prices and quantities for the splits and dividend adjustments detected since each trade."""
    versions = adjustments.extend_close_history(
        _read_versions(spark, data_dir),
        _read_loads_as_versions(spark, data_dir, raw_ts),
    )
    return adjustments.adjust_trades(read_table(spark, data_dir, "trades"), versions)


def back_adjust_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_ts: datetime = defaults.RUN_TS,
    location: str | None = None,
) -> DataFrame:
    """Publish the accumulated prices, applying splits and adjustments to earlier dates that loads no longer cover."""
    adjusted = adjustments.back_adjust_bars(
        _read_loads_as_versions(spark, data_dir, raw_ts)
    )
    return Warehouse(spark, location).publish(ANALYTICS, "adjusted_prices", adjusted)
