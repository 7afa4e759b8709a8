"""Write the SCD Type 2 price and signal history tables.

A history stores open versions in one partition and closed versions in monthly partitions. Closed versions
are immutable, so a run only appends to their partitions, and reads and rewrites only the open partition.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, when

from candlemill.functions.signals import is_extreme
from candlemill.functions.ties import FLOAT_TOLERANCE
from candlemill.functions.times import moment
from candlemill.functions.validity import OHLCV_COLUMNS, passes_staging
from candlemill.models.indicators import with_rsi
from candlemill.models.staging import (
    BAR_KEY,
    deduplicate_bars,
    staged_bars,
    with_daily_metrics,
)
from candlemill.operators.versions import (
    ScdConfig,
    merge_scd_history,
    build_initial_versions,
    is_open,
    build_versions_from_runs,
)
from candlemill.sources.tables import read_table, get_schema, table_path
from candlemill.warehouse import SNAPSHOTS, Table, Warehouse
from candlemill.warehouse.progress import (
    LOADS_PER_PASS,
    merge_run_metadata,
    applied_runs,
    iter_run_batches,
    build_run_metadata,
    get_pending_runs_strict,
    get_run_timestamps,
)
from candlemill.warehouse.table import UNPARTITIONED

log = logging.getLogger(__name__)

PRICE_HISTORY = (SNAPSHOTS, "price_history")
SIGNAL_HISTORY = (SNAPSHOTS, "signal_history")

# A change in any tracked column creates a new version. A change in the open price alone does not.
PRICE_TRACKING = ScdConfig(BAR_KEY, ("close", "volume", "high", "low"))
SIGNAL_TRACKING = ScdConfig(
    BAR_KEY, ("rsi_14", "rsi_signal"), tolerances={"rsi_14": FLOAT_TOLERANCE}
)

SIGNAL_COLUMNS = (*BAR_KEY, "close", "price_change", "rsi_14", "rsi_signal")

OPEN_PARTITION = "open"

# Partitions that can contain open versions. A history imported as is has not been partitioned yet.
_MUTABLE_PARTITIONS = {OPEN_PARTITION, UNPARTITIONED}


def closed_partition(since: datetime) -> str:
    """Return the partition name for versions closed in or after the month of `since`. Names sort chronologically."""
    return f"closed-since-{since.year:04}-{since.month:02}"


def history_partition(closed_since: datetime = datetime.min) -> Column:
    """Return the partition expression for versions, assuming none was closed before `closed_since`."""
    return when(is_open(), OPEN_PARTITION).otherwise(closed_partition(closed_since))


def import_price_history(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the price history table, initializing it from `data_dir` if missing. Source files are not modified."""
    table = warehouse.table(*PRICE_HISTORY)
    if not table.exists():
        table.adopt(
            table_path(data_dir, "price_versions"), get_schema("price_versions")
        )
    return table


def import_signal_history(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the signal history table, initializing it from `data_dir` if missing, with ids cast to string."""
    table = warehouse.table(*SIGNAL_HISTORY)
    if not table.exists():
        versions = read_table(warehouse.spark, data_dir, "signal_versions")
        table.replace(
            versions.withColumn("scd_id", col("scd_id").cast("string")),
            part=history_partition(),
        )
    return table


def bars_to_price_records(bars: DataFrame, run_ts: datetime) -> DataFrame:
    """Convert staged, deduplicated bars to price history records."""
    return with_daily_metrics(bars.select(*BAR_KEY, *OHLCV_COLUMNS)).withColumn(
        "loaded_at", moment(run_ts)
    )


def build_price_records(raw_prices: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the price history records for a run: one staged bar per symbol and date."""
    return bars_to_price_records(
        deduplicate_bars(raw_prices.filter(passes_staging())), run_ts
    )


def build_signal_records(bars_with_rsi: DataFrame) -> DataFrame:
    """Build the signal history records for a run. A bar that turns neutral is excluded, which closes its version."""
    return bars_with_rsi.filter(is_extreme()).select(*SIGNAL_COLUMNS)


def price_records_by_load(loads: DataFrame) -> DataFrame:
    """Return the equivalent of `build_price_records` for each `run_ts` in `loads`."""
    return with_daily_metrics(staged_bars(loads, [*BAR_KEY, "run_ts"])).withColumn(
        "loaded_at", col("run_ts")
    )


def with_rsi_by_load(bars: DataFrame) -> DataFrame:
    """Add the RSI, computed independently for each load."""
    return with_rsi(bars, Window.partitionBy("symbol", "run_ts").orderBy("date"))


def signal_records_by_load(loads: DataFrame) -> DataFrame:
    """Return the equivalent of `build_signal_records` for each `run_ts` in `loads`."""
    bars_with_rsi = with_rsi_by_load(staged_bars(loads, ["symbol", "run_ts", "date"]))
    return bars_with_rsi.filter(is_extreme()).select(*SIGNAL_COLUMNS, "run_ts")


def _commit_versions(
    table: Table, versions: DataFrame, scd_config: ScdConfig, runs: Sequence[datetime]
) -> None:
    if table.exists():
        versions = merge_scd_history(
            table.read(_MUTABLE_PARTITIONS), versions, scd_config, since=runs[0]
        )
    partition_expr = (
        history_partition()
        if UNPARTITIONED in table.parts()
        else history_partition(closed_since=runs[0])
    )
    table.update(
        versions,
        part=partition_expr,
        replacing=_MUTABLE_PARTITIONS,
        marks=merge_run_metadata(table, *runs),
    )


def merge_snapshot(
    table: Table, records: DataFrame, scd_config: ScdConfig, run_ts: datetime
) -> None:
    """Atomically merge a run's records into a history table, skipping the run if it was already applied.

    To preserve point-in-time correctness, a new run older than the latest applied run raises `LateLoadError`.
    """
    if get_pending_runs_strict(table, [run_ts]):
        _commit_versions(
            table,
            build_initial_versions(records, scd_config, run_ts),
            scd_config,
            [run_ts],
        )
    else:
        log.info("%s holds the run of %s already", table.path, run_ts)


def replay_loads(
    table: Table,
    loads: DataFrame,
    build_records: Callable[[DataFrame], DataFrame],
    scd_config: ScdConfig,
    loads_per_commit: int = LOADS_PER_PASS,
) -> None:
    """Apply pending loads to a history table. Equivalent to calling `merge_snapshot` on each load in order."""
    for runs, batch in iter_run_batches(
        loads,
        get_pending_runs_strict(table, get_run_timestamps(loads)),
        loads_per_commit,
    ):
        _commit_versions(
            table,
            build_versions_from_runs(build_records(batch), scd_config, runs),
            scd_config,
            runs,
        )
    if not table.exists():
        table.replace(
            build_versions_from_runs(build_records(loads), scd_config, []),
            part=history_partition(),
        )


def reset(
    table: Table,
    records: DataFrame,
    scd_config: ScdConfig,
    run_ts: datetime,
    *,
    drop_existing: bool,
) -> None:
    """Reinitialize a history table from a single run. Replacing an existing table requires `drop_existing`.

    The drop and the new baseline are committed atomically, so a failed reset leaves the old history in place.
    """
    if table.exists() and not drop_existing:
        raise FileExistsError(
            f"{table.path} holds a history; ask explicitly to drop it"
        )
    run_metadata = build_run_metadata(
        [*(run for run in applied_runs(table) if run < run_ts), run_ts]
    )
    table.replace(
        build_initial_versions(records, scd_config, run_ts),
        part=lit(OPEN_PARTITION),
        marks=run_metadata,
    )
