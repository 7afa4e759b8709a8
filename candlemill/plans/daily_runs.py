"""Run the daily transform for consecutive loads in one warehouse, reporting on the published tables after each run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, max_by, when

from candlemill.functions.times import moment
from candlemill.history.reads import build_audit_trail
from candlemill.history.snapshots import PRICE_HISTORY, SIGNAL_HISTORY
from candlemill.models.staging import RAW_PRICES
from candlemill.operators.versions import is_closed, is_valid_at, is_open
from candlemill.plans.daily_transform import reject_late_run, run_daily_transform
from candlemill.plans.relocation import copy_layer
from candlemill.plans.run_log import RunLog
from candlemill.reports.dashboards import get_latest_per_symbol
from candlemill.session import create_local_dataframe
from candlemill.warehouse import ANALYTICS, QUALITY, Warehouse
from candlemill.warehouse.progress import (
    merge_run_metadata,
    applied_runs,
    iter_run_batches,
    build_run_metadata,
    get_pending_runs_strict,
    get_run_timestamps,
)

RUN_REPORTS = (QUALITY, "run_reports")

_LATEST_SIGNAL_COLUMNS = (
    "symbol",
    "date",
    "close",
    "sma_20",
    "rsi_14",
    "rsi_signal",
    "trend_signal",
    "volume_signal",
)
_COUNT_COLUMNS = (
    "current_versions",
    "expired_versions",
    "revised_closes",
    "current_signals",
    "signals_closed",
)
_REPORT_SCHEMA = (
    "run_ts timestamp_ntz, symbol string, date date, close double, sma_20 double, rsi_14 double, rsi_signal string, "
    "trend_signal string, volume_signal string, current_versions bigint, expired_versions bigint, "
    "revised_closes bigint, known_close double, current_signals bigint, signals_closed bigint"
)


def build_symbol_report(
    warehouse: Warehouse, run_ts: datetime, layer: str = ANALYTICS
) -> DataFrame:
    """Return each symbol's latest signals and history statistics after `run_ts`, the most recently applied run.

    Reads only published tables. Indicators are read from `layer` rather than recomputed.
    """
    run_time = moment(run_ts)
    before_run = moment(run_ts - datetime.resolution)
    latest = get_latest_per_symbol(
        warehouse.table(layer, "technical_indicators").read(), 1
    )
    audit_trail = build_audit_trail(warehouse.table(*PRICE_HISTORY).read())
    signals = warehouse.table(*SIGNAL_HISTORY).read()
    price_stats = audit_trail.groupBy("symbol").agg(
        count_if(is_open()).alias("current_versions"),
        count_if(is_closed()).alias("expired_versions"),
        count_if(
            (col("valid_from") == run_time) & expr("close <> previous_close")
        ).alias("revised_closes"),
        max_by("close", when(is_valid_at(before_run), col("date"))).alias(
            "known_close"
        ),
    )
    signal_stats = signals.groupBy("symbol").agg(
        count_if(is_open()).alias("current_signals"),
        count_if(col("valid_to") == run_time).alias("signals_closed"),
    )
    joined = (
        latest.select(*_LATEST_SIGNAL_COLUMNS)
        .join(price_stats, "symbol", "left")
        .join(signal_stats, "symbol", "left")
    )
    return joined.fillna(0, _COUNT_COLUMNS).select(run_time.alias("run_ts"), "*")


def _run_one_day(
    warehouse: Warehouse, batch: DataFrame, run_ts: datetime, layer: str
) -> None:
    reject_late_run(warehouse, run_ts)
    raw_table = warehouse.table(*RAW_PRICES)
    # Resume an interrupted run only if the raw table still contains that run's load.
    run_log = RunLog(warehouse, run_ts, resume=applied_runs(raw_table) == [run_ts])
    run_log.run(
        "load",
        lambda: raw_table.replace(
            batch.drop("run_ts"), marks=build_run_metadata([run_ts])
        ),
    )
    run_daily_transform(warehouse, run_ts, run_log=run_log)
    if layer != ANALYTICS:
        copy_layer(warehouse, ANALYTICS, layer)


def run_pending_loads(
    warehouse: Warehouse, loads: DataFrame, layer: str = ANALYTICS
) -> DataFrame:
    """Overwrite the raw table and run the transform for each pending `run_ts` in `loads`, then return all run reports.

    For a non-default `layer`, the analytics tables are copied to it after each run and read from there. A run is
    complete once its report is written. Failed data tests do not block later runs, but a load older than a completed
    run is rejected.
    """
    reports = warehouse.table(*RUN_REPORTS)
    for (run_ts,), batch in iter_run_batches(
        loads, get_pending_runs_strict(reports, get_run_timestamps(loads)), 1
    ):
        _run_one_day(warehouse, batch, run_ts, layer)
        reports.append(
            build_symbol_report(warehouse, run_ts, layer),
            marks=merge_run_metadata(reports, run_ts),
        )
    return (
        reports.read()
        if reports.exists()
        else create_local_dataframe(warehouse.spark, [], _REPORT_SCHEMA)
    )
