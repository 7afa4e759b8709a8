"""Daily transform: build the indicator tables, history tables and test results from the raw table."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.history import snapshots
from candlemill.history.snapshots import (
    PRICE_HISTORY,
    PRICE_TRACKING,
    SIGNAL_HISTORY,
    SIGNAL_TRACKING,
)
from candlemill.models.analytics import MODELS, build_models, check_model_names
from candlemill.models.indicators import daily_indicators
from candlemill.models.staging import (
    RAW_PRICES,
    register_raw_prices,
    define_staging_view,
    staged_bars,
)
from candlemill.plans.daily_load import Source, run_daily_load
from candlemill.plans.run_log import RunLog
from candlemill.quality.checks import run_checks, failures_by_label
from candlemill.quality.price_tests import (
    NOT_NULL_CHECKS,
    record_results,
    read_test_results,
)
from candlemill.session import run_concurrently
from candlemill.sources.tables import has_table, read_table
from candlemill.warehouse import (
    ANALYTICS,
    QUALITY,
    SNAPSHOTS,
    STAGING,
    EmptyBatchError,
    Warehouse,
)
from candlemill.warehouse.progress import get_pending_runs_strict


def require_non_empty(raw: DataFrame) -> None:
    """Raise `EmptyBatchError` if the raw table is empty, since merging it would close every history version."""
    if raw.isEmpty():
        raise EmptyBatchError("the raw price table is empty; run the daily load first")


def reject_late_run(warehouse: Warehouse, run_ts: datetime) -> None:
    """Raise `LateLoadError` before any overwrite if a history table has applied a later run but not this one."""
    for history in (PRICE_HISTORY, SIGNAL_HISTORY):
        get_pending_runs_strict(warehouse.table(*history), [run_ts])


def register_inputs(warehouse: Warehouse, data_dir: str, run_ts: datetime) -> None:
    """Register the prices in `data_dir` as the raw table, and seed a new price history from its versions, if any."""
    require_non_empty(read_table(warehouse.spark, data_dir, "raw_prices"))
    reject_late_run(warehouse, run_ts)
    register_raw_prices(warehouse, data_dir)
    if has_table(warehouse.spark, data_dir, "price_versions"):
        snapshots.import_price_history(warehouse, data_dir)


def _prepare_layers(warehouse: Warehouse, run_ts: datetime) -> None:
    for layer in (STAGING, ANALYTICS, SNAPSHOTS, QUALITY):
        warehouse.create_layer(layer)
    define_staging_view(warehouse, run_ts)


def _update_histories(
    warehouse: Warehouse, raw: DataFrame, run_ts: datetime, models: Collection[str]
) -> None:
    def update_price_history() -> None:
        if "technical_indicators" in models:
            # The wide table already holds this run's bars, deduplicated by key.
            records = snapshots.bars_to_price_records(
                warehouse.table(ANALYTICS, "technical_indicators").read(), run_ts
            )
        else:
            records = snapshots.build_price_records(raw, run_ts)
        snapshots.merge_snapshot(
            warehouse.table(*PRICE_HISTORY), records, PRICE_TRACKING, run_ts
        )

    def update_signal_history() -> None:
        records = snapshots.build_signal_records(
            warehouse.table(ANALYTICS, "rsi_signals").read()
        )
        snapshots.merge_snapshot(
            warehouse.table(*SIGNAL_HISTORY), records, SIGNAL_TRACKING, run_ts
        )

    run_concurrently(
        warehouse.spark,
        update_price_history,
        *([update_signal_history] if "rsi_signals" in models else [])
    )


def run_daily_transform(
    warehouse: Warehouse,
    run_ts: datetime,
    models: Collection[str] = MODELS,
    run_log: RunLog | None = None,
) -> bool:
    """Build the selected models from the raw table, update the history tables and run the data tests.

    The signal history is updated only when the RSI model is built, so it never merges stale data.
    If any test fails, the run is marked as failed and False is returned, but nothing is rolled back.
    """
    check_model_names(models)
    reject_late_run(warehouse, run_ts)
    raw = warehouse.table(*RAW_PRICES).read()
    require_non_empty(raw)

    run_log = run_log or RunLog(warehouse, run_ts)
    run_log.run("staging", lambda: _prepare_layers(warehouse, run_ts))
    run_log.run("models", lambda: build_models(warehouse, raw, run_ts, models))
    run_log.run("histories", lambda: _update_histories(warehouse, raw, run_ts, models))
    run_log.run(
        "tests",
        lambda: record_results(
            warehouse, run_checks(raw, NOT_NULL_CHECKS).report, run_ts
        ),
    )
    succeeded = not failures_by_label(read_test_results(warehouse, run_ts))
    run_log.conclude(succeeded)
    return succeeded


def run_load_and_transform(
    warehouse: Warehouse,
    requests: DataFrame,
    source: Source,
    run_ts: datetime,
    retry_wait: float = 0.0,
    load_fn: Callable[[Warehouse, DataFrame, Source, datetime], None] = run_daily_load,
) -> bool:
    """Run the daily load and transform. An interrupted run resumes from its first incomplete stage."""
    reject_late_run(warehouse, run_ts)
    run_log = RunLog(warehouse, run_ts, resume=True, retry_wait=retry_wait)
    run_log.run("load", lambda: load_fn(warehouse, requests, source, run_ts))
    return run_daily_transform(warehouse, run_ts, run_log=run_log)


def reset_histories(
    warehouse: Warehouse, run_ts: datetime, *, drop_existing: bool
) -> None:
    """Reinitialize the price and signal history tables from the raw table."""
    raw = warehouse.table(*RAW_PRICES).read()
    require_non_empty(raw)
    baselines = (
        (PRICE_HISTORY, snapshots.build_price_records(raw, run_ts), PRICE_TRACKING),
        (
            SIGNAL_HISTORY,
            snapshots.build_signal_records(daily_indicators(staged_bars(raw))),
            SIGNAL_TRACKING,
        ),
    )
    for table_id, records, tracking in baselines:
        snapshots.reset(
            warehouse.table(*table_id),
            records,
            tracking,
            run_ts,
            drop_existing=drop_existing,
        )
