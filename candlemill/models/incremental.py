"""Update stored tables incrementally from daily loads instead of rebuilding them.

Most rows in a load are unchanged, so each load is first reduced to its new or changed bars, and then to
the table rows they affect. For a backlog, these are computed for all loads in one pass. Each load is then
applied as one commit that rewrites only the affected month partitions and marks the load as applied, so
an interrupted job resumes at the first pending load.

Loads can arrive out of order, so an auxiliary table tracks the keys delivered by each load. A late load's bars apply
only to keys that no newer load delivered, which gives the same result as applying all loads chronologically.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from candlemill.files import HadoopFileSystem
from candlemill.functions.times import moment, start_of_month
from candlemill.functions.validity import OHLCV_COLUMNS, is_valid_bar
from candlemill.models.indicators import LOOKBACK_BARS, SMA_COLUMNS, with_indicators
from candlemill.models.staging import BAR_KEY, deduplicate_bars, sound_bars
from candlemill.operators.rolling import daily_series_window, cumulative_window
from candlemill.operators.skew import repartition_unless_skewed
from candlemill.scratch import materialize
from candlemill.session import run_concurrently
from candlemill.warehouse import Table
from candlemill.warehouse.progress import (
    merge_run_metadata,
    applied_runs,
    iter_run_batches,
    get_last_applied_run,
    get_pending_runs,
    format_run_label,
)

_INPUTS = ("close", "volume")
_INDICATORS = (*BAR_KEY, *_INPUTS, *SMA_COLUMNS, "avg_volume_20", "macd", "rsi_14")


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month so that tasks don't each write a small file to every partition. Spark splits skewed months."""
    return (
        df.withColumn("month", start_of_month("date"))
        .hint("rebalance", "month")
        .drop("month")
    )


def _create_table(table: Table, df: DataFrame) -> None:
    table.replace(_rebalance_by_month(df), part=start_of_month("date"))


def _months_by_run(df: DataFrame) -> dict[datetime, set[str]]:
    run_months = df.select("run_ts", start_of_month("date").alias("month")).distinct()
    months_by_run: dict[datetime, set[str]] = {}
    for run_ts, month in run_months.collect():
        months_by_run.setdefault(run_ts, set()).update(
            [month.isoformat()] if month else []
        )
    return months_by_run


def detect_changed_bars(
    existing: DataFrame, loads: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return each load's valid bars that are new or whose `value_columns` differ from the previous version."""
    versions = loads.filter(is_valid_bar()).unionByName(
        existing.select(*BAR_KEY, *value_columns), allowMissingColumns=True
    )
    current_values = struct(*value_columns)
    previous_values = lag(current_values).over(
        Window.partitionBy(*BAR_KEY).orderBy(asc_nulls_first("run_ts"))
    )
    return (
        deduplicate_bars(
            repartition_unless_skewed(versions, ["symbol"]), [*BAR_KEY, "run_ts"]
        )
        .withColumn("is_known", current_values.eqNullSafe(previous_values))
        .filter("run_ts IS NOT NULL AND NOT is_known")
        .select(*BAR_KEY, *value_columns, "run_ts")
    )


def _commit_load(
    table: Table, updates: DataFrame, months: set[str], run_ts: datetime
) -> None:
    existing = table.read(months)
    upserted = existing.join(updates, list(BAR_KEY), "left_anti").union(
        updates.select(*existing.columns)
    )
    table.update(
        upserted,
        part=start_of_month("date"),
        replacing=months,
        marks=merge_run_metadata(table, run_ts),
    )


def _told_keys(table: Table) -> Table:
    """Return the table that tracks the keys of each load's valid bars. Each partition is named after its latest load."""
    return Table(
        table.spark,
        f"{table.path}_told_keys",
        HadoopFileSystem(table.spark, table.path),
    )


def _find_redelivered_keys(table: Table, run_ts: datetime) -> DataFrame:
    """Return the keys delivered by applied loads newer than `run_ts`, with the earliest such load as `retold_at`."""
    keys_table = _told_keys(table)
    newer_runs = [moment(run) for run in applied_runs(table) if run > run_ts]
    delivered_keys = keys_table.read(
        {
            partition
            for partition in keys_table.parts()
            if partition > format_run_label(run_ts)
        }
    ).filter(col("run_ts").isin(newer_runs))
    return delivered_keys.groupBy(*BAR_KEY).agg(F.min("run_ts").alias("retold_at"))


def _adjust_change_timestamps(existing: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return the existing bars that keep their values but need a new `changed_at` because of a late load.

    If the late load has different values, the load that redelivered the bar changed them back. If it has the same
    values, a change attributed to the redelivery actually happened earlier, in the late load.
    """
    late_bars = superseded.select(
        *BAR_KEY, "run_ts", "retold_at", struct(*OHLCV_COLUMNS).alias("told")
    )
    changed_at = (
        when(expr("changed_at > retold_at"), col("changed_at"))
        .when(col("told") != struct(*OHLCV_COLUMNS), col("retold_at"))
        .when(expr("changed_at = retold_at"), col("run_ts"))
        .otherwise(col("changed_at"))
    )
    bars_to_adjust = existing.join(late_bars, list(BAR_KEY)).filter(
        ~changed_at.eqNullSafe(col("changed_at"))
    )
    return bars_to_adjust.select(
        *BAR_KEY, *OHLCV_COLUMNS, "run_ts", changed_at.alias("changed_at")
    )


def _commit_loads(
    table: Table, runs: Sequence[datetime], loads: DataFrame, updates: DataFrame
) -> None:
    """Record the keys delivered by `loads`, then commit `updates` one run at a time."""
    delivered_keys = loads.filter(is_valid_bar()).select(*BAR_KEY, "run_ts")
    append_keys = partial(
        _told_keys(table).append, delivered_keys, part=lit(format_run_label(runs[-1]))
    )
    updates, _ = run_concurrently(
        table.spark, partial(materialize, _rebalance_by_month(updates)), append_keys
    )
    months_by_run = _months_by_run(updates)
    for run_ts in runs:
        if run_ts in months_by_run:
            _commit_load(
                table,
                updates.filter(col("run_ts") == moment(run_ts)),
                months_by_run[run_ts],
                run_ts,
            )
        else:
            table.record(merge_run_metadata(table, run_ts))


def _apply_pending_loads(
    table: Table,
    loads: DataFrame,
    value_columns: Sequence[str],
    build_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply the pending loads. `build_updates` maps `detect_changed_bars` output to the rows to upsert per `run_ts`."""
    months_by_run = _months_by_run(loads)
    pending_runs = get_pending_runs(table, months_by_run)
    last_applied_run = get_last_applied_run(table) or datetime.min
    for (run_ts,), late_load in iter_run_batches(
        loads, [run for run in pending_runs if run < last_applied_run], 1
    ):
        existing = table.read(months_by_run[run_ts])
        redelivered_keys = materialize(_find_redelivered_keys(table, run_ts))
        updates = build_updates(
            detect_changed_bars(
                existing,
                late_load.join(redelivered_keys, list(BAR_KEY), "left_anti"),
                value_columns,
            )
        )
        if "changed_at" in existing.columns:
            superseded = sound_bars(late_load, [*BAR_KEY, "run_ts"]).join(
                redelivered_keys, list(BAR_KEY)
            )
            updates = updates.unionByName(
                _adjust_change_timestamps(existing, superseded)
            )
        _commit_loads(table, [run_ts], late_load, updates)
    for runs, batch in iter_run_batches(
        loads, [run for run in pending_runs if run >= last_applied_run]
    ):
        existing = table.read(set().union(*(months_by_run[run_ts] for run_ts in runs)))
        _commit_loads(
            table,
            runs,
            batch,
            build_updates(detect_changed_bars(existing, batch, value_columns)),
        )


def upsert_loads(table: Table, raw: DataFrame, loads: DataFrame) -> None:
    """Initialize `table` from `raw` if it does not exist, then upsert each pending load. Rows are never deleted.

    `changed_at` is the timestamp of the last load that inserted or updated a bar, or null if unchanged since `raw`.
    """
    if not table.exists():
        _create_table(
            table,
            sound_bars(raw).withColumn("changed_at", lit(None).cast("timestamp_ntz")),
        )
    _apply_pending_loads(
        table,
        loads,
        OHLCV_COLUMNS,
        lambda changes: changes.withColumn("changed_at", col("run_ts")),
    )


def _series_by_load(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a snapshot of each symbol's bars as of every `load` that changes the symbol.

    Each snapshot starts far enough before the symbol's earliest change to cover the longest lookback window.
    """
    history = existing.select(*BAR_KEY, *_INPUTS).join(
        changes.select("symbol").distinct(), "symbol", "left_semi"
    )
    symbol_window = Window.partitionBy("symbol").orderBy(
        "date", asc_nulls_first("run_ts")
    )
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = changes.unionByName(history, allowMissingColumns=True).withColumns(
        {
            "place": row_number().over(symbol_window),
            "replaced_at": when(
                lead("date").over(symbol_window) == col("date"),
                lead("run_ts").over(symbol_window),
            ),
            "loads": collect_set("run_ts").over(unbounded_window),
        }
    )
    return (
        versions.withColumn(
            "first_change",
            F.min(expr("IF(run_ts IS NULL, NULL, place)")).over(unbounded_window),
        )
        # Look back one extra row to account for the existing bar that the first change may replace.
        .filter(f"place >= first_change - {LOOKBACK_BARS + 1}")
        .withColumn("load", explode("loads"))
        .filter(
            "(run_ts IS NULL OR run_ts <= load) AND (replaced_at IS NULL OR replaced_at > load)"
        )
        .selectExpr(*BAR_KEY, *_INPUTS, "load", "run_ts <=> load AS is_changed")
    )


def affected_indicators(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """For each `run_ts` in `changes`, recompute the indicator rows whose lookback includes one of its changed bars."""
    window = Window.partitionBy("symbol", "load").orderBy("date")
    bars = (
        _series_by_load(existing, changes)
        .withColumn("bar_no", row_number().over(window))
        .withColumn(
            "last_change",
            F.max(expr("IF(is_changed, bar_no, NULL)")).over(cumulative_window(window)),
        )
    )
    affected_rows = with_indicators(bars, window).filter(
        f"bar_no - last_change <= {LOOKBACK_BARS}"
    )
    return affected_rows.selectExpr(*_INDICATORS, "load AS run_ts")


def maintain_indicators(table: Table, raw: DataFrame, loads: DataFrame) -> None:
    """Build `table` from `raw` if it does not exist, then apply each pending load. The result matches a full rebuild."""
    if not table.exists():
        _create_table(
            table,
            with_indicators(sound_bars(raw), daily_series_window()).select(
                *_INDICATORS
            ),
        )
    _apply_pending_loads(
        table,
        loads,
        _INPUTS,
        lambda changes: affected_indicators(table.read(), materialize(changes)),
    )
