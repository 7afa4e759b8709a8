"""Tracking of the loads applied to each table, which makes jobs resumable and reruns idempotent."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.times import moment
from candlemill.warehouse.table import CommitMetadata, Table

# A backlog is processed in batches of this many loads, with a single pass over the data per batch.
LOADS_PER_PASS = 32

_APPLIED_RUNS_KEY = "applied_runs"


class LateLoadError(ValueError):
    """Raised when a load is older than one already applied and the table does not accept out-of-order loads."""


def format_run_label(run_ts: datetime) -> str:
    """Format a run timestamp as a path-safe label that sorts chronologically."""
    return f"{run_ts:%Y%m%dT%H%M%S%f}"


def applied_runs(table: Table) -> list[datetime]:
    """Return the runs already applied to the table, oldest first."""
    return [
        datetime.fromisoformat(iso_ts) for iso_ts in table.mark(_APPLIED_RUNS_KEY, [])
    ]


def get_last_applied_run(table: Table) -> datetime | None:
    """Return the latest run applied to the table, if any."""
    return max(applied_runs(table), default=None)


def build_run_metadata(runs: Iterable[datetime]) -> CommitMetadata:
    """Build commit metadata that records exactly `runs` as applied."""
    return {_APPLIED_RUNS_KEY: [run.isoformat() for run in sorted(set(runs))]}


def merge_run_metadata(table: Table, *runs: datetime) -> CommitMetadata:
    """Build metadata that adds `runs` to the table's applied runs, to be committed with their rows."""
    return build_run_metadata([*applied_runs(table), *runs])


def get_pending_runs(table: Table, runs: Iterable[datetime]) -> list[datetime]:
    """Return the `runs` not yet applied to the table, oldest first. Some may predate runs already applied."""
    return sorted(set(runs) - set(applied_runs(table)))


def get_pending_runs_strict(table: Table, runs: Iterable[datetime]) -> list[datetime]:
    """Like `get_pending_runs`, but raise `LateLoadError` on a late run. For tables that keep point-in-time history."""
    pending = get_pending_runs(table, runs)
    last_applied = get_last_applied_run(table)
    if pending and last_applied and pending[0] < last_applied:
        raise LateLoadError(
            f"{table.path} has taken in the run of {last_applied}; the run of {pending[0]} comes too late"
        )
    return pending


def get_run_timestamps(loads: DataFrame) -> list[datetime]:
    """Return the distinct `run_ts` values in `loads`, oldest first. Collects one value per run, regardless of size."""
    return sorted(row.run_ts for row in loads.select("run_ts").distinct().collect())


def iter_run_batches(
    loads: DataFrame, runs: Sequence[datetime], batch_size: int = LOADS_PER_PASS
) -> Iterator[tuple[Sequence[datetime], DataFrame]]:
    """Yield batches of at most `batch_size` runs, each with its rows from `loads`. `runs` must be sorted ascending."""
    for start in range(0, len(runs), batch_size):
        batch_runs = runs[start : start + batch_size]
        yield batch_runs, loads.filter(
            col("run_ts").between(moment(batch_runs[0]), moment(batch_runs[-1]))
        )
