"""Daily load job: rebuild the raw price table from the source's replies."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bitwise_not,
    col,
    count,
    expr,
    max_by,
    struct,
)

from candlemill.functions.times import moment
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.models.staging import BAR_KEY, RAW_PRICES
from candlemill.operators.candles import INTRADAY_INTERVALS
from candlemill.scratch import materialize
from candlemill.session import run_concurrently, observe_aggregates
from candlemill.sources.live import PriceSource, fetch_replies
from candlemill.sources.replies import request_outcomes, parse_daily_bars
from candlemill.sources.requests import explode_symbols
from candlemill.warehouse import QUALITY, EmptyBatchError, Warehouse

REJECTED_ROWS = (QUALITY, "rejected_rows")
LOAD_SUMMARY = (QUALITY, "load_summary")

# Either a table of stored replies or a live source to query.
Source = DataFrame | PriceSource


class WrongIntervalError(ValueError):
    """Raised when the daily load receives a request for intraday bars."""


class Run(NamedTuple):
    """A loader run and its request ID range."""

    run_ts: datetime
    first_request: int
    last_request: int


def get_latest_run(requests: DataFrame) -> Run:
    """Return the latest run found in `requests`, using a single pass."""
    min_request_id = max_by("request_id", struct("run_ts", bitwise_not("request_id")))
    run = Run(
        *observe_aggregates(
            requests,
            F.max("run_ts"),
            min_request_id,
            max_by("request_id", struct("run_ts", "request_id")),
        )
    )
    if run.run_ts is None:
        raise EmptyBatchError("there are no load requests")
    return run


def reject_intraday_requests(requests: DataFrame) -> None:
    """Raise `WrongIntervalError` for intraday requests, whose bars would look like daily bars once truncated to a date."""
    if request := requests.filter(
        col("bar_interval").isin(*INTRADAY_INTERVALS)
    ).first():
        raise WrongIntervalError(
            f"request {request.request_id} wants {request.bar_interval} bars; load it as intraday"
        )


def get_outcomes_and_replies(
    requests: DataFrame, source: Source, run_ts: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Return a run's per-symbol outcomes and the replies to load, with their bar interval. Defaults to the latest run."""
    run = get_latest_run(
        requests.filter(col("run_ts") == moment(run_ts)) if run_ts else requests
    )
    requests = requests.filter(col("run_ts") == moment(run.run_ts))
    if isinstance(source, DataFrame):
        # Filter on the request ID range so the scan can skip files from other runs.
        replies = source.filter(
            col("request_id").between(run.first_request, run.last_request)
        )
    else:
        replies = fetch_replies(requests, source)
    outcomes = materialize(request_outcomes(explode_symbols(requests), replies))
    return outcomes, replies.join(
        outcomes.select("reply_id", "bar_interval"), "reply_id"
    )


def _build_load_summary(outcomes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Summarize each requested symbol with its outcome and its quarantined and loaded row counts."""
    keys = ("request_id", "symbol")
    outcome_cols = (
        any_value(name, True).alias(name)
        for name in outcomes.columns
        if name not in keys
    )
    combined = outcomes.unionByName(
        rejected.select(*keys, "reason"), allowMissingColumns=True
    )
    summary = combined.groupBy(*keys).agg(
        *outcome_cols, count("reason").alias("rows_quarantined")
    )
    return summary.withColumn(
        "rows_loaded", expr("greatest(rows_delivered - rows_quarantined, 0)")
    )


def run_daily_load(
    warehouse: Warehouse,
    requests: DataFrame,
    source: Source,
    run_ts: datetime | None = None,
) -> None:
    """Atomically replace the raw table with a run's daily bars. Defaults to the latest run.

    Symbols without a usable reply are skipped. Rows that fail type conversion are quarantined while the
    symbol's other rows are loaded. If no valid rows remain, the existing table is kept and `EmptyBatchError`
    is raised; the quarantine and summary tables are still written for diagnosis. Use `run_intraday_load`
    for intraday bars.
    """
    if not isinstance(source, DataFrame):
        reject_intraday_requests(requests)
    outcomes, replies = get_outcomes_and_replies(requests, source, run_ts)
    bars = parse_daily_bars(replies)

    def write_quality_tables() -> None:
        rejected = warehouse.publish(*REJECTED_ROWS, bars.filter("reason IS NOT NULL"))
        warehouse.table(*LOAD_SUMMARY).replace(_build_load_summary(outcomes, rejected))

    valid_bars = bars.filter("reason IS NULL").select(*BAR_KEY, *OHLCV_COLUMNS)
    run_concurrently(
        warehouse.spark,
        write_quality_tables,
        lambda: warehouse.table(*RAW_PRICES).replace(valid_bars, allow_empty=False),
    )
