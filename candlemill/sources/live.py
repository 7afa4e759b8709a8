"""Fetch prices from a live source on the executors.

The source is a caller-supplied function, so any vendor client can be used. Replies are returned
in the schema of the `vendor_replies` table, ready for the daily load.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from pkgutil import resolve_name
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.functions.times import day_of
from candlemill.scratch import materialize
from candlemill.sources.replies import MAX_ATTEMPTS, parse_daily_bars
from candlemill.sources.requests import explode_symbols
from candlemill.sources.tables import get_schema

# Called with symbol, period and interval. Returns a time-indexed pandas DataFrame whose columns are fields or
# (ticker, field) pairs. An empty DataFrame means there is no data; an exception means the call failed.
PriceSource = Callable[..., pd.DataFrame]

# Deduplication key for source calls. Requests with the same key share a single call.
FETCH_KEY = ("run_ts", "symbol", "time_period", "bar_interval")

# Delay before the first retry; it doubles with each subsequent retry.
INITIAL_BACKOFF_SECONDS = 2.0

_FETCHES_PER_BATCH = 256

# Number of fetches a task attempts before retrying the failures. This bounds its memory usage.
_FETCHES_PER_RETRY_GROUP = 4_096


@dataclass(frozen=True)
class CsvEndpoint:
    """A price source that reads CSV from a URL, expecting a header line and the timestamp in the first column.

    `url` is a template with the placeholders `{symbol}`, `{period}` and `{interval}`.
    """

    url: str
    timeout: float = 30.0

    def __call__(self, symbol: str, period: str, interval: str) -> pd.DataFrame:
        url_params = {"symbol": symbol, "period": period, "interval": interval}
        url = self.url.format(
            **{name: quote(value, safe="") for name, value in url_params.items()}
        )
        with urlopen(url, timeout=self.timeout) as response:
            try:
                return pd.read_csv(response, index_col=0, float_precision="round_trip")
            except pd.errors.EmptyDataError:
                return pd.DataFrame()


def named_source(name: str) -> PriceSource:
    """Resolve a price source from a `CsvEndpoint` URL or a `module:function` reference."""
    return CsvEndpoint(name) if "://" in name else resolve_name(name)


def _frame_to_reply(frame: pd.DataFrame) -> dict[str, Any]:
    """Convert a pandas DataFrame to a reply's header and rows. None is preserved as null, distinct from NaN."""
    header = (
        column if isinstance(column, tuple) else (None, column)
        for column in frame.columns
    )
    cells = np.where(
        frame.map(lambda cell: cell is None), None, frame.to_numpy(dtype=float)
    )
    rows = zip(frame.index, cells.tolist(), strict=True)
    return {
        "frame_header": [
            {"ticker": ticker, "field": str(field)} for ticker, field in header
        ],
        "frame_rows": [
            {"index_text": str(index), "cells": cells} for index, cells in rows
        ],
    }


def _fetch_once(
    source: PriceSource, attempt: int, call: dict[str, Any]
) -> dict[str, Any]:
    """Call the source once. Exceptions are recorded in the reply so that one symbol cannot fail the load."""
    fetch_key = call["order"]
    source_kwargs = {name: value for name, value in call.items() if name != "order"}
    try:
        reply = _frame_to_reply(
            source(
                fetch_key["symbol"],
                fetch_key["time_period"],
                fetch_key["bar_interval"],
                **source_kwargs,
            )
        )
    except Exception as error:
        reply = {"error_text": f"{type(error).__name__}: {error}"}
    return {
        "order": fetch_key,
        "attempt": attempt,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        **reply,
    }


def _fetch_with_retries(
    source: PriceSource,
    calls: Iterable[dict],
    pool: Executor,
    attempts: int,
    initial_backoff: float,
) -> Iterator[list]:
    """Yield replies in batches, retrying failed calls with exponential backoff for up to `attempts` total attempts."""
    for attempt in range(1, attempts + 1):
        failed_calls = []
        for batch in batched(calls, _FETCHES_PER_BATCH):
            replies = list(pool.map(partial(_fetch_once, source, attempt), batch))
            failed_calls += [
                call
                for call, reply in zip(batch, replies, strict=True)
                if "error_text" in reply
            ]
            yield replies
        if not failed_calls or attempt == attempts:
            return
        time.sleep(initial_backoff * 2 ** (attempt - 1))
        calls = failed_calls


def fetch_replies(
    requests: DataFrame,
    source: PriceSource,
    *,
    arguments: DataFrame | None = None,
    attempts: int = MAX_ATTEMPTS,
    first_wait: float = INITIAL_BACKOFF_SECONDS,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Fetch every requested symbol from `source` and return one row per request, symbol and attempt.

    Calls are deduplicated on `FETCH_KEY`, so overlapping requests in a run share one fetch. A task retries
    its failed calls together after a shared backoff; empty replies are not retried. At most
    `tasks * connections_per_task` calls run concurrently. Replies are materialized before they are
    returned, so later actions never call the source again.

    `arguments` is a lookup table keyed by a subset of the `FETCH_KEY` columns, e.g. each symbol's exchange. Its
    other columns are passed to the source as keyword arguments, set to None when no row matches.
    """
    reply_schema = get_schema("vendor_replies")
    requested_symbols = explode_symbols(requests).select(
        "request_id", "symbol", "run_ts", struct(*FETCH_KEY).alias("order")
    )
    calls_df = requested_symbols.select("order").distinct()
    if arguments is not None:
        join_keys = [name for name in FETCH_KEY if name in arguments.columns]
        calls_df = calls_df.join(
            arguments, [expr(f"order.{name} <=> {name}") for name in join_keys], "left"
        ).drop(*join_keys)
    result_columns = (
        "attempt",
        "fetched_at",
        "error_text",
        "frame_header",
        "frame_rows",
    )
    result_schema = StructType(
        [
            requested_symbols.schema["order"],
            *(reply_schema[name] for name in result_columns),
        ]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = (call for batch in batches for call in batch.to_struct_array())
        with ThreadPoolExecutor(connections_per_task) as pool:
            for retry_group in batched(calls, _FETCHES_PER_RETRY_GROUP):
                for results in _fetch_with_retries(
                    source,
                    (call.as_py() for call in retry_group),
                    pool,
                    attempts,
                    first_wait,
                ):
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    results_df = calls_df.repartition(tasks, "order").mapInArrow(
        fetch_partition, result_schema
    )
    replies = requested_symbols.join(results_df, "order").withColumn(
        "reply_id", monotonically_increasing_id()
    )
    return materialize(replies.select(*reply_schema.names, "run_ts"))


def fetch_bars(requests: DataFrame, source: PriceSource, **options: Any) -> DataFrame:
    """Fetch and parse the daily bars for each request using `fetch_replies`. Symbols without data have no rows.

    `reason` is set on rows that cannot be parsed or are dated after their run, e.g. when a past run is refetched.
    """
    bars = parse_daily_bars(
        fetch_replies(requests, source, **options).where("error_text IS NULL")
    )
    return bars.withColumn(
        "reason", coalesce("reason", when(col("date") > day_of("run_ts"), "after_run"))
    )
