"""Build the three tables of the analytics layer."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from candlemill.functions.validity import passes_staging
from candlemill.models.indicators import (
    daily_indicators,
    indicator_model,
    indicator_model_from_tables,
    moving_average_model,
    rsi_model,
)
from candlemill.models.staging import (
    BAR_KEY,
    deduplicate_bars,
    range_partitioned_staged_bars,
)
from candlemill.scratch import cached
from candlemill.session import run_concurrently, observe_aggregates
from candlemill.warehouse import ANALYTICS, Warehouse

MODELS = {
    "moving_averages": moving_average_model,
    "rsi_signals": rsi_model,
    "technical_indicators": indicator_model,
}

# The bar columns that each narrow table's indicators depend on.
_NARROW_INPUTS = {"moving_averages": ("close", "volume"), "rsi_signals": ("close",)}


def check_model_names(models: Collection[str]) -> None:
    """Raise `ValueError` if any name is not in `MODELS`."""
    if unknown := sorted(set(models) - set(MODELS)):
        raise ValueError(f"unknown models {unknown}; choose from {list(MODELS)}")


def build_models(
    warehouse: Warehouse,
    raw: DataFrame,
    run_ts: datetime,
    models: Collection[str] = MODELS,
) -> None:
    """Atomically overwrite each selected table, sorted by symbol and date.

    The shuffle and window computations run once, regardless of how many models are selected.
    """
    check_model_names(models)
    indicators = daily_indicators(range_partitioned_staged_bars(raw))

    def build_model(name: str) -> None:
        warehouse.table(ANALYTICS, name).replace(
            MODELS[name](indicators, run_ts).sortWithinPartitions(*BAR_KEY)
        )

    with cached(indicators) if len(models) > 1 else nullcontext():
        run_concurrently(
            warehouse.spark, *(partial(build_model, name) for name in set(models))
        )


def _checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the bar key and `columns` that is independent of row order."""
    return F.sum(xxhash64(*BAR_KEY, *columns).cast("decimal(20,0)"))


def find_stale_models(warehouse: Warehouse, bars: DataFrame) -> list[str]:
    """Return the names of the narrow tables that are missing or were built from different bars.

    Each table stores its indicators' input columns, so it is up to date if and only if they match `bars`.
    """
    tables = {
        name: table
        for name in _NARROW_INPUTS
        if (table := warehouse.table(ANALYTICS, name)).exists()
    }
    checksums = {name: _checksum(_NARROW_INPUTS[name]) for name in tables}
    expected = dict(
        zip(
            tables,
            observe_aggregates(bars, *checksums.values()) if tables else [],
            strict=True,
        )
    )
    up_to_date = {
        name
        for name, table in tables.items()
        if observe_aggregates(table.read(), checksums[name]) == [expected[name]]
    }
    return [name for name in _NARROW_INPUTS if name not in up_to_date]


def join_models(warehouse: Warehouse, raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Join the stored moving-average and RSI tables into the wide model, rebuilding them first if stale."""
    bars = deduplicate_bars(raw.filter(passes_staging()))
    if stale_models := find_stale_models(warehouse, bars):
        build_models(warehouse, raw, run_ts, stale_models)
    averages, rsi = (warehouse.table(ANALYTICS, name).read() for name in _NARROW_INPUTS)
    return indicator_model_from_tables(bars, averages, rsi, run_ts)
