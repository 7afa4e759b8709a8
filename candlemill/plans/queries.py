"""Entry points for running the daily jobs on a data directory."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.models.analytics import MODELS
from candlemill.models.staging import RAW_PRICES
from candlemill.plans.daily_load import get_latest_run, run_daily_load
from candlemill.plans.daily_runs import run_pending_loads
from candlemill.plans.daily_transform import (
    register_inputs,
    run_daily_transform,
    run_load_and_transform,
)
from candlemill.plans.intraday_load import read_published_bars, run_intraday_load
from candlemill.plans.manifest import build_run_manifest
from candlemill.plans.relocation import CopySpec, copy_tables
from candlemill.sources.tables import read_table, table_path
from candlemill.warehouse import ANALYTICS, Warehouse

log = logging.getLogger(__name__)

REQUESTED_LAYERS = MappingProxyType(
    {"raw_prices": None, "price_versions": " snapshots ", "minute_bars": "intraday"}
)


def load_raw_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the daily load: parse the replies of a run (the latest by default) and overwrite the raw price table."""
    warehouse = Warehouse(spark, location)
    requests = read_table(spark, data_dir, "load_requests")
    replies = read_table(spark, data_dir, "vendor_replies")
    run_daily_load(warehouse, requests, replies, run_ts)
    return warehouse.table(*RAW_PRICES).read()


def load_intraday_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the intraday load: publish a run's timestamped 1m, 5m and 1h bars and their daily rollups."""
    warehouse = Warehouse(spark, location)
    requests, replies = (
        read_table(spark, data_dir, name)
        for name in ("intraday_requests", "intraday_replies")
    )
    run_intraday_load(warehouse, requests, replies, run_ts)
    return read_published_bars(warehouse)


def daily_transform_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = defaults.RUN_TS,
    location: str | None = None,
    models: Collection[str] = tuple(MODELS),
) -> DataFrame:
    """Run the daily transform (staging, indicator tables, history tables and tests) and return the manifest."""
    warehouse = Warehouse(spark, location)
    register_inputs(warehouse, data_dir, run_ts)
    run_daily_transform(warehouse, run_ts, models)
    return build_run_manifest(warehouse, run_ts)


def load_and_transform_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the daily load and transform as a resumable pipeline and return the published indicator table."""
    warehouse = Warehouse(spark, location)
    requests = read_table(spark, data_dir, "load_requests")
    replies = read_table(spark, data_dir, "vendor_replies")
    run_load_and_transform(
        warehouse, requests, replies, run_ts or get_latest_run(requests).run_ts
    )
    return warehouse.table(ANALYTICS, "technical_indicators").read()


def consecutive_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    layer: str = ANALYTICS,
    location: str | None = None,
) -> DataFrame:
    """Run the daily transform for each load in order and return each run's latest signals and history statistics."""
    return run_pending_loads(
        Warehouse(spark, location), read_table(spark, data_dir, "price_loads"), layer
    )


def copy_layer_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    layers: Mapping[str, str | None] = REQUESTED_LAYERS,
    location: str | None = None,
) -> DataFrame:
    """Copy stored tables to their target layers, creating any missing layers, and verify the copies."""
    warehouse = Warehouse(spark, location)
    specs = [
        CopySpec(spark.read.parquet(table_path(data_dir, name)), name, layer)
        for name, layer in layers.items()
    ]
    report = copy_tables(warehouse, specs)
    log.info("layers and their tables: %s", warehouse.listing())
    return report
