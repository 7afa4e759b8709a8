"""Daily run manifest: summary statistics for each table, read back from storage."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from candlemill.history.snapshots import PRICE_HISTORY, SIGNAL_HISTORY
from candlemill.models.analytics import MODELS
from candlemill.models.staging import RAW_PRICES, STAGED_PRICES
from candlemill.operators.versions import is_open
from candlemill.quality.checks import failures_by_label
from candlemill.quality.price_tests import RAW_ROWS, STAGED_ROWS, read_test_results
from candlemill.session import create_local_dataframe
from candlemill.warehouse import ANALYTICS, SNAPSHOTS, Warehouse

TABLES = (
    RAW_PRICES,
    STAGED_PRICES,
    *((ANALYTICS, name) for name in MODELS),
    PRICE_HISTORY,
    SIGNAL_HISTORY,
)

_TEST_SUBJECT_NAMES = {RAW_PRICES: RAW_ROWS.name, STAGED_PRICES: STAGED_ROWS.name}


def build_run_manifest(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Return each published table's date range and its counts of rows, symbols, open versions and failed tests."""
    published = [
        (layer, name) for layer, name in TABLES if warehouse.table(layer, name).exists()
    ]
    failed_subjects = [
        table for table, _, _ in failures_by_label(read_test_results(warehouse, run_ts))
    ]
    tables = create_local_dataframe(
        warehouse.spark,
        [
            (name, layer, failed_subjects.count(_TEST_SUBJECT_NAMES.get((layer, name))))
            for layer, name in published
        ],
        "table_name string, layer string, failed_tests int",
    )

    def read_tagged_rows(layer: str, name: str) -> DataFrame:
        is_current = is_open() if layer == SNAPSHOTS else lit(False)
        df = warehouse.table(layer, name).read()
        return df.select(
            lit(name).alias("table_name"), "symbol", "date", is_current.alias("is_open")
        )

    table_stats = (
        reduce(
            DataFrame.union,
            (read_tagged_rows(layer, name) for layer, name in published),
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if("is_open").alias("open_versions"),
        )
    )
    return (
        tables.join(table_stats, "table_name", "left")
        .fillna(0)
        .withColumn(
            "open_versions", when(col("layer") == SNAPSHOTS, col("open_versions"))
        )
        .select("table_name", "layer", *table_stats.columns[1:], "failed_tests")
    )
