"""Copy tables to their target layers and verify the copies."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from candlemill.session import run_concurrently, create_local_dataframe
from candlemill.warehouse import MissingTableError, Warehouse

_REPORT_SCHEMA = "table_name string, layer string, row_count bigint, column_count int, symbol_count bigint, rows_differing bigint"


class CopySpec(NamedTuple):
    """A request to write `source` as table `name` in `layer`. A `layer` of None selects the default layer."""

    source: DataFrame
    name: str
    layer: str | None


def _summarize_table(df: DataFrame) -> Row:
    """Return the row count, symbol count and an order-independent checksum. Only one row per symbol is shuffled."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    symbol_col = (
        "symbol" if "symbol" in df.columns else lit(None).cast("string").alias("symbol")
    )
    by_symbol = df.groupBy(symbol_col).agg(
        count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    )
    return by_symbol.selectExpr(
        "coalesce(sum(rows), 0) AS rows", "count(symbol) AS symbols", "sum(checksum)"
    ).first()


def count_differing_rows(source: DataFrame, copy: DataFrame) -> int:
    """Count the rows in the symmetric difference of the two tables, including duplicates."""
    combined = source.withColumn("_side", lit(1)).unionByName(
        copy.withColumn("_side", lit(-1))
    )
    count_diffs = combined.groupBy(*source.columns).agg(
        F.sum("_side").alias("_balance")
    )
    return count_diffs.selectExpr("coalesce(sum(abs(_balance)), 0)").first()[0]


def _copy_table(warehouse: Warehouse, copy: CopySpec) -> tuple:
    layer = warehouse.create_layer(copy.layer)
    published = warehouse.publish(layer, copy.name, copy.source)
    summary = _summarize_table(published)
    rows_differing = (
        0
        if summary == _summarize_table(copy.source)
        else count_differing_rows(copy.source, published)
    )
    return (
        copy.name,
        layer,
        summary.rows,
        len(published.columns),
        summary.symbols,
        rows_differing,
    )


def copy_tables(warehouse: Warehouse, specs: Sequence[CopySpec]) -> DataFrame:
    """Write or overwrite each copy, then read it back and report how it compares with the unmodified source.

    The row-level comparison requires a shuffle, so it runs only if the checksums differ.
    """
    reports = run_concurrently(
        warehouse.spark, *(partial(_copy_table, warehouse, spec) for spec in specs)
    )
    return create_local_dataframe(warehouse.spark, reports, _REPORT_SCHEMA)


def copy_layer(warehouse: Warehouse, source: str, target: str | None) -> DataFrame:
    """Copy every table from the `source` layer to the `target` layer and return the `copy_tables` report."""
    specs = [
        CopySpec(warehouse.table(source, name).read(), name, target)
        for name in warehouse.tables(source)
    ]
    if not specs:
        raise MissingTableError(f"the layer {source} has no tables")
    return copy_tables(warehouse, specs)
