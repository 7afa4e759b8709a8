"""Ingest daily bars from landing files: a header line, then one comma-separated bar per line, without quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    convert_timezone,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from candlemill.functions.text import parse_date, parse_number
from candlemill.functions.validity import (
    OHLCV_COLUMNS,
    is_symbol_too_long,
    has_null_ohlcv,
)
from candlemill.operators.series import Series
from candlemill.scratch import cached, materialize
from candlemill.session import run_concurrently
from candlemill.warehouse import QUALITY, RAW, Table, Warehouse

LANDED_PRICES = (RAW, "landed_prices")
REJECTED_LINES = (QUALITY, "rejected_lines")

FIELDS = ("symbol", "date", *OHLCV_COLUMNS)
LINEAGE_COLUMNS = ("file_name", "line_no", "arrived_at")

_PADDING = " \t\r"


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory's text files as one numbered row per line. Large files are read and numbered in parallel."""
    lines = materialize(
        spark.read.text(landing_dir, lineSep="\n").select(
            col("_metadata.file_name").alias("file_name"),
            convert_timezone(
                None, lit("UTC"), "_metadata.file_modification_time"
            ).alias("arrived_at"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line"),
        )
    )
    numbered_lines = Series.measure(lines, ["file_name"], ["block", "row"]).number(
        lines, "line_no"
    )
    return numbered_lines.select(
        "file_name", col("line_no").cast("int"), "arrived_at", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, skipping headers and blanks. Malformed lines get a `reason` and null values."""
    trim_chars = lit(_PADDING)
    raw_fields = {
        name: btrim(get("fields", index), trim_chars)
        for index, name in enumerate(FIELDS)
    }
    parsed_fields = {
        "symbol": raw_fields["symbol"],
        "date": parse_date(raw_fields["date"]),
        **{name: parse_number(raw_fields[name]) for name in OHLCV_COLUMNS},
    }
    reason = (
        when(size("fields") != len(FIELDS), "field_count")
        .when((col("symbol") == "") | is_symbol_too_long(), "symbol")
        .when(col("date").isNull(), "date")
        .when(has_null_ohlcv(), "number")
    )
    value_columns = (
        when(col("reason").isNull(), col(name)).alias(name) for name in FIELDS
    )
    return (
        lines.filter((col("line_no") > 1) & (btrim("line", trim_chars) != ""))
        .withColumn("fields", split("line", ","))
        .withColumns(parsed_fields)
        .withColumn("reason", reason)
        .select(*LINEAGE_COLUMNS, "line", *value_columns, "reason")
    )


def select_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the successfully parsed bars with their lineage columns."""
    return parsed_lines.filter(col("reason").isNull()).select(*FIELDS, *LINEAGE_COLUMNS)


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "line", "reason"
    )


def _append_new_files(table: Table, df: DataFrame) -> None:
    if table.exists():
        df = df.join(
            materialize(table.read().select("file_name").distinct()),
            "file_name",
            "left_anti",
        )
        df = df.select(*table.read().columns)
    table.append(df)


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid lines to the raw layer and rejected lines to the quarantine table.

    Each table skips the files it already contains, so the load is idempotent even if the previous
    run failed after writing only one of the two tables.
    """
    with cached(parse_lines(lines)) as parsed_lines:
        run_concurrently(
            warehouse.spark,
            lambda: _append_new_files(
                warehouse.table(*LANDED_PRICES), select_valid_lines(parsed_lines)
            ),
            lambda: _append_new_files(
                warehouse.table(*REJECTED_LINES), select_rejected_lines(parsed_lines)
            ),
        )
