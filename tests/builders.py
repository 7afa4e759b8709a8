"""Builders for small test tables. All symbols and prices are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.session import create_local_dataframe
from candlemill.sources.tables import SCHEMAS, get_schema, table_path

NAN, INF = float("nan"), float("inf")
FIELDS = ("Open", "High", "Low", "Close", "Volume")


def day(day_offset: int) -> date:
    """Return the date `day_offset` days after Monday, 6 January 2025."""
    return date(2025, 1, 6) + timedelta(days=day_offset)


def at(
    day_offset: int, hour: int = 18, minute: int = 30, second: float = 0
) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time()) + timedelta(
        hours=hour, minutes=minute, seconds=second
    )


def make_bar(
    symbol: str | None, day_offset: int, close: float, **overrides: float | date | None
) -> tuple:
    """Build a raw price row with all OHLC prices set to `close`, then apply `overrides`."""
    defaults = {
        "date": day(day_offset),
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": 100.0,
    }
    return symbol, *{**defaults, **overrides}.values()


def series(symbol: str | None, closes: Iterable[float]) -> list[tuple]:
    return [
        make_bar(symbol, day_offset, float(close))
        for day_offset, close in enumerate(closes)
    ]


def make_price_loads(rows_by_day: Mapping[int, Iterable[tuple]]) -> list[tuple]:
    """Build `price_loads` rows, with one evening load per day offset."""
    return [
        (at(day_offset), *row)
        for day_offset, rows in rows_by_day.items()
        for row in rows
    ]


def version(
    scd_id: str, row: tuple, valid_from: datetime, valid_to: datetime | None = None
) -> tuple:
    return scd_id, *row, valid_from, valid_from, valid_to


def make_reply(
    reply_id: int,
    symbol: str,
    closes: Sequence[float | None] = (),
    *,
    request_id: int = 1,
    attempt: int = 1,
    error: str | None = None,
) -> tuple:
    """Build a vendor reply with a single-level header and one row per close, or an error reply if `error` is set."""
    header = [(None, field) for field in FIELDS]
    rows = [
        (day(day_offset).isoformat(), [close] * 4 + [100.0])
        for day_offset, close in enumerate(closes)
    ]
    return (
        reply_id,
        request_id,
        symbol,
        attempt,
        at(0),
        error,
        *((None, None) if error else (header, rows)),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(get_schema(table_name))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `folder` as Parquet. Tables not given in `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(str(folder), name)
        )
    return str(folder)


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("symbol", "date")
) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as a list of tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
