"""A live table of each symbol's latest trade and its running bar for that day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.numbers import percent_change
from candlemill.functions.times import day_of
from candlemill.operators import candles
from candlemill.operators.dedupe import deduplicate_by_rank
from candlemill.streaming.redeliveries import create_deduplicating_writer
from candlemill.streaming.sinks import Batch
from candlemill.warehouse import ANALYTICS, Warehouse

LATEST_QUOTES = (ANALYTICS, "latest_quotes")


def quote_columns() -> dict[str, Column]:
    """Return the expressions that derive the quote columns from daily aggregates."""
    return {
        "last_trade_id": col("last.trade_id"),
        "last_ts": col("last.ts"),
        "last_price": col("last.price"),
        "day_open": col("first.price"),
        "day_high": col("high"),
        "day_low": col("low"),
        "day_qty": col("qty"),
        "day_return_pct": percent_change("last.price", "first.price"),
    }


def _get_latest_daily_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial daily bars (at most two per symbol and day) and return the latest bar for each symbol."""
    daily_bars = (
        partial_bars.repartition("symbol")
        .groupBy("symbol", "day")
        .agg(*candles.combined_aggregates())
    )
    return deduplicate_by_rank(daily_bars, ["symbol"], ["day"]).withColumns(
        quote_columns()
    )


def latest_quotes(trades: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update the quotes after every batch. Trades may arrive in any order, with no lateness limit."""
    quotes_table = warehouse.table(*LATEST_QUOTES)

    def write_batch(batch: Batch) -> None:
        if not batch.is_new_to(quotes_table):
            return
        partial_bars = batch.rows.groupBy("symbol", day_of("ts").alias("day")).agg(
            *candles.trade_aggregates()
        )
        if quotes_table.exists():
            partial_bars = (
                quotes_table.read().select(*partial_bars.columns).union(partial_bars)
            )
        quotes_table.replace(_get_latest_daily_bars(partial_bars), marks=batch.marks)

    return create_deduplicating_writer(trades, warehouse, "latest_quotes", write_batch)
