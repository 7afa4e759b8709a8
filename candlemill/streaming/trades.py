"""Live bars and sliding-window volume-weighted average price (VWAP) from the trade feed.

Lateness is determined by each trade's own event and arrival times, so results are independent of file order and
batch boundaries. With a watermark on `ts`, one bad timestamp could make every subsequent trade late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import day_of, duration_sql, time_bucket_start
from candlemill.operators import candles
from candlemill.streaming.parts import get_partition_scope_by_time
from candlemill.streaming.redeliveries import create_deduplicating_writer
from candlemill.streaming.sinks import Batch
from candlemill.warehouse import ANALYTICS, QUALITY, RAW, Warehouse

LIVE_BARS = (RAW, "live_trade_bars")
LATE_TRADES = (QUALITY, "late_trades")
SLIDING_VWAP = (ANALYTICS, "sliding_vwap")

ALLOWED_DELAY = timedelta(minutes=10)
VWAP_SPAN = timedelta(minutes=15)
VWAP_STEP = timedelta(minutes=5)


def is_on_time() -> Column:
    """Return a predicate matching rows that arrived no later than `ALLOWED_DELAY` after their event time."""
    return expr(f"received_at <= ts + {duration_sql(ALLOWED_DELAY)}")


def _merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    bars = partial_bars.groupBy("bar_start", "symbol").agg(
        *candles.combined_aggregates()
    )
    return bars.select(
        "symbol",
        "bar_start",
        *candles.bar_values(),
        "trade_count",
        "qty",
        "turnover",
        "first",
        "last",
    )


def trade_bars(trades: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain one-minute bars, including incomplete ones. Each valid trade is aggregated or quarantined as late."""
    bar_columns = (
        "symbol",
        time_bucket_start("ts", candles.MINUTE).alias("bar_start"),
        *candles.single_trade_totals(),
    )
    bars_table = warehouse.table(*LIVE_BARS)
    late_trades_table = warehouse.table(*LATE_TRADES)

    def update_bars(batch: Batch) -> None:
        on_time = batch.rows.filter(is_on_time())
        batch.merge(
            bars_table,
            on_time.select(*bar_columns),
            _merge_partial_bars,
            get_partition_scope_by_time(on_time, "bar_start"),
        )

    def quarantine_late_trades(batch: Batch) -> None:
        batch.append(
            late_trades_table, batch.rows.filter(~is_on_time()), day_of("received_at")
        )

    return create_deduplicating_writer(
        trades,
        warehouse,
        "trade_bars",
        update_bars,
        quarantine_late_trades,
        forgets=True,
    )


def _merge_partial_vwap_windows(partial_spans: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("trade_count", "total_qty", "turnover")
    )
    windows = partial_spans.groupBy("symbol", "span_start").agg(*sums)
    return windows.selectExpr(
        "*",
        f"span_start + {duration_sql(VWAP_SPAN)} AS span_end",
        "turnover / total_qty AS vwap",
    )


def sliding_vwap(trades: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each symbol's VWAP over sliding windows.

    Trades are pre-aggregated per slide interval, and only those sums are exploded into the windows that contain it.
    """
    window_starts = [
        f"step - {duration_sql(offset * VWAP_STEP)}"
        for offset in range(VWAP_SPAN // VWAP_STEP)
    ]

    def write_batch(batch: Batch) -> None:
        partial_windows = (
            batch.rows.groupBy(
                "symbol", time_bucket_start("ts", VWAP_STEP.seconds).alias("step")
            )
            .agg(
                count("*").alias("trade_count"),
                F.sum("qty").alias("total_qty"),
                F.sum(expr("price * qty")).alias("turnover"),
            )
            .withColumn("span_start", explode(array(*map(expr, window_starts))))
            .drop("step")
        )
        scope = get_partition_scope_by_time(
            batch.rows, "span_start", earlier_by=VWAP_SPAN
        )
        batch.merge(
            warehouse.table(*SLIDING_VWAP),
            partial_windows,
            _merge_partial_vwap_windows,
            scope,
        )

    return create_deduplicating_writer(
        trades.filter(is_on_time()),
        warehouse,
        "sliding_vwap",
        write_batch,
        forgets=True,
    )
