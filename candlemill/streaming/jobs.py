"""Registry of streaming jobs, each reading its input table as a file stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.sources.tables import read_table, stream_table
from candlemill.streaming import alerts, landing, minute_bars, quotes, trades
from candlemill.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that reads the input table `feed` and produces the warehouse table `result`.

    A job with `needs_order` sorts each batch by arrival time. It always processes a backlog as a single batch, since
    files may overlap in time. Other jobs produce the same result regardless of input order and batch boundaries.
    """

    feed: str
    writer: Callable[..., DataStreamWriter]
    result: tuple[str, str]
    needs_calendar: bool = False
    needs_order: bool = False

    def start(
        self,
        warehouse: Warehouse,
        data_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the feed's Parquet files. Without `trigger_interval`, stop once caught up.

        With `max_batch_bytes`, a backlog is committed in multiple batches, so an interruption loses less work.
        """
        spark = warehouse.spark
        stream = stream_table(
            spark, data_dir, self.feed, None if self.needs_order else max_batch_bytes
        )
        calendar_args = (
            [read_table(spark, data_dir, "trading_days")] if self.needs_calendar else []
        )
        writer = self.writer(stream, warehouse, *calendar_args)
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(
        self, warehouse: Warehouse, data_dir: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Process all currently available feed files and return the result table."""
        self.start(
            warehouse, data_dir, max_batch_bytes=max_batch_bytes
        ).awaitTermination()
        return warehouse.table(*self.result).read()


JOBS = {
    "trade_bars": StreamingJob("trades", trades.trade_bars, trades.LIVE_BARS),
    "sliding_vwap": StreamingJob("trades", trades.sliding_vwap, trades.SLIDING_VWAP),
    "latest_quotes": StreamingJob("trades", quotes.latest_quotes, quotes.LATEST_QUOTES),
    "landing_upsert": StreamingJob(
        "landing_lines", landing.landing_upsert, landing.LIVE_PRICES
    ),
    "bar_history": StreamingJob(
        "minute_bars", minute_bars.bar_history, minute_bars.MINUTE_BAR_HISTORY
    ),
    "rsi_alerts": StreamingJob(
        "minute_bars", alerts.rsi_alerts, alerts.RSI_ALERTS, needs_order=True
    ),
    "feed_gaps": StreamingJob(
        "minute_bars", minute_bars.feed_gaps, minute_bars.FEED_GAPS, needs_calendar=True
    ),
}
