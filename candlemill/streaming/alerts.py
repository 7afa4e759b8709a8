"""Live alerts when a symbol's RSI on one-minute bars changes zone.

State is stored as a table of each symbol's last 15 bars. Each batch extends it using ordinary window functions, so a
skewed symbol can be split across tasks, which a per-key stateful function could not do.

Rows may be in any order within a batch. A row that sorts before a bar from an earlier batch would change alerts that
were already emitted, so the job raises `FeedOrderError` instead of silently dropping it.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.signals import RSI_PERIOD
from candlemill.functions.times import day_of
from candlemill.functions.validity import is_valid_bar
from candlemill.models.indicators import with_rsi
from candlemill.operators.series import Series
from candlemill.scratch import cached
from candlemill.streaming.sinks import Batch, FeedOrderError, create_batch_writer
from candlemill.warehouse import ANALYTICS, STAGING, Warehouse

RSI_ALERTS = (ANALYTICS, "rsi_alerts")
RECENT_BARS = (STAGING, "recent_minute_bars")

# Number of closes needed for the 14 price changes in the latest bar's RSI.
RETAINED_BARS = RSI_PERIOD + 1

_BAR_COLUMNS = ("symbol", "ts", "close")


def _keep_first_deliveries(sendings: DataFrame) -> DataFrame:
    first = F.min(struct("received_at", "close", "is_new")).alias("first")
    return sendings.groupBy("symbol", "ts").agg(first).select("symbol", "ts", "first.*")


def _with_rsi_zones(bars: DataFrame, window: WindowSpec) -> DataFrame:
    return with_rsi(bars, window).withColumns(
        {
            "previous_signal": lag("rsi_signal").over(window),
            "is_warmed_up": lag("ts", RSI_PERIOD).over(window).isNotNull(),
            "is_recent": lead("ts", RETAINED_BARS).over(window).isNull(),
        }
    )


def _filter_in_order_bars(sendings: DataFrame) -> DataFrame:
    """Return the deliveries that extend their symbol's series, with RSI zones added.

    Alerts are never retracted, so a row is kept only if its event time is later than that of every earlier arrival.
    """
    series = Series.measure(sendings, ["symbol"], ["received_at", "ts"])
    with_newest_ts = series.running_maxima(
        sendings, {"newest_ts": col("ts")}, clean=_keep_first_deliveries
    )
    bars = with_newest_ts.filter("ts = newest_ts")
    return series.apply(
        bars, _with_rsi_zones, lookback=RETAINED_BARS, lookahead=RETAINED_BARS
    )


def _require_order(bars: DataFrame, stored_bars: DataFrame) -> None:
    """Raise if a new bar sorts before its symbol's last stored bar. Redeliveries are already dropped, so they pass."""
    sort_key = struct("received_at", "ts", "close")
    last_keys = stored_bars.groupBy("symbol").agg(F.max(sort_key).alias("end"))
    if (
        late_bar := bars.filter("is_new")
        .join(last_keys, "symbol")
        .filter(sort_key < col("end"))
        .first()
    ):
        raise FeedOrderError(
            f"a bar of {late_bar.symbol} that arrived at {late_bar.received_at} was delivered after one that arrived "
            f"at {late_bar.end.received_at}; start the job on a new warehouse to take the whole feed in order"
        )


def rsi_alerts(minute_bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append an alert when a bar's RSI signal differs from the previous bar's, starting at each symbol's 15th bar."""
    alerts_table = warehouse.table(*RSI_ALERTS)
    state_table = warehouse.table(*RECENT_BARS)

    def write_batch(batch: Batch) -> None:
        if not batch.is_new_to(state_table):
            return
        deliveries = batch.rows.withColumn("is_new", lit(True))
        if state_table.exists():
            deliveries = deliveries.union(
                state_table.read().withColumn("is_new", lit(False))
            )
        with cached(_filter_in_order_bars(deliveries)) as bars:
            if state_table.exists():
                _require_order(bars, state_table.read())
            changes = bars.filter(
                "is_new AND is_warmed_up AND rsi_signal <> previous_signal"
            )
            # Write the state last so that a replayed batch starts from the same bars.
            batch.append(
                alerts_table,
                changes.select(
                    *_BAR_COLUMNS, "rsi_14", "rsi_signal", "previous_signal"
                ),
                day_of("ts"),
            )
            state_table.replace(
                bars.filter("is_recent").select(*_BAR_COLUMNS, "received_at"),
                marks=batch.marks,
            )

    valid_bars = minute_bars.filter(is_valid_bar("ts")).select(
        *_BAR_COLUMNS, "received_at"
    )
    return create_batch_writer(valid_bars, warehouse, "rsi_alerts", write_batch)
