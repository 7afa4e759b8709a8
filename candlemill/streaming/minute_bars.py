"""Correction history and gap detection for the one-minute bar feed."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, when
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import duration_sql, seconds_between, time_bucket_start
from candlemill.functions.validity import OHLCV_COLUMNS, is_valid_bar
from candlemill.history.snapshots import PRICE_TRACKING
from candlemill.intraday.indicators import filter_to_sessions
from candlemill.models.staging import BAR_RANKING
from candlemill.operators.dedupe import deduplicate_by_rank
from candlemill.operators.series import Series
from candlemill.streaming.parts import (
    get_partition_scope_by_time,
    get_partition_scope_by_value,
)
from candlemill.streaming.sinks import Batch, create_batch_writer
from candlemill.streaming.trades import is_on_time
from candlemill.warehouse import QUALITY, SNAPSHOTS, Warehouse

MINUTE_BAR_DELIVERIES = (SNAPSHOTS, "minute_bar_sendings")
MINUTE_BAR_HISTORY = (SNAPSHOTS, "minute_bar_history")
FEED_SESSIONS = (QUALITY, "feed_stretches")
FEED_GAPS = (QUALITY, "feed_gaps")

MAX_SESSION_GAP = timedelta(minutes=2)

_HISTORY_QUERY = f"SELECT symbol, ts, {', '.join(OHLCV_COLUMNS)}, valid_from, valid_to FROM {{source}} WHERE is_change"
_GAPS_QUERY = "SELECT symbol, last_ts, next_ts, silent_minutes FROM {source} WHERE next_ts IS NOT NULL"


def _deduplicate_deliveries(sendings: DataFrame) -> DataFrame:
    return deduplicate_by_rank(sendings, ["symbol", "ts", "valid_from"], BAR_RANKING)


def _with_state_before(sendings: DataFrame, window: WindowSpec) -> DataFrame:
    return sendings.withColumn("state_before", lag(PRICE_TRACKING.state()).over(window))


def _with_valid_to(versions: DataFrame, window: WindowSpec) -> DataFrame:
    return versions.withColumn(
        "valid_to", when(col("is_change"), lead("valid_from").over(window))
    )


def _with_version_validity(sendings: DataFrame) -> DataFrame:
    """Flag the deliveries that changed their bar and set their `valid_to` to the time of the next change."""
    series = Series.measure(sendings, ["symbol", "ts"], ["valid_from"])
    with_previous = series.apply(
        sendings, _with_state_before, clean=_deduplicate_deliveries, lookback=1
    )
    flagged = with_previous.withColumn(
        "is_change", ~PRICE_TRACKING.agrees_with("state_before")
    ).drop("state_before")
    return replace(series, keys=[*series.keys, "is_change"]).apply(
        flagged, _with_valid_to, lookahead=1
    )


def bar_history(minute_bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain an SCD Type 2 history of source corrections. The table is the only state, so there is no lateness limit.

    Unchanged redeliveries are also stored, but hidden from the history view: one becomes a new version if an
    earlier delivery with different values is processed later.
    """
    table = warehouse.table(*MINUTE_BAR_DELIVERIES)
    warehouse.table(*MINUTE_BAR_HISTORY).define_view(_HISTORY_QUERY, source=table)

    def write_batch(batch: Batch) -> None:
        batch.merge(
            table,
            batch.rows,
            _with_version_validity,
            get_partition_scope_by_time(batch.rows, "ts"),
        )

    valid_bars = minute_bars.filter(is_valid_bar("ts"))
    deliveries = valid_bars.select(
        "symbol", "ts", *OHLCV_COLUMNS, col("received_at").alias("valid_from")
    )
    return create_batch_writer(deliveries, warehouse, "bar_history", write_batch)


def _merge_session_intervals(stretches: DataFrame) -> DataFrame:
    """Merge a trading session's intervals that are at most `MAX_SESSION_GAP` apart, and compute the gap after each."""
    window = Window.partitionBy("symbol", "date").orderBy("first_ts", "last_ts")
    end_columns = {
        "heard_until": F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last_heard": F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    is_interval_start = f"heard_until IS NULL OR first_ts > heard_until + {duration_sql(MAX_SESSION_GAP)}"
    return (
        stretches.withColumns(end_columns)
        .filter(is_interval_start)
        .select(
            "symbol",
            "date",
            "first_ts",
            coalesce(lead("heard_until").over(window), "last_heard").alias("last_ts"),
            lead("first_ts").over(window).alias("next_ts"),
        )
        .withColumn("silent_minutes", seconds_between("last_ts", "next_ts") / 60)
    )


def feed_gaps(
    minute_bars: DataFrame, warehouse: Warehouse, calendar: DataFrame
) -> DataStreamWriter:
    """Report each feed gap longer than two minutes within a trading session.

    The job stores each symbol's intervals of continuous activity and exposes the gaps between them as a
    view. An out-of-order bar within the allowed delay can therefore close or split a gap. Bars are
    pre-aggregated into `MAX_SESSION_GAP` buckets, so elapsed time bounds the rows each window has to sort.
    """
    table = warehouse.table(*FEED_SESSIONS)
    warehouse.table(*FEED_GAPS).define_view(_GAPS_QUERY, source=table)

    def write_batch(batch: Batch) -> None:
        intervals = (
            batch.rows.groupBy(
                "symbol",
                "date",
                time_bucket_start("ts", MAX_SESSION_GAP.seconds).alias("slot"),
            )
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .drop("slot")
        )
        batch.merge(
            table,
            intervals,
            _merge_session_intervals,
            get_partition_scope_by_value(batch.rows, col("date")),
        )

    session_bars = filter_to_sessions(
        minute_bars.filter(is_valid_bar("ts") & is_on_time()), calendar
    )
    return create_batch_writer(
        session_bars.select("symbol", "date", "ts"), warehouse, "feed_gaps", write_batch
    )
