"""Trade deduplication that is independent of delivery order and batch boundaries.

The stream is stateless and uses no watermark. Each job stores the trade IDs it has seen in a table partitioned by
arrival time. A redelivery carries the original trade's arrival time, so a batch only reads the partitions for its
own time ranges, and its cost does not grow over the lifetime of the stream.

A job can also limit the table's size by retaining only the latest arrival days. A trade from an expired day cannot
be distinguished from a duplicate, so the job raises `FeedOrderError` instead of dropping or double-counting it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.validity import is_valid_trade
from candlemill.scratch import cached
from candlemill.session import run_concurrently
from candlemill.streaming.parts import (
    PartitionScope,
    day_of_part,
    get_partition_scope_by_time,
)
from candlemill.streaming.sinks import Batch, FeedOrderError, create_batch_writer
from candlemill.warehouse import STAGING, Table, Warehouse

# Retention counts only days on which trades arrived, so a bad timestamp evicts one day rather than all of them.
RETENTION_DAYS_SETTING = "spark.candlemill.rememberedArrivalDays"
DEFAULT_REMEMBERED_DAYS = 30

_LAST_EXPIRED_DAY_KEY = "last_forgotten_day"


def get_seen_trades_table(warehouse: Warehouse, job_name: str) -> Table:
    """Return the table of trade IDs a job has processed, each with the ID of the batch that first contained it."""
    return warehouse.table(STAGING, f"{job_name}_trade_ids")


def _expire_old_trade_ids(seen_table: Table, scope: PartitionScope) -> None:
    """Delete IDs outside the retention period. IDs from the batch's first day onward are kept to allow a replay."""
    if not scope.touched:
        return
    first_day = min(map(day_of_part, scope.touched))
    last_expired_day = seen_table.mark(_LAST_EXPIRED_DAY_KEY)
    if last_expired_day is not None and first_day <= last_expired_day:
        raise FeedOrderError(
            f"trades were delivered for a day of arrival that {seen_table.path} has forgotten; "
            f"start the job on a new warehouse, with a larger {RETENTION_DAYS_SETTING}"
        )
    retention_days = int(
        seen_table.spark.conf.get(RETENTION_DAYS_SETTING, str(DEFAULT_REMEMBERED_DAYS))
    )
    partition_days = {name: day_of_part(name) for name in seen_table.parts()}
    if expired_days := [
        day
        for day in sorted(set(partition_days.values()), reverse=True)[retention_days:]
        if day < first_day
    ]:
        expired_partitions = [
            name for name, day in partition_days.items() if day <= expired_days[0]
        ]
        seen_table.update(
            seen_table.read(expired_partitions).limit(0),
            part=scope.part,
            replacing=expired_partitions,
            marks={_LAST_EXPIRED_DAY_KEY: expired_days[0]},
        )


def create_deduplicating_writer(
    trades: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    *handlers: Callable[[Batch], None],
    forgets: bool = False,
) -> DataStreamWriter:
    """Create a writer that runs `handlers` concurrently on the valid trades not seen in any earlier batch.

    If `forgets` is set, IDs are retained for `spark.candlemill.rememberedArrivalDays` days; otherwise none expire.
    """
    seen_table = get_seen_trades_table(warehouse, job_name)

    def write_batch(batch: Batch) -> None:
        scope = get_partition_scope_by_time(
            batch.rows, "received_at", time="received_at"
        )
        if forgets:
            _expire_old_trade_ids(seen_table, scope)
        new_trades = batch.rows.distinct()
        if seen_table.parts() & scope.touched:
            # A batch replayed after a restart must not treat its own trades as duplicates.
            seen_ids = seen_table.read(scope.touched).filter(
                col("batch_no") < batch.number
            )
            new_trades = new_trades.join(seen_ids, "trade_id", "left_anti")
        with cached(new_trades):
            new_ids = new_trades.select(
                "trade_id",
                "received_at",
                lit(batch.number).cast("long").alias("batch_no"),
            )
            actions = [
                partial(handler, Batch(new_trades, batch.number))
                for handler in handlers
            ]
            run_concurrently(
                warehouse.spark,
                *actions,
                lambda: batch.append(seen_table, scope.gathered(new_ids), scope.part),
            )

    return create_batch_writer(
        trades.filter(is_valid_trade()), warehouse, job_name, write_batch
    )
