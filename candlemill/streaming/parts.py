"""Helpers for determining which table partitions a micro-batch has to rewrite."""

import math
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

from candlemill.functions.times import time_bucket_index
from candlemill.operators.candles import DAY, HOUR, MINUTE

# Partitions with at most this many rows are not split into a finer granularity.
MIN_PARTITION_ROWS_SETTING = "spark.candlemill.minPartRows"
DEFAULT_PART_ROWS = 200_000

_SLOT = 10 * MINUTE
_MAX_PARTITIONS_PER_TASK = 8

# Supported partition periods, longest first, mapped to the number of their slots in which the market is open.
_ACTIVE_SLOTS_PER_PERIOD = {DAY: 40, HOUR: 6, _SLOT: 1}


class PartitionScope(NamedTuple):
    """The partitions affected by a batch.

    `touched` holds every partition that may contain the batch's keys. The partition expression `part` splits the
    output into about `width` partitions.
    """

    touched: set[str]
    part: Column
    width: int

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance a backlog to avoid one small file per task and partition. Spark splits large partitions."""
        if self.width <= _MAX_PARTITIONS_PER_TASK:
            return df
        return (
            df.withColumn("_part", self.part).hint("rebalance", "_part").drop("_part")
        )


def get_partition_scope_by_value(df: DataFrame, part: Column) -> PartitionScope:
    """Return the scope for a table partitioned by an expression with low cardinality per batch, such as a date."""
    partitions = {
        name for (name,) in df.select(part.cast("string")).distinct().collect()
    }
    return PartitionScope(partitions, part, len(partitions))


def get_partition_scope_by_time(
    df: DataFrame,
    partition_col: str,
    earlier_by: timedelta = timedelta(0),
    time: str = "ts",
) -> PartitionScope:
    """Return the scope for a table partitioned by the timestamp column `partition_col`.

    A row's `partition_col` must be at most `earlier_by` before the minute of its `time` column.

    Higher-volume feeds get shorter partition periods to limit write amplification. Earlier batches may have
    used a different period, so the scope includes the matching partitions of every period.
    """
    slot_counts = dict(df.groupBy(time_bucket_index(time, _SLOT)).count().collect())
    row_budget = max(
        sum(slot_counts.values()),
        int(
            df.sparkSession.conf.get(MIN_PARTITION_ROWS_SETTING, str(DEFAULT_PART_ROWS))
        ),
    )
    max_slot_rows = max(slot_counts.values(), default=0)
    period = next(
        (
            period
            for period, active_slots in _ACTIVE_SLOTS_PER_PERIOD.items()
            if active_slots * max_slot_rows <= row_budget
        ),
        _SLOT,
    )

    lookback_offsets = range(math.ceil(earlier_by.total_seconds() / _SLOT) + 1)
    slot_starts = {
        (slot - offset) * _SLOT for slot in slot_counts for offset in lookback_offsets
    }
    partitions_by_period = {
        seconds: {f"{seconds}s-{start // seconds}" for start in slot_starts}
        for seconds in _ACTIVE_SLOTS_PER_PERIOD
    }
    part = concat_ws("-", lit(f"{period}s"), time_bucket_index(partition_col, period))
    return PartitionScope(
        set().union(*partitions_by_period.values()),
        part,
        len(partitions_by_period[period]),
    )


def day_of_part(name: str) -> int:
    """Return the day index of a partition named by `get_partition_scope_by_time`."""
    period, _, bucket_index = name.partition("s-")
    return int(period) * int(bucket_index) // DAY
