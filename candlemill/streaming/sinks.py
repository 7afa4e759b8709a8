"""Exactly-once micro-batch writes to warehouse tables.

On restart, Spark replays the last unfinished batch. To keep writes idempotent, each table records the
batch ID in the same commit as its rows and skips batches it has already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from candlemill.scratch import short_lived_scratch
from candlemill.streaming.parts import PartitionScope
from candlemill.warehouse import Table, Warehouse
from candlemill.warehouse.table import CommitMetadata

MAX_FOLDERS_PER_PARTITION = 64

_LAST_BATCH_KEY = "last_batch"


class FeedOrderError(ValueError):
    """Raised when a row is delivered out of arrival order and the job can no longer process it correctly."""


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a stream."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """The metadata to commit with this batch's rows."""
        return {_LAST_BATCH_KEY: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return False if this batch was already committed to the table before a restart."""
        return table.mark(_LAST_BATCH_KEY, -1) < self.number

    def append(self, table: Table, df: DataFrame, part: Column) -> None:
        """Append `df`, derived from this batch, to a time-partitioned table and compact its small files."""
        if self.is_new_to(table):
            table.append(df, part=part, marks=self.marks)
            table.compact(MAX_FOLDERS_PER_PARTITION)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        scope: PartitionScope,
    ) -> None:
        """Overwrite the partitions in `scope` with `merge_fn` applied to the union of their existing rows and `df`.

        The cost of a batch therefore depends on the time range it covers, not on how long the stream has run.
        """
        if not self.is_new_to(table) or (table.exists() and not scope.touched):
            return
        if table.parts() & scope.touched:
            df = table.read(scope.touched).select(*df.columns).union(df)
        table.update(
            scope.gathered(merge_fn(df)),
            part=scope.part,
            replacing=scope.touched,
            marks=self.marks,
        )


def create_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[Batch], None],
) -> DataStreamWriter:
    """Create a writer that calls `handler` on each batch. Its checkpoint is stored in the warehouse with its tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(Batch(batch_df, batch_id))

    checkpoint_path = f"{warehouse.root}/_streams/{job_name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)
