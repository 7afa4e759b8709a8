"""Helpers for processing text in Python workers with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_ROWS_PER_SLICE = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already configures a limit.

    Spark's default suits small rows. With documents, the JVM and Python copies of a batch use hundreds of megabytes
    of off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to wide rows, limiting the batch size and releasing memory after each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    results_per_batch: int = _ROWS_PER_SLICE,
) -> DataFrame:
    """Stream each partition through `func` as tuples. Rows are transferred as Arrow batches and converted lazily."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _ROWS_PER_SLICE)
                    ),
                    strict=True
                )

    def process_partition(batches: Batches) -> Batches:
        for output_rows in batched(func(iter_rows(batches)), results_per_batch):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return map_batches(df, process_partition, schema)
