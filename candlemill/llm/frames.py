"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from candlemill.scratch import materialize
from candlemill.sources.tables import table_path

BROADCAST_BYTES_SETTING = "spark.candlemill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. In an array lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0)) + 8
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(field.name), lit(0)) * 8 + 16
    return lit(8)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if its estimated size is small enough.

    Columns must be scalars or numeric arrays. Up to `spark.candlemill.maxBroadcastBytes`, `df` is broadcast to avoid
    shuffling the text on the other side. Above that, both sides are shuffled. Since neither then includes an
    aggregation, adaptive query execution (AQE) can split skewed partitions.
    """
    materialized = materialize(df)
    row_bytes = sum(
        map(_estimate_field_bytes, materialized.schema), lit(_ROW_OVERHEAD_BYTES)
    )
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(materialized) if total_bytes <= max_bytes else materialized
