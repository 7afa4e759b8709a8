"""Run NumPy and pandas code in Spark tasks for recursive calculations that SQL cannot express."""

from collections.abc import Callable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from candlemill.operators.rolling import daily_series_window

_BATCHES_PER_FRAME = 8


def rebatch_by_symbol(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by symbol so that no symbol is split across batches."""
    pending = None
    for group in batched(
        (batch for batch in batches if not batch.empty), _BATCHES_PER_FRAME
    ):
        batch = pd.concat([pending, *group], ignore_index=True)
        is_last_symbol = (batch["symbol"] == batch["symbol"].iloc[-1]).to_numpy()
        pending = batch[is_last_symbol]
        if not is_last_symbol.all():
            yield batch[~is_last_symbol]
    if pending is not None:
        yield pending.reset_index(drop=True)


def map_daily_series(
    bars: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `func` to pandas DataFrames of complete series, sorted by symbol and date and numbered by `row_no`.

    `bars` must have one row per non-null symbol and date, which keeps each series bounded in size. Each
    DataFrame combines the symbols from several Arrow batches to amortize pandas' per-call overhead.
    """
    output_cols = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (func(series)[output_cols] for series in rebatch_by_symbol(batches))

    # Unlike `repartition`, a window only shuffles and sorts if the input is not already partitioned and sorted.
    return bars.withColumn(
        "row_no", row_number().over(daily_series_window())
    ).mapInPandas(process_partition, schema)
