"""Window specifications and row-based moving averages."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, lit

_BLOCK_ROWS = (5, 20)


def daily_series_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date. One bar per day keeps partition sizes bounded."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def global_cumulative_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned cumulative window for summaries with one row per day, which fit in a single task."""
    return cumulative_window(Window.orderBy(date_col))


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return `window` with a frame of the current row and the preceding `length - 1` rows."""
    return window.rowsBetween(1 - length, 0)


def _trailing_sum(
    block_sums: Mapping[int, str], length: int, window: WindowSpec
) -> Column:
    """Sum the last `length` values using `block_sums`, which maps each block size to its partial sum column."""
    terms, offset = [], 0
    while offset < length:
        block_size = max(size for size in block_sums if size <= length - offset)
        terms.append(
            lag(block_sums[block_size], offset, 0.0).over(window)
            if offset
            else col(block_sums[block_size])
        )
        offset += block_size
    return reduce(add, terms)


def with_moving_averages(
    df: DataFrame, window: WindowSpec, averages: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add an N-row moving average for each `name: (column, N)`. The first N - 1 rows use a partial window.

    The input columns must not contain nulls.

    Spark recomputes a sliding frame's sum for each row, so a 200-row average costs 200 additions. This
    reduces it to 16 by summing 5-row blocks into 20-row blocks, and those into the full frame. Unlike
    subtracting cumulative sums, it only reads values inside the frame, so a NaN or an extreme value
    has no effect once it leaves the frame.
    """
    block_sums = {column: {1: column} for column, _ in averages.values()}
    sums_df = df
    for size in _BLOCK_ROWS:
        sums_df = sums_df.withColumns(
            {
                f"_{column}_{size}": _trailing_sum(sum_cols, size, window)
                for column, sum_cols in block_sums.items()
            }
        )
        for column, sum_cols in block_sums.items():
            sum_cols[size] = f"_{column}_{size}"
    row_number = F.row_number().over(window)
    average_cols = (
        (
            _trailing_sum(block_sums[column], length, window)
            / least(row_number, lit(length))
        ).alias(name)
        for name, (column, length) in averages.items()
    )
    return sums_df.select(*df.columns, *average_cols)
