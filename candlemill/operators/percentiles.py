"""Exact percentiles for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2, row_number, when

from candlemill.operators.series import Series
from candlemill.operators.skew import measure_skew
from candlemill.scratch import materialize

_BINS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def _bin(value_col: str) -> Column:
    """Return a log-scale histogram bin index that is non-decreasing in the value. Bins are about 1% wide."""
    magnitude = floor((log2(F.abs(value_col)) - _MIN_EXPONENT) * _BINS_PER_DOUBLING)
    return (
        when(col(value_col) > 0, magnitude)
        .when(col(value_col) < 0, -magnitude)
        .otherwise(0)
    )


def _rank_by_sorting(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's `_rank` within its group and the group's `_size`."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_rank": row_number().over(window).cast("long"),
            "_size": count("*").over(full_frame),
        }
    )


def _rank_near_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return the distinct values near a percentile, each with its highest `_rank` and its group's `_size`.

    A histogram identifies the bins containing the percentile, and only the values in those bins are shuffled.
    """
    binned = df.select(*keys, value_col, _bin(value_col).alias("_bin"))
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy("_bin"))
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "_before": cumulative_count - col("count"),
                "_size": F.sum("count").over(window),
            }
        )
        .filter(f"{percent} * _size BETWEEN 100 * _before AND 100 * (_before + count)")
        .drop("count")
    )
    counts = materialize(
        binned.join(materialize(target_bins), [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_before", "_size", value_col)
        .count()
    )
    running_counts = Series.measure(
        counts, [*keys, "_bin"], [value_col]
    ).running_totals(counts, {"_within": col("count")})
    return running_counts.withColumn("_rank", expr("_before + _within"))


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return the two values that bound a percentile in each group, for `0 < percent < 100`.

    `lower` is the smallest value whose cumulative percentage is at least `percent`, and `upper` is the
    smallest whose cumulative percentage exceeds it. At 50, their mean is the median. Keys and values
    must not be null. `df` is read several times, so materialize it if it is expensive to compute.

    Spark's built-in `percentile` holds all of a group's distinct values in the memory of a single task.
    """
    if measure_skew(df, keys).is_even:
        ranked = _rank_by_sorting(df, keys, value_col)
    else:
        ranked = _rank_near_percentile(df, keys, value_col, percent)
    return ranked.groupBy(*keys).agg(
        F.min(when(expr(f"100 * _rank >= {percent} * _size"), col(value_col))).alias(
            "lower"
        ),
        F.min(when(expr(f"100 * _rank > {percent} * _size"), col(value_col))).alias(
            "upper"
        ),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median as `output_col`, averaging the two middle values for even-sized groups."""
    return exact_percentile(df, keys, value_col, 50).select(
        *keys, expr("(lower + upper) / 2").alias(output_col)
    )
