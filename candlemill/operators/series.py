"""Skew-tolerant window functions for series that may be too large for a single task.

A standard window processes each key in one task. That is safe for daily bars, which have one row per
day, but not for trades or versions, where one key may account for a third of the table. `Series` detects
these hot keys, numbers their rows with a distributed sort and splits them into chunks that are processed
in parallel. All other keys use a standard window, and both paths produce the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from candlemill.operators.rolling import cumulative_window
from candlemill.operators.skew import SkewStats, measure_skew
from candlemill.scratch import materialize

# A transform applied before windowing, such as deduplication. For non-hot keys it shares the window's shuffle.
CleaningFunction = Callable[[DataFrame], DataFrame]

# Split the smallest hot key into this many chunks, so a task that receives several chunks is not overloaded.
_CHUNKS_PER_HOT_KEY = 4

_BLOCK_KEY = ("_key", "_block")


@dataclass(frozen=True, eq=False)
class Series:
    """Window operations partitioned by `keys` and sorted by `order`, which must be unique within each key."""

    keys: Sequence[str]
    order: Sequence[str]
    skew: SkewStats

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Create a `Series`, detecting hot keys in one pass over the key columns of `df`.

        Any DataFrame with a similar key distribution works, so pass the cheapest one to read, such as
        the table before deduplication.
        """
        return cls(keys, order, measure_skew(df, keys))

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        *,
        clean: CleaningFunction | None = None,
        lookback: int = 0,
        lookahead: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        """Apply `transform(df, window)`, which adds columns computed over a bounded window frame.

        Each chunk is padded with `lookback` preceding and `lookahead` following rows, which are dropped
        afterwards. `position` names an optional output column for the 1-based row number within each series.
        """
        non_hot_df, blocks = self._split(df, clean)
        result = transform(non_hot_df, self._window())
        if position:
            result = result.withColumn(
                position, row_number().over(self._window()).cast("long")
            )
        if blocks is None:
            return result

        chunk_ids = sequence(self._chunk_at(-lookahead), self._chunk_at(lookback))
        chunks = transform(
            _with_position(blocks).withColumn("_chunk", explode(chunk_ids)),
            self._window("_chunk"),
        )
        unpadded_df = chunks.filter(col("_chunk") == self._chunk_at(0))
        return result.union(
            unpadded_df.select(
                *("_position" if name == position else name for name in result.columns)
            )
        )

    def number(self, df: DataFrame, position: str) -> DataFrame:
        """Add the 1-based row number within each series as the column named by `position`."""
        return self.apply(df, lambda series_df, _: series_df, position=position)

    def running_totals(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        clean: CleaningFunction | None = None,
    ) -> DataFrame:
        """Add a cumulative sum per series for each `name: expr`. The expressions must not evaluate to null."""
        return self._running(
            df,
            exprs,
            clean,
            F.sum,
            lambda block_sum, carryover: block_sum + zeroifnull(carryover),
        )

    def running_maxima(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        clean: CleaningFunction | None = None,
    ) -> DataFrame:
        """Add a cumulative maximum per series for each `name: expr`."""
        return self._running(df, exprs, clean, F.max, greatest)

    def _running(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        clean: CleaningFunction | None,
        agg_func: Callable[[Column | str], Column],
        merge_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute running aggregates within each block and merge them with the carryover from preceding blocks."""
        non_hot_df, blocks = self._split(df, clean)
        series_window = cumulative_window(self._window())
        block_window = cumulative_window(self._window("_block"))
        result = non_hot_df.withColumns(
            {name: agg_func(exprs[name]).over(series_window) for name in exprs}
        )
        if blocks is None:
            return result

        aggs = {name: agg_func(expr) for name, expr in exprs.items()}
        carryover = {
            f"_carried_{name}": agg_func(name).over(_preceding_blocks_window())
            for name in exprs
        }
        running_cols = {
            name: merge_func(aggs[name].over(block_window), col(f"_carried_{name}"))
            for name in exprs
        }
        return result.union(
            _with_block_carryover(blocks, aggs, carryover)
            .withColumns(running_cols)
            .select(*result.columns)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _chunk_at(self, offset: int) -> Column:
        """Return the chunk ID of the row at `offset` from the current row."""
        chunk_size = max(self.skew.hot_rows // _CHUNKS_PER_HOT_KEY, 1)
        return F.expr(f"greatest(_position - 1 + {offset}, 0) div {chunk_size}")

    def _split(
        self, df: DataFrame, clean: CleaningFunction | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into non-hot rows and sorted blocks of hot-key rows (None if unskewed), applying `clean` to both."""
        non_hot_df = df if self.skew.is_even else df.filter(~self.skew.is_hot)
        if clean:
            non_hot_df = clean(non_hot_df.repartition(self.skew.tasks, *self.keys))
        if self.skew.is_even:
            return non_hot_df, None
        hot_df = df.filter(self.skew.is_hot)
        return non_hot_df, self._in_blocks(clean(hot_df) if clean else hot_df)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort `df`, adding the partition ID as `_block` and a sequential `_row` within it.

        The blocks are materialized so that values derived from them stay consistent across task retries.
        """
        sort_cols = (*self.keys, *self.order)
        blocks = materialize(
            df.repartitionByRange(self.skew.tasks, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {"_block": spark_partition_id(), "_row": monotonically_increasing_id()}
            )
        )
        # Wrap the keys in a struct to make the join null-safe.
        return blocks.withColumn("_key", struct(*self.keys))


def _with_block_carryover(
    blocks: DataFrame, aggs: Mapping[str, Column], carryover: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each block of a series, derive the `carryover` columns and join them back to the block's rows."""
    block_stats = blocks.groupBy(*_BLOCK_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return blocks.join(
        materialize(
            block_stats.withColumns(dict(carryover)).select(*_BLOCK_KEY, *carryover)
        ),
        list(_BLOCK_KEY),
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("_key")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_position(blocks: DataFrame) -> DataFrame:
    """Add `_position`, the 1-based row number within each series."""
    aggs = {"rows": count("*"), "first_row": F.min("_row")}
    offset = (
        zeroifnull(F.sum("rows").over(_preceding_blocks_window()))
        - col("first_row")
        + 1
    )
    return _with_block_carryover(blocks, aggs, {"_shift": offset}).withColumn(
        "_position", F.expr("_row + _shift")
    )
