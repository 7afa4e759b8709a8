"""Hot key detection and skew-aware repartitioning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

# Up to this many rows, splitting a key costs more than it saves.
HOT_ROWS_SETTING = "spark.candlemill.minHotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Use small tasks until every core is busy, then add more only if tasks would exceed the large size.
_SMALL_TASK_ROWS = 10_000
_LARGE_TASK_ROWS = 250_000

_MAX_SHARES, _BUCKETS_PER_SHARE = 16_384, 16


@dataclass(frozen=True, eq=False)
class SkewStats:
    """Key distribution statistics for a DataFrame.

    `tasks` is the recommended partition count. `is_hot` is a predicate matching the rows of every key
    with more than `hot_rows` rows, or None if there are no hot keys.
    """

    tasks: int
    hot_rows: int
    is_hot: Column | None

    @property
    def is_even(self) -> bool:
        return self.is_hot is None


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=256)
def _get_skew_cache_entry(state: tuple) -> list[tuple[int, int, list[int]]]:
    """Return the cache entry for a table state, empty until the caller appends (row count, threshold, hot buckets)."""
    return []


def _skew_cache_key(counts_df: DataFrame, df: DataFrame) -> tuple:
    """Build a cache key from the application ID, count query and input size. A collision only affects performance."""
    size_bytes = str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        df.sparkSession.sparkContext.applicationId,
        counts_df.semanticHash(),
        size_bytes,
    )


def measure_skew(df: DataFrame, keys: Sequence[str]) -> SkewStats:
    """Detect keys larger than half an average shuffle partition, scanning only the key columns.

    Keys are counted in a fixed number of hash buckets, which bounds both the shuffle and the data
    collected to the driver. Small keys that share a bucket with a hot key are also treated as hot. The
    result only affects plan selection, so it is cached per application and table state.
    """
    spark = df.sparkSession
    num_partitions = _shuffle_partitions(spark)
    min_hot_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    num_shares = min(2 * num_partitions, _MAX_SHARES)

    bucket_expr = (
        f"pmod(xxhash64({', '.join(keys)}), {num_shares * _BUCKETS_PER_SHARE})"
    )
    counts_df = df.groupBy(expr(bucket_expr)).count()
    cache_entry = _get_skew_cache_entry((*_skew_cache_key(counts_df, df), min_hot_rows))
    if not cache_entry:
        sizes = dict(counts_df.collect())
        threshold = max(sum(sizes.values()) // num_shares, min_hot_rows)
        cache_entry.append(
            (
                sum(sizes.values()),
                threshold,
                sorted(bucket for bucket, size in sizes.items() if size > threshold),
            )
        )
    total_rows, hot_rows, hot_buckets = cache_entry[0]
    hot_buckets_sql = ", ".join(map(str, hot_buckets))
    num_cores = min(
        total_rows // min(_SMALL_TASK_ROWS, min_hot_rows) + 2,
        spark.sparkContext.defaultParallelism,
    )
    tasks_per_core = total_rows // (num_cores * _LARGE_TASK_ROWS) + 1
    return SkewStats(
        tasks=min(num_cores * tasks_per_core, num_partitions),
        hot_rows=hot_rows,
        is_hot=(
            expr(f"{bucket_expr} IN ({hot_buckets_sql})") if hot_buckets_sql else None
        ),
    )


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` unless it contains a hot key.

    Downstream aggregations and windows on these keys, or a superset of them, reuse this shuffle, and
    Spark pushes later filters and projections below it. Skewed input is returned unchanged, so that
    each aggregation runs a partial aggregate first and then shuffles on its own finer-grained keys.
    """
    skew = measure_skew(df, keys)
    return df.repartition(skew.tasks, *keys) if skew.is_even else df


def aggregate_with_skew_handling(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, a chain of aggregations that must not combine rows with different `keys`.

    Use this instead of `repartition_unless_skewed` for data that is usually skewed, such as trades. Non-hot
    keys still need just one shuffle for the whole chain, and only hot keys are reshuffled at each step.
    """
    skew = measure_skew(df, keys)
    if skew.is_even:
        return aggregate(df.repartition(skew.tasks, *keys))
    non_hot_df = df.filter(~skew.is_hot).repartition(skew.tasks, *keys)
    return aggregate(non_hot_df).union(aggregate(df.filter(skew.is_hot)))
