"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `rank_cols` values for each key. Null ranks lowest and NaN highest.

    The remaining columns break ties, so the result never depends on row order. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *rank_cols)]
    top_row = F.max(struct(*rank_cols, *other_cols)).alias("_best")
    return df.groupBy(*keys).agg(top_row).select(*keys, "_best.*").select(*df.columns)
