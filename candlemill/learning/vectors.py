"""Each symbol's daily returns as an L2-normalized vector, so that dot products are cosine similarities."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, struct

from candlemill.models.returns import MIN_RETURNS, with_returns
from candlemill.scratch import materialize

_MAX_MATRIX_ROWS = 1_024
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True, eq=False)
class ReturnVectors:
    """Sparse return vectors, one per symbol.

    `rows` holds each symbol's `days` and `values`; `axis` lists the days on which any symbol has a return.
    Each vector and the axis have at most one entry per calendar day.
    """

    rows: DataFrame
    axis: np.ndarray
    count: int


def build_return_vectors(bars: DataFrame) -> ReturnVectors:
    """Build a unit vector for each symbol with at least `MIN_RETURNS` returns and a nonzero norm."""
    vectors_df = materialize(
        with_returns(bars)
        .filter("log_return IS NOT NULL")
        .selectExpr("symbol", "unix_date(date) AS day", "clipped_return AS value")
        .groupBy("symbol")
        .agg(
            collect_list(struct("day", "value")).alias("entries"),
            expr("sqrt(sum(value * value)) AS norm"),
        )
        .filter(f"size(entries) >= {MIN_RETURNS} AND norm > 0")
        .selectExpr(
            "symbol",
            "entries.day AS days",
            "transform(entries.value, value -> value / norm) AS values",
        )
    )
    days = vectors_df.select(explode("days").alias("day")).distinct().collect()
    return ReturnVectors(
        vectors_df, np.sort([row.day for row in days]), vectors_df.count()
    )


def to_dense_matrix(batch: pa.RecordBatch, axis: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to the rows of a dense matrix, filling missing returns with 0."""
    matrix = np.zeros((len(batch), len(axis)))
    row_idx = np.repeat(np.arange(len(batch)), batch["days"].value_lengths().to_numpy())
    matrix[row_idx, np.searchsorted(axis, batch["days"].flatten().to_numpy())] = (
        batch["values"].flatten().to_numpy()
    )
    return matrix


def iter_dense_batches(
    batches: Iterator[pa.RecordBatch], axis: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a partition's vectors in chunks of bounded size, each with its dense matrix."""
    chunk_size = min(max(_MAX_MATRIX_CELLS // len(axis), 1), _MAX_MATRIX_ROWS)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, to_dense_matrix(chunk, axis)
