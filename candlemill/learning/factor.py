"""The common factor in all symbols' returns: the leading eigenvector of their cosine similarity matrix.

With the return vectors as the rows of X, that matrix is X X' (symbols by symbols) and is never materialized.
The Gram matrix X' X has the same leading eigenvalue but is only days by days. Tasks multiply it by a few
basis vectors, Spark sums the partial products, and the loadings are derived from the leading eigenvector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlemill.learning.vectors import (
    ReturnVectors,
    iter_dense_batches,
    build_return_vectors,
)
from candlemill.session import create_local_dataframe

# Maximum number of matrix elements broadcast and collected per pass. For up to 512 days, the first pass is exact.
MAX_CELLS = 512 * 512

_TOLERANCE = 1e-9
_MAX_PASSES = 1_000
_SCHEMA = "symbol string, days bigint, loading double"


def _multiply_gram_matrix(vectors: ReturnVectors, basis: np.ndarray) -> np.ndarray:
    """Multiply X' X by `basis` in a single pass over the vectors."""
    axis = vectors.axis

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_product = np.zeros_like(basis)
        for _, matrix in iter_dense_batches(batches, axis):
            partial_product += matrix.T @ (matrix @ basis)
        nonzero_indices = np.flatnonzero(partial_product)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_product.ravel()[nonzero_indices]}
        )

    partial_products = vectors.rows.mapInArrow(
        compute_partial_product, "cell bigint, value double"
    )
    totals = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    product = np.zeros(basis.size)
    product[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return product.reshape(basis.shape)


def _leading_eigenpair(
    vectors: ReturnVectors, max_cells: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of X' X and its eigenvector by subspace iteration."""
    num_days = len(vectors.axis)
    product = np.random.default_rng(0).standard_normal(
        (num_days, min(num_days, max(max_cells // num_days, 2)))
    )
    for _ in range(_MAX_PASSES):
        basis, _ = np.linalg.qr(product)
        product = _multiply_gram_matrix(vectors, basis)
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(product @ coefficients[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise ArithmeticError(f"the market factor did not converge in {_MAX_PASSES} passes")


def market_factor(bars: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """Return each symbol's factor `loading`, signed so the sum is non-negative, and the explained variance ratio."""
    vectors = build_return_vectors(bars)
    if vectors.count == 0:
        return create_local_dataframe(
            bars.sparkSession, [], f"{_SCHEMA}, explained_share double"
        )
    eigenvalue, eigenvector = _leading_eigenpair(vectors, max_cells)
    axis = vectors.axis
    weights = eigenvector / np.sqrt(eigenvalue)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in iter_dense_batches(batches, axis):
            day_counts = batch["days"].value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "days": day_counts,
                    "loading": matrix @ weights,
                }
            )

    loadings = vectors.rows.mapInArrow(project, _SCHEMA)
    sign = -1 if loadings.agg(F.sum("loading")).first()[0] < 0 else 1
    explained_variance_ratio = lit(eigenvalue / vectors.count)
    return loadings.withColumns(
        {"loading": sign * col("loading"), "explained_share": explained_variance_ratio}
    )
