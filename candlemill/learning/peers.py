"""Nearest-neighbour search over symbols by the cosine similarity of their daily returns.

Symbols are partitioned into cells around well-separated pivot symbols. Symbols far from every pivot go into
one outlier cell so they do not widen the others, and large cells are split into blocks that fit in a task.
Each symbol first searches its own block. It then probes only the cells that, by the triangle inequality on
angles, could contain a peer that improves on its current ones by more than the tolerance. A probe is a matrix
product within a task that emits only the top-k peers per symbol, so the full set of pairs never becomes rows.

The number of probes is not capped, so the accuracy guarantee holds for any data. When symbols form tight
clusters, the cost is about O(n^1.5). When a symbol's nearest peers are barely closer than the rest, the
bound cannot prune any outlier, and every outlier block is probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    xxhash64,
)

from candlemill.learning.vectors import (
    ReturnVectors,
    iter_dense_batches,
    build_return_vectors,
)
from candlemill.scratch import materialize
from candlemill.session import create_local_dataframe

NUM_PEERS = 5

# Maximum amount by which a returned peer's similarity may fall below that of the exact peer at the same rank.
TOLERANCE = 0.04

_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 128, 8_192

# Maximum number of elements in the pivot matrix, which is sent to every task.
_MAX_PIVOT_CELLS = 1 << 20
_SAMPLE_PER_PIVOT = 4

# A cell with a larger angular radius could rarely be pruned.
_MAX_ANGLE = math.pi / 4

_VECTOR_SCHEMA = "symbol string, days array<int>, values array<double>"
_PAIR_SCHEMA = "symbol string, peer string, similarity double"


@dataclass(frozen=True, eq=False)
class _CellIndex:
    """Each cell's pivot, radius (the largest angle between the pivot and a member) and block count."""

    pivots: np.ndarray
    radius: np.ndarray
    blocks: np.ndarray


def _angles(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(matrix @ pivots.T, -1, 1))


def _select_pivots(vectors: ReturnVectors) -> np.ndarray:
    """Select about 2 * sqrt(n) pivots from a sample of the n symbols by farthest-first traversal."""
    num_pivots = min(
        2 * math.isqrt(vectors.count),
        max(_MAX_PIVOT_CELLS // len(vectors.axis), 1),
        vectors.count,
    )
    sample = (
        vectors.rows.orderBy(xxhash64("symbol"), "symbol")
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    candidates = np.vstack(
        [matrix for _, matrix in iter_dense_batches(sample.to_batches(), vectors.axis)]
    )
    max_similarity = np.full(len(candidates), -np.inf)
    pivot_indices = []
    for _ in range(num_pivots):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[pivot_indices[-1]]
        )
    return candidates[pivot_indices]


def _assign_blocks(
    vectors: ReturnVectors, block_rows: int, count: int
) -> tuple[DataFrame, _CellIndex]:
    """Assign each vector to a `block`. Cells too small to supply `count` peers are merged into the outlier cell."""
    axis = vectors.axis
    pivots = _select_pivots(vectors)
    outlier_cell = len(pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in iter_dense_batches(batches, axis):
            angles = _angles(matrix, pivots)
            min_angles = angles.min(axis=1)
            cells = np.where(
                min_angles > _MAX_ANGLE, outlier_cell, angles.argmin(axis=1)
            )
            yield batch.append_column(
                "cell", pa.array(cells, pa.int32())
            ).append_column("angle", pa.array(min_angles))

    assigned = materialize(
        vectors.rows.mapInArrow(
            assign_cells, f"{_VECTOR_SCHEMA}, cell int, angle double"
        )
    )
    cell_map = np.full(outlier_cell + 1, outlier_cell)
    radius = np.full(outlier_cell + 1, math.pi)
    sizes = np.zeros(outlier_cell + 1, dtype=int)
    for cell, max_angle, size in (
        assigned.groupBy("cell").agg(F.max("angle"), F.count("*")).collect()
    ):
        if cell != outlier_cell and size > count:
            cell_map[cell], radius[cell] = cell, max_angle
        sizes[cell_map[cell]] += size
    block_counts = -(-sizes // block_rows)

    layout = zip(
        range(outlier_cell + 1),
        (np.cumsum(block_counts) - block_counts)[cell_map].tolist(),
        block_counts[cell_map].tolist(),
        strict=True,
    )
    cells = create_local_dataframe(
        assigned.sparkSession, layout, "cell int, first_block bigint, blocks bigint"
    )
    members = assigned.join(broadcast(cells), "cell").selectExpr(
        "symbol",
        "days",
        "values",
        "first_block + pmod(xxhash64(symbol), blocks) AS block",
    )
    # The outlier cell's radius covers every angle, so its pivot is arbitrary.
    return members, _CellIndex(np.vstack([pivots, pivots[:1]]), radius, block_counts)


def _replicate_to_candidate_blocks(
    queries: DataFrame, cells: _CellIndex, axis: np.ndarray
) -> DataFrame:
    """Replicate each query vector to every other block that could contain a peer above its `goal` similarity."""
    block_to_cell = np.repeat(np.arange(len(cells.blocks)), cells.blocks)

    def find_candidate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, matrix in iter_dense_batches(batches, axis):
            upper_bound = np.cos(
                np.maximum(_angles(matrix, cells.pivots) - cells.radius, 0)
            )
            is_candidate = upper_bound > batch["goal"].to_numpy()[:, None]
            targets = [
                np.flatnonzero(cell_mask[block_to_cell]) for cell_mask in is_candidate
            ]
            yield batch.append_column(
                "targets", pa.array(targets, pa.list_(pa.int64()))
            )

    return queries.mapInArrow(
        find_candidate_blocks,
        f"{_VECTOR_SCHEMA}, block bigint, goal double, targets array<bigint>",
    ).select(
        "symbol",
        "days",
        "values",
        explode(array_remove("targets", col("block"))).alias("block"),
    )


def _top_k_pairs(
    symbols: np.ndarray,
    queries: np.ndarray,
    peers: np.ndarray,
    members: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return the members most similar to each query vector, keeping `count + 1` to allow for a self-match."""
    similarity = queries @ members.T
    k = min(count + 1, len(members))
    query_idx = np.repeat(np.arange(len(queries)), k)
    member_idx = np.argpartition(similarity, -k, axis=1)[:, -k:].ravel()
    return pa.record_batch(
        {
            "symbol": symbols[query_idx],
            "peer": peers[member_idx],
            "similarity": similarity[query_idx, member_idx],
        }
    )


def _search(
    members: DataFrame,
    visitors: DataFrame,
    cells: _CellIndex,
    axis: np.ndarray,
    count: int,
) -> DataFrame:
    """Find the nearest peers of each query vector in `visitors` within its target block.

    Each task buffers one block's members and streams the query vectors against them.
    """

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        peers = np.empty(0, dtype=object)
        member_matrix = np.empty((0, len(axis)))
        for batch, matrix in iter_dense_batches(batches, axis):
            symbols = np.asarray(batch["symbol"])
            is_query = np.asarray(batch["visits"])
            if not is_query.all():
                peers = np.concatenate([peers, symbols[~is_query]])
                member_matrix = np.vstack([member_matrix, matrix[~is_query]])
            if is_query.any() and len(member_matrix):
                yield _top_k_pairs(
                    symbols[is_query], matrix[is_query], peers, member_matrix, count
                )

    combined = members.withColumn("visits", lit(False)).unionByName(
        visitors.withColumn("visits", lit(True))
    )
    by_block = combined.repartitionById(
        int(cells.blocks.sum()), col("block").cast("int")
    )
    return (
        by_block.sortWithinPartitions("visits")
        .mapInArrow(search_block, _PAIR_SCHEMA)
        .filter("symbol <> peer")
    )


def _rank_peers(pairs: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("similarity"), "peer")
    )
    return pairs.select("symbol", rank.alias("peer_rank"), "peer", "similarity").filter(
        col("peer_rank") <= count
    )


def correlated_peers(
    bars: DataFrame,
    count: int = NUM_PEERS,
    tolerance: float = TOLERANCE,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each symbol's `count` nearest peers by cosine similarity of returns. Exact when `tolerance` is 0."""
    spark = bars.sparkSession
    vectors = build_return_vectors(bars)
    if vectors.count == 0:
        return _rank_peers(create_local_dataframe(spark, [], _PAIR_SCHEMA), count)
    rows_per_core = vectors.count // spark.sparkContext.defaultParallelism
    members, cells = _assign_blocks(
        vectors,
        block_rows or min(max(rows_per_core, _MIN_BLOCK_ROWS), _MAX_BLOCK_ROWS),
        count,
    )

    same_block_peers = materialize(
        _rank_peers(_search(members, members, cells, vectors.axis, count), count)
    )
    thresholds = same_block_peers.filter(col("peer_rank") == count).select(
        "symbol", (col("similarity") + tolerance).alias("goal")
    )
    queries = members.join(thresholds, "symbol", "left").fillna(-math.inf, ["goal"])
    cross_block_peers = _search(
        members,
        _replicate_to_candidate_blocks(queries, cells, vectors.axis),
        cells,
        vectors.axis,
        count,
    )
    return _rank_peers(
        same_block_peers.drop("peer_rank").union(cross_block_peers), count
    )
