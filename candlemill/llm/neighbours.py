"""Approximate maximum inner product search with a permutation index (Amato and Savino's inverted files).

Each vector is represented by an ordered list of its nearest pivots. Nearby vectors rank the pivots similarly, so
candidates are ranked by Spearman's footrule distance between permutations, then the top ones are reranked exactly.

Vectors are hash-partitioned into shards by id, and each shard has one inverted file per pivot. File size is bounded
by shard size, regardless of pivot or vector skew. Queries are batched into blocks and sent to every shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from candlemill.llm.words import lengths_to_offsets, offsets_to_parent_indices
from candlemill.scratch import materialize

_SAMPLE_PER_PIVOT = 4
_QUERIES_PER_BLOCK = 4_096
_MAX_LENGTH = 254

# Compute footrule distances for this many vectors and queries at a time so the working set fits in the CPU cache.
_TILE_ROWS, _TILE_QUERIES = 2_048, 256

# The row index replaces the low bits of each sort key, since sorting values is faster than `argsort`.
_ROW_MASK = (1 << 31) - 1

# Initial number of candidates each shard scores per requested neighbour.
_FIRST_DEPTH = 32

# Shard arrays are stored as binary so Spark copies them in bulk instead of element by element.
_SHARD_ARRAYS = {
    "ids": "<i8",
    "vectors": "<f8",
    "file_offsets": "<i8",
    "posted_rows": "<i4",
    "posted_positions": "u1",
}
_SHARD_SCHEMA = ", ".join(["shard long", *(f"{name} binary" for name in _SHARD_ARRAYS)])


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A sharded index: the `pivots`, the permutation `length`, and a DataFrame with one row per shard."""

    pivots: np.ndarray
    length: int
    n_shards: int
    shards: DataFrame


def filter_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return `id` and a double-precision `vector`, dropping null ids and null, all-zero or non-finite vectors."""
    vector = col(vector_column).cast("array<double>").alias("vector")
    vectors = rows.select(col(id_column).cast("long").alias("id"), vector)
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to `width`."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _select_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select unit-length pivots by farthest-first traversal, so duplicate vectors don't dominate the selection."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    max_similarity = np.full(len(sample), -np.inf)
    selected = []
    for _ in range(min(count, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _permutations(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1)[:, :length].astype(np.int16)


def _build_inverted_files(
    permutations: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of the pivots' inverted files, plus each posting's row and pivot position in that row."""
    pivots = permutations.ravel()
    rows, positions = np.divmod(
        np.argsort(pivots, kind="stable"), permutations.shape[1]
    )
    return lengths_to_offsets(np.bincount(pivots, minlength=n_pivots)), rows, positions


def build_index(
    vectors: DataFrame, n_pivots: int = 512, length: int = 128, shard_rows: int = 8_192
) -> PermutationIndex:
    """Build a permutation index from the output of `filter_valid_vectors`.

    Pivots are selected from four vectors per pivot, sampled by id hash. A permutation has `length` pivots, or
    proportionally fewer if there are fewer vectors than pivots. Vectors shorter than the longest are zero-padded.
    """
    if not 0 < length <= min(n_pivots, _MAX_LENGTH):
        raise ValueError(
            f"a permutation holds between 1 and {_MAX_LENGTH} of the pivots"
        )
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = (
        vectors.orderBy(xxhash64("id"), "id")
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    pivots = _select_pivots(_to_padded_matrix(sample["vector"], width or 1), n_pivots)
    length = max(length * len(pivots) // n_pivots, 1)
    n_shards = max(math.ceil(count / shard_rows), 1)

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        matrix = _to_padded_matrix(rows["vector"], width)
        inverted_files = _build_inverted_files(
            _permutations(matrix, pivots, length), len(pivots)
        )
        arrays = zip(
            (rows["id"].to_numpy(), matrix, *inverted_files),
            _SHARD_ARRAYS.values(),
            strict=True,
        )
        serialized = [[array.astype(dtype).tobytes()] for array, dtype in arrays]
        return pa.table([rows["shard"][:1], *serialized], ["shard", *_SHARD_ARRAYS])

    sharded_vectors = vectors.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    shards = materialize(
        sharded_vectors.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return PermutationIndex(pivots, length, n_shards, shards)


def _overlap_scores(inverted_files: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """For each query permutation and vector, sum `length - max(query position, vector position)` over shared pivots."""
    length = permutations.shape[1]
    n_rows = inverted_files.shape[1]
    query_weights = (
        np.arange(length, 0, -1, dtype=np.uint8).repeat(n_rows).reshape(length, n_rows)
    )
    weights = np.empty_like(query_weights)
    overlaps = np.empty((len(permutations), n_rows), np.uint16)
    first_half, second_half = np.array_split(weights, 2)
    for permutation, overlap in zip(permutations, overlaps, strict=True):
        np.minimum(
            inverted_files.take(permutation, axis=0, out=weights, mode="clip"),
            query_weights,
            out=weights,
        )
        # Weights at mirrored positions can be added without overflowing uint8, which halves the slower uint16 sum.
        first_half[: len(second_half)] += second_half[::-1]
        first_half.sum(axis=0, dtype=np.uint16, out=overlap)
    return overlaps


class _Shard:
    """An index shard, deserialized from its DataFrame row inside a task."""

    def __init__(self, row: pa.Table, pivots: np.ndarray, length: int):
        arrays = {
            name: np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in _SHARD_ARRAYS.items()
        }
        self._pivots, self._length = pivots, length
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"].reshape(len(self.ids), -1)
        self._norms = np.linalg.norm(self.vectors / np.abs(self.vectors).max(), axis=1)
        self._rows = np.arange(len(self.ids))
        # Expand the inverted files into a dense pivot-by-vector matrix of `length - position` (0 if absent).
        weights = np.zeros((len(pivots), len(self.ids)), np.uint8)
        weights[
            offsets_to_parent_indices(arrays["file_offsets"]), arrays["posted_rows"]
        ] = (length - arrays["posted_positions"])
        self._tiles = [
            tile.copy()
            for tile in np.array_split(
                weights, math.ceil(len(self.ids) / _TILE_ROWS), axis=1
            )
        ]

    def footrule_distances(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's footrule distance to every vector, reading only the inverted files of its own pivots.

        A pivot missing from a permutation is ranked just past its end. Disjoint permutations therefore have distance
        length * (length + 1), and each shared pivot subtracts 2 * (length - the larger of its two positions).
        """
        for start in range(0, len(queries), _TILE_QUERIES):
            permutations = _permutations(
                queries[start : start + _TILE_QUERIES], self._pivots, self._length
            )
            overlaps = np.hstack(
                [_overlap_scores(tile, permutations) for tile in self._tiles]
            )
            yield from self._length * (self._length + 1) - 2 * overlaps

    def ranking(self, distances: np.ndarray, query_id: int) -> np.ndarray:
        """Return the shard's row indices by ascending norm-scaled footrule distance, excluding the query's own id.

        Footrule distance only reflects the angle, so it is centred on the expected distance between random
        permutations and scaled by the vector's norm. This preserves the order of vectors with equal norms.
        """
        length = self._length
        expected_distance = (
            length * (length + 1) * (1 - (2 * length + 1) / (3 * len(self._pivots)))
        )
        sort_keys = ((distances - expected_distance) * self._norms).view(
            np.int64
        ) & ~_ROW_MASK | self._rows
        self_matches = slice(
            self.ids.searchsorted(query_id), self.ids.searchsorted(query_id, "right")
        )
        return (
            np.sort(np.delete(sort_keys, self_matches).view(np.float64)).view(np.int64)
            & _ROW_MASK
        )

    def rerank(
        self, query: np.ndarray, ranking: np.ndarray, count: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `count` results, starting with the first `depth` candidates.

        The depth doubles while its second half contains over 5% of the top results, or there is a tie at the cutoff.
        """
        scores = np.empty(0)
        while True:
            candidates = self.vectors.take(ranking[len(scores) : depth], axis=0)
            scores = np.append(scores, np.einsum("ij,j->i", candidates, query))
            top = np.flatnonzero(scores >= np.sort(scores)[-count:].min(initial=np.inf))
            if depth >= len(ranking) or (
                len(top) == count and 20 * np.sum(top >= depth // 2) <= count
            ):
                top_k = top[np.lexsort((self.ids[ranking[top]], -scores[top]))[:count]]
                return self.ids[ranking[top_k]], scores[top_k]
            depth *= 2


def _numbers(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def search(
    index: PermutationIndex, queries: DataFrame, count: int, exhaustive: bool = False
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours as `query_id`, `rank`, `id` and `score`.

    `queries` should come from `filter_valid_vectors`. Scores are exact inner products, ties go to the smaller id, and
    a query's own id is excluded. If there are fewer than `count` candidates, all are returned; with no queries or no
    candidates, the result is empty. Duplicate rows are separate candidates, and queries with the same id share one
    result list. Set `exhaustive` to score every candidate (brute-force search).
    """
    pivots, length = index.pivots, index.length
    n_blocks = max(math.ceil(queries.count() / _QUERIES_PER_BLOCK), 1)

    def search_shard(shard_row: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard_row) and len(block):
            shard = _Shard(shard_row, pivots, length)
            vectors = _to_padded_matrix(block["vector"], pivots.shape[1])
            depth = len(shard.ids) if exhaustive else count * _FIRST_DEPTH
            query_inputs = zip(
                block["id"].to_numpy(),
                vectors,
                shard.footrule_distances(vectors),
                strict=True,
            )
            for query_id, vector, distances in query_inputs:
                ids, scores = shard.rerank(
                    vector, shard.ranking(distances, query_id), count, depth
                )
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            ["query_id", "id", "score"],
        )

    shards = index.shards.withColumn("block", _numbers(n_blocks))
    query_blocks = queries.distinct().withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks))
    )
    replicated_queries = query_blocks.withColumn("shard", _numbers(index.n_shards))
    cogrouped = shards.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    results = cogrouped.applyInArrow(
        search_shard, "query_id long, id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= count
    )


def measure_recall(index: PermutationIndex, queries: DataFrame, count: int) -> float:
    """Return the recall of `search` against brute-force search, or 1 if there are no true neighbours."""
    retrieved = (
        search(index, queries, count)
        .select("query_id", "id", lit(1.0).alias("hit"))
        .distinct()
    )
    ground_truth = search(index, queries, count, exhaustive=True).join(
        retrieved, ["query_id", "id"], "left"
    )
    return ground_truth.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[
        0
    ]
