import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm import neighbours, queries
from candlemill.llm.neighbours import (
    build_index,
    measure_recall,
    search,
    filter_valid_vectors,
)
from candlemill.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def make_vector_df(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return filter_valid_vectors(with_conflicting_columns(df, "id", "vector", "shard"))


def compute_recall(results, matrix, query_ids, k):
    """Return recall@k against brute-force search, asserting that result scores are exact and correctly ranked."""
    hits = 0
    for query_id in query_ids:
        top_k = sorted(tuple(row)[1:] for row in results if row.query_id == query_id)
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [rank for rank, _, _ in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in top_k] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in top_k], abs=1e-12
        )
        hits += len(
            {vec_id for _, vec_id, _ in top_k}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(query_ids)


@pytest.mark.parametrize("norm_spread", [0, 0.6])
def test_recall_on_unclustered_vectors(spark, norm_spread):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9_000, 48))
    matrix *= rng.lognormal(0, norm_spread, (9_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors_df = make_vector_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("id % 100 = 0")
    recall = compute_recall(
        search(index, queries_df, 10).collect(), matrix, range(0, 9_000, 100), 10
    )
    assert index.n_shards == 2 and recall >= 0.95
    assert measure_recall(index, queries_df, 10) == pytest.approx(recall)


def test_query_finds_neighbours_of_every_twentieth_vector(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_neighbours(spark, medium_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 20),
            20,
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("n_pivots", "length"), [(20, 1), (20, 6), (20, 7), (260, 254)]
)
def test_inverted_index_computes_footrule_distance(
    spark, monkeypatch, n_pivots, length
):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 64)
    matrix = np.random.default_rng(1).normal(size=(270, 8))
    index = build_index(
        make_vector_df(spark, enumerate(matrix.tolist())), n_pivots, length
    )
    pivot_ranks = np.minimum(
        np.argsort(np.argsort(-matrix @ index.pivots.T)), length
    ).astype(np.int16)
    distances = list(
        neighbours._Shard(
            index.shards.toArrow(), index.pivots, length
        ).footrule_distances(matrix)
    )
    assert (distances == np.abs(pivot_ranks[:, None] - pivot_ranks).sum(axis=2)).all()


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).uniform(-1, 1, (1_500, 4)).tolist()
    rows = [
        (vec_id, [3.0, 3.0, 3.0, 3.0] if vec_id % 3 == 0 else random_vectors[vec_id])
        for vec_id in range(1_500)
    ]
    vectors_df = make_vector_df(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_rows=800), vectors_df.filter("id = 3"), 3
    )
    assert sorted(result_df.collect()) == [
        (3, 1, 0, 36.0),
        (3, 2, 6, 36.0),
        (3, 3, 9, 36.0),
    ]


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    shuffling_spark,
):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (3, [2.0, 2.0]),
        (3, [2.0, 2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 4),
    ]
    vectors_df = make_vector_df(shuffling_spark, rows)
    assert sorted(
        search(build_index(vectors_df), vectors_df.filter("id != 2"), 20).collect()
    ) == [
        (1, 1, 3, 6.0),
        (1, 2, 3, 6.0),
        (1, 3, 2, -1.0),
        (3, 1, 1, 6.0),
        (3, 2, 2, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_vector_df(spark, rows)
    assert search(build_index(vectors_df), vectors_df, 5).collect() == []
