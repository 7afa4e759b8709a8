from itertools import combinations
from random import Random

import numpy as np
import pytest

from candlemill.llm import queries, recipes
from candlemill.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from candlemill.llm.frames import read_corpus_table
from candlemill.llm.quality import fit_quality_model, score_quality
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)


def to_sparse_rows(matrix):
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.arange(n_rows + 1) * n_cols,
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
    )


def make_label_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, quality int"), "text", "label"
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    features = rng.normal(size=(10, 6))
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * features[:, i] * features[:, j]
        for i, j in combinations(range(6), 2)
    )
    assert model.margins(to_sparse_rows(features)) == pytest.approx(
        0.3 + features @ model.weights + interactions
    )


def test_factorisation_machine_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).choice([-1.0, 1.0], (1_000, 5))
    labels = (features[:, 0] == features[:, 3]).astype(int)
    model = fit_factorisation_machine(to_sparse_rows(features[:700]), labels[:700], 5)
    assert (
        (model.probabilities(to_sparse_rows(features[700:])) > 0.5) == labels[700:]
    ).all()


def test_quality_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores_df = queries.quality_scores(spark, medium_data)
    labels_df = read_corpus_table(spark, medium_data, "labels")
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            >= min_recall
        )

    read_corpus_table(spark, medium_data, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.filter(~recipes.is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_model_uses_metadata_features_and_scores_edge_case_rows(shuffling_spark):
    rng = Random(2)
    texts = [generate_text(rng, 3) for _ in range(300)] + [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents_df = with_conflicting_columns(
        make_text_df(shuffling_spark, rows), "score", "metadata", "ticket"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (201, None),
        (202, 7),
        (999, 0),
        (0, 1),
    ]
    model = fit_quality_model(
        documents_df,
        make_label_df(shuffling_spark, labels),
        ["doc_id % 2"],
        max_examples=150,
    )
    scores_df = score_quality(documents_df, model)
    actual = scores_df.collect()
    assert [(row.doc_id, row.text, row.metadata) for row in actual] == [
        (*row, "own metadata") for row in rows
    ]
    assert (
        all(0 <= row.score <= 1 for row in actual)
        and actual[0].score == actual[-2].score
    )
    assert [round(row.score) for row in actual[200:300]] == [0, 1] * 50
    assert "Exchange" not in get_physical_plan(scores_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents_df = make_text_df(spark, [(1, "text"), (2, None), (3, "")])
    model = fit_quality_model(documents_df, make_label_df(spark, labels))
    assert [row.score for row in score_quality(documents_df, model).collect()] == [
        score
    ] * 3
    assert score_quality(make_text_df(spark, []), model).collect() == []
