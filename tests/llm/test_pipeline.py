from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from candlemill.llm.frames import read_corpus_table
from candlemill.scratch import materialize
from candlemill.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, medium_data, monkeypatch):
    stage_dfs = [read_corpus_table(spark, medium_data, "documents")]

    def materialize_spy(df):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    corpus_pipeline.run(spark, medium_data)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, cleaned, deduped, mixed, segments = (
        df.collect() for df in stage_dfs
    )

    labels = read_corpus_table(spark, medium_data, "labels").collect()
    filtered_ids = {row.doc_id for row in filtered}
    assert set(filtered) < set(raw)
    assert sum(
        (label.doc_id in filtered_ids) == label.quality for label in labels
    ) > 0.98 * len(labels)
    sources_per_line = Counter(
        line
        for line, _ in {
            (line, row.source) for row in cleaned for line in row.text.split("\n")
        }
    )
    assert max(sources_per_line.values()) < 5 and all(
        row.n_chars == len(row.text) > 0 for row in cleaned
    )
    assert set(deduped) < set(cleaned) and len({row.text for row in deduped}) == len(
        deduped
    ) > 0.8 * len(cleaned)
    assert set(mixed) < set(deduped)
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, small_data, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 10_000)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)] + [
        (None,) * 5
    ]
    conflicting_cols = (
        "score",
        "removed_lines",
        "kept",
        "draw",
        "id",
        "rate",
        "length",
    )
    input_df = with_conflicting_columns(
        create_local_dataframe(spark, rows * 2, DOCUMENT_SCHEMA).coalesce(2),
        *conflicting_cols,
    )
    result_df = stage(spark, input_df, small_data)
    if name == "packing":
        assert result_df.filter("start = 0").count() == 2 * len(rows)
    else:
        assert result_df.dtypes == input_df.dtypes and set(result_df.collect()) <= set(
            input_df.collect()
        )
    assert stage(spark, input_df.limit(0), small_data).collect() == []
