import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from candlemill.llm import queries
from candlemill.llm.mixing import (
    poisson_quantile,
    resample_documents,
    compute_sampling_rates,
)
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_python_operator,
    with_conflicting_columns,
)


def corpus(spark):
    """Build a DataFrame of 20,000 documents: 14,000 web, 4,000 books, 1,000 code and 1,000 with a null source."""
    source_expr = "CASE WHEN id < 14000 THEN 'web' WHEN id < 18000 THEN 'books' WHEN id < 19000 THEN 'code' END"
    text_expr = "repeat('x', IF(id < 14000, 10, 40))"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", f"{text_expr} AS text"
    )


def reference_quantile(mean, probability):
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        for k in count()
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, p)
        for mean in (0.0, 0.01, 1.0, 7.5, 2_000.0)
        for p in (1e-9, 0.3, 0.5, 0.995, 1 - 1e-9)
    ]
    input_df = create_local_dataframe(spark, cases, "mean double, level double")
    result_df = input_df.select(poisson_quantile(col("mean"), col("level")))
    assert [row[0] for row in result_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_computes_sampling_rates_from_weights_sizes_and_epochs(spark):
    weights = {"web": 1, "books": 2, None: 1, "absent": 5}
    rates_df = compute_sampling_rates(
        corpus(spark), weights, epochs=2, size=length("text")
    )
    assert {row.source: (row.target_share, row.rate) for row in rates_df.collect()} == {
        "web": pytest.approx((0.25, 190 / 140)),
        "books": pytest.approx((0.5, 380 / 160)),
        None: pytest.approx((0.25, 190 / 40)),
    }


def test_resampling_matches_weights_with_poisson_counts_in_random_order(any_spark):
    documents_df = corpus(any_spark)
    mixed_df = resample_documents(
        documents_df,
        compute_sampling_rates(documents_df, {"web": 0.35, "books": 0.4, "code": 0.25}),
    )
    rows = mixed_df.select("doc_id", "source", "draw.*").collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 7_000, "books": 8_000, "code": 5_000}, rel=0.04
    )

    copy_counts = Counter(row.doc_id for row in rows)
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(14_000, 18_000)]
    ) == pytest.approx(2, rel=0.1)
    assert all(
        1 <= row.copy_no <= row.copies == copy_counts[row.doc_id] for row in rows
    )
    ids = [row.doc_id for row in rows]
    assert abs(np.corrcoef(ids[:-1], ids[1:])[0, 1]) < 0.03
    assert not has_python_operator(mixed_df)


def test_resampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = corpus(spark).filter("doc_id % 20 = 0")
    rates_df = compute_sampling_rates(documents_df)
    baseline = set(resample_documents(documents_df, rates_df).collect())
    assert baseline == set(
        resample_documents(documents_df.repartition(5), rates_df).collect()
    )
    assert baseline != set(resample_documents(documents_df, rates_df, seed=1).collect())


def test_resampling_preserves_edge_case_and_duplicate_rows(spark):
    rows = [(None, None, text) for text in (*EDGE_CASE_TEXTS, "long " * 100_000)] + [
        (1, "web", "twice")
    ] * 2
    documents_df = create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )
    documents_df = with_conflicting_columns(
        documents_df, "rate", "size", "copies", "Ticket", "draw"
    )
    mixed_df = resample_documents(
        documents_df, compute_sampling_rates(documents_df, epochs=25)
    )
    copy_counts = Counter(mixed_df.drop("draw").collect())
    assert mixed_df.columns == documents_df.columns
    assert set(copy_counts) == set(documents_df.drop("draw").collect())
    assert copy_counts[documents_df.drop("draw").collect()[-1]] % 2 == 0


def test_empty_input_or_zero_weights_return_no_rows_and_negative_weights_raise(spark):
    documents_df = corpus(spark)
    assert (
        resample_documents(
            documents_df.limit(0), compute_sampling_rates(documents_df.limit(0))
        ).collect()
        == []
    )
    assert (
        resample_documents(
            documents_df, compute_sampling_rates(documents_df, {"web": 0})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(documents_df, {"web": -1})


def test_mixing_query_approximately_preserves_row_count(spark, medium_data):
    assert queries.mixed_documents(spark, medium_data).count() == pytest.approx(
        1_000, rel=0.12
    )
