"""Test that output is unchanged when tasks fail midway and are retried, as happens after executor loss."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from candlemill.llm.mixing import resample_documents, compute_sampling_rates
from candlemill.llm.recipes import build_packed_segments
from candlemill.llm.warc import read_archives, write_archives
from tests.llm.corpus import generate_text, make_text_df


@pytest.fixture(scope="module")
def documents(shuffling_spark):
    rng = Random(8)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 9))) for doc_id in range(1_200)]
    return make_text_df(shuffling_spark, rows).withColumn(
        "source", expr("string(doc_id % 3 DIV 2)")
    )


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(inject_failure, df.schema)


def test_mixing_and_packing_are_deterministic_under_task_retries(documents):
    rates_df = compute_sampling_rates(documents)
    expected_df = build_packed_segments(resample_documents(documents, rates_df))
    retried_df = build_packed_segments(
        fail_first_task_attempt(
            resample_documents(fail_first_task_attempt(documents), rates_df)
        )
    )
    assert retried_df.collect() == expected_df.collect()


def test_pages_are_archived_exactly_once_under_task_retries(documents, tmp_path):
    pages_df = fail_first_task_attempt(documents).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    write_archives(pages_df, str(tmp_path / "warc"), lit(None), file_bytes=50_000)
    records_df = read_archives(documents.sparkSession, str(tmp_path / "warc"))
    assert (
        sorted(records_df.selectExpr("page_id", "string(payload)").collect())
        == documents.drop("source").collect()
    )
