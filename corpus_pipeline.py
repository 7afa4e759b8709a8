"""From raw documents to packed training sequences: filter, clean, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data folder. All stages except the last
preserve the input columns, regardless of their names, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from candlemill.llm import recipes
from candlemill.llm.boilerplate import remove_boilerplate
from candlemill.llm.frames import read_corpus_table, unique_column_name
from candlemill.llm.mixing import resample_documents, compute_sampling_rates
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.quality import score_quality
from candlemill.scratch import materialize
from candlemill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in `sf_dir`. Null text is scored as empty."""
    score_column = unique_column_name(docs, "score")
    scored_df = score_quality(
        docs, recipes.fit_corpus_quality_model(spark, sf_dir), score_column=score_column
    )
    return scored_df.filter(col(score_column) >= recipes.MIN_QUALITY).drop(score_column)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left blank as a result.

    `n_chars` is recomputed for modified documents. All other rows, including null or empty texts, are unchanged.
    """
    count_column = unique_column_name(docs, "removed_lines")
    is_unchanged = col(count_column) == 0
    cleaned_df = remove_boilerplate(docs, count_column=count_column).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(count_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Clusters use a similarity threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null counts as its own source. Upsampled copies keep their original ID.
    """
    draw_column = unique_column_name(docs, "draw")
    return resample_documents(
        docs, compute_sampling_rates(docs), draw_column=draw_column
    ).drop(draw_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2,048 tokens. Null text is treated as empty.

    Returns one row per segment. Concatenating the `token_ids` of a `sequence_id` in `offset` order gives its
    training sequence.
    """
    return recipes.build_packed_segments(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
