"""Predefined queries over the corpus tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from candlemill.defaults import RUN_TS
from candlemill.llm import recipes
from candlemill.llm.boilerplate import remove_boilerplate
from candlemill.llm.captures import build_capture_index
from candlemill.llm.frames import read_corpus_table
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.mixing import resample_documents, compute_sampling_rates
from candlemill.llm.near_duplicates import MatchConfig, near_duplicate_groups
from candlemill.llm.neighbours import build_index, search, filter_valid_vectors
from candlemill.llm.quality import score_quality
from candlemill.llm.warc import read_archives, write_archives
from candlemill.scratch import create_scratch_dir


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MatchConfig(threshold)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `count` neighbours by inner product for each vector whose id is divisible by `query_every`."""
    vectors = filter_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    neighbours = search(
        build_index(vectors), vectors.filter(col("id") % query_every == 0), count
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    return recipes.build_packed_segments(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    model = recipes.fit_corpus_quality_model(spark, data_dir)
    return score_quality(read_corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipes.MIN_QUALITY).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by five or more sources and report the number removed per document."""
    cleaned_df = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        "source",
        "text",
        length("text").cast("long").alias("n_chars"),
        "removed_lines",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    captured_at: datetime = RUN_TS,
) -> DataFrame:
    """Write all pages as WARC files to the new directory `location`, read them back and return the capture index."""
    archive_dir = location or f"{create_scratch_dir(spark, 'archives')}/warc"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        lit(captured_at.isoformat()),
    )
    index_df = build_capture_index(
        read_archives(spark, archive_dir, with_payloads=False)
    )
    leading_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(
        *leading_columns,
        *(name for name in index_df.columns if name not in leading_columns),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized resample that weights each source by the square root of its document count."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return resample_documents(documents, compute_sampling_rates(documents)).select(
        "doc_id", "source", "text", "draw.*"
    )
