"""Preconfigured operators shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from candlemill.llm.frames import read_corpus_table
from candlemill.llm.packing import SequenceLimits, pack_examples, explode_segments
from candlemill.llm.quality import QualityModel, fit_quality_model
from candlemill.llm.tokens import vocabulary_path

MIN_QUALITY = 0.7

# The size bucket is the only metadata feature, so a document is scored on its content, not its language or source.
QUALITY_METADATA = ("floor(log2(coalesce(octet_length(text), 0) + 1))",)

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=256, loss_tokens=2048)


def is_held_out() -> Column:
    """Return a predicate that is true for the 25% of documents held out from quality model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in `data_dir`, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels, QUALITY_METADATA
    )


def build_packed_segments(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into full sequences and return each segment's position, token ids and token id checksum."""
    vocabulary_file = vocabulary_path(VOCABULARY, tokenizer_dir)
    sequences = pack_examples(
        documents, vocabulary_file, END_OF_DOCUMENT, SEQUENCE_LIMITS, cut_to_fill=True
    )
    return explode_segments(sequences).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "token_ids",
    )
