"""Score document quality with a factorisation machine over word, structure and metadata features.

A document's features are its structural statistics, hashed metadata values and hashed words. Words are weighted by
the square root of their relative frequency, so that texts of any length have the same norm.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, lit, pmod, xxhash64

from candlemill.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from candlemill.llm.words import (
    chunk_batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    split_words,
    to_utf8_bytes,
)
from candlemill.llm.workers import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    release_memory,
)
from candlemill.scratch import materialize

MAX_EXAMPLES = 10_000

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+=@\\^_`~",
    b"|<>[]{}/",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_METADATA_SLOTS, _WORD_SLOTS = 1 << 10, 1 << 15
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_SLOTS + _WORD_SLOTS


@dataclass(frozen=True)
class _DocumentFeatures:
    """Per-document features: dense matrices of statistics and metadata hash slots, and sparse hashed word weights."""

    statistics: np.ndarray
    metadata: np.ndarray
    words: SparseRows

    def features(self, mean: np.ndarray, std: np.ndarray) -> SparseRows:
        n_docs = len(self.statistics)
        scaled = np.clip((self.statistics - mean) / std, -6, 6) / 2
        dense_indices = np.hstack(
            [
                np.tile(np.arange(_NUM_STATISTICS), (n_docs, 1)),
                _NUM_STATISTICS + self.metadata,
            ]
        )
        insert_at = np.repeat(self.words.offsets[:-1], dense_indices.shape[1])
        return SparseRows(
            self.words.offsets + np.arange(n_docs + 1) * dense_indices.shape[1],
            np.insert(
                self.words.features + (_NUM_STATISTICS + _METADATA_SLOTS),
                insert_at,
                dense_indices.ravel(),
            ),
            np.insert(
                self.words.values,
                insert_at,
                np.hstack([scaled, np.ones(self.metadata.shape)]).ravel(),
            ),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its standardisation parameters and metadata SQL expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _line_statistics(text: bytes) -> tuple[float, float, float]:
    """Return the log mean line length, the fraction of distinct lines and the fraction that end a sentence."""
    lines = [line for line in text.splitlines() if line] or [b""]
    n_sentence_ends = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return (
        np.log1p(len(text) / len(lines)),
        len(set(lines)) / len(lines),
        n_sentence_ends / len(lines),
    )


def _extract_features(chunk: pa.RecordBatch, n_metadata: int) -> _DocumentFeatures:
    texts = chunk["text"].to_pylist()
    words = split_words(texts)
    n_words = np.maximum(np.diff(words.offsets), 1)
    doc_slot_keys = np.sort(
        offsets_to_parent_indices(words.offsets) * _WORD_SLOTS
        + (words.hashes() & (_WORD_SLOTS - 1)).view(np.int64)
    )
    group_starts = np.flatnonzero(run_starts(doc_slot_keys))
    doc_indices, slots = np.divmod(doc_slot_keys[group_starts], _WORD_SLOTS)
    counts = np.diff(group_starts, append=len(doc_slot_keys))
    n_distinct = np.bincount(doc_indices, minlength=len(texts))
    n_duplicate_pairs = np.bincount(doc_indices, counts * (counts - 1), len(texts))

    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    statistics = [
        *(
            np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / n_bytes)
            for byte_class in _BYTE_CLASSES
        ),
        np.log(n_words),
        np.log(n_bytes / n_words),
        n_distinct / n_words,
        np.sqrt(n_duplicate_pairs) / n_words,
        [_line_statistics(text) for text in texts],
    ]
    weights = np.sqrt(counts / n_words[doc_indices]).astype(np.float32)
    word_features = SparseRows(
        lengths_to_offsets(n_distinct), slots.astype(np.int32), weights
    )
    return _DocumentFeatures(
        np.column_stack(statistics),
        _to_matrix(chunk["metadata"], n_metadata),
        word_features,
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(index), F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    )
    return array(*(pmod(hashed, lit(_METADATA_SLOTS)) for hashed in hashes)).cast(
        "array<int>"
    )


def _collect_examples(
    examples: DataFrame, n_metadata: int, max_examples: int
) -> tuple[_DocumentFeatures, np.ndarray]:
    """Extract features on the executors and collect only the features and labels, in a deterministic order."""

    def extract_partition_features(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            doc_features = _extract_features(chunk, n_metadata)
            words = doc_features.words
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("ticket", "label", "metadata")},
                    "statistics": list(doc_features.statistics),
                    "slots": to_list_array(words.offsets, words.features),
                    "weights": to_list_array(words.offsets, words.values),
                }
            )

    schema = "ticket long, label int, metadata array<int>, statistics array<double>, slots array<int>, weights array<float>"
    features_df = materialize(
        map_batches(examples, extract_partition_features, schema).dropDuplicates(
            ["ticket"]
        )
    )
    # Reapply the limit: sampling is by id, so documents with duplicate ids could exceed `max_examples`.
    max_row_hash = (
        features_df.select("ticket")
        .orderBy("ticket")
        .limit(max_examples)
        .agg(F.max("ticket"))
        .first()[0]
    )
    table = (
        features_df.filter(col("ticket") <= max_row_hash).toArrow().sort_by("ticket")
    )
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    words = SparseRows(
        lengths_to_offsets(columns["slots"].value_lengths().to_numpy()),
        columns["slots"].flatten().to_numpy(),
        columns["weights"].flatten().to_numpy(),
    )
    statistics = _to_matrix(columns["statistics"], _NUM_STATISTICS)
    metadata = _to_matrix(columns["metadata"], n_metadata)
    return _DocumentFeatures(statistics, metadata, words), columns["label"].to_numpy()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents, sampled by a hash of their id.

    `metadata` holds SQL expressions over the documents; their values, including null, are categorical features.
    Labels are ignored if they are not 0 or 1, have a null id or match no document. Conflicting labels resolve to the
    minimum, and rows are deduplicated. Without negative examples, the model accepts every document.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    texts_df = documents.select(
        col(id_column).alias("id"),
        to_utf8_bytes(text_column).alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    valid_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df, "id", "semi")
    )
    sample_df = valid_labels_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    examples = texts_df.join(broadcast(sample_df), "id").withColumn(
        "ticket", xxhash64("id", "text", "metadata")
    )
    doc_features, targets = _collect_examples(examples, len(metadata), max_examples)

    statistics = (
        doc_features.statistics if len(targets) else np.zeros((1, _NUM_STATISTICS))
    )
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    machine = fit_factorisation_machine(
        doc_features.features(mean, std), targets, _NUM_FEATURES
    )
    return QualityModel(machine, mean, std, tuple(metadata))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the probability that each row's full text is high quality, without a shuffle.

    The model has a fixed size of under 3 MB and is broadcast. Null text is scored as empty text, and identical rows
    get identical scores. An existing `score_column` is overwritten and all other columns pass through. Empty input
    produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("double")
    def predict_probability(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        local_model = broadcast_model.value
        for chunk in chunk_batches(
            (pa.record_batch(list(arrays), ["text", "metadata"]) for arrays in batches),
            "text",
        ):
            features = _extract_features(chunk, len(local_model.metadata)).features(
                local_model.centre, local_model.spread
            )
            yield pa.array(local_model.machine.probabilities(features))
        release_memory()

    return documents.withColumn(
        score_column,
        predict_probability(to_utf8_bytes(text_column), _hash_metadata(model.metadata)),
    )
