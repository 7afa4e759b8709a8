"""Detect licence notices with an exact set-similarity join (Xiao et al.'s prefix, length and positional filters).

Texts are split into overlapping blocks, so any passage up to the length of the longest template fits in one block.
Blocks and templates are tokenized into word bigrams. A block matches a template if the fraction of the template's
tokens it contains meets the threshold. The join finds every matching pair.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    transform,
)

from candlemill.llm.license_texts import NOTICES, PHRASES
from candlemill.llm.words import (
    Words,
    chunk_batches,
    to_list_array,
    run_starts,
    split_words,
    to_utf8_bytes,
)
from candlemill.llm.workers import Batches, map_batches
from candlemill.scratch import materialize
from candlemill.session import create_local_dataframe

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SCAN_SCHEMA = (
    "id long, n_words long, places array<struct<word: long, phrase: long>>, "
    "blocks array<struct<first_word: long, tokens: array<long>>>"
)


class Catalogue:
    """Labelled licence texts: phrases for exact matching, and templates (phrases and notices) for fuzzy matching."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        notices: Sequence[tuple[str, str]] = NOTICES,
    ):
        self.labels = [label for label, _ in (*phrases, *notices)]
        words = split_words(
            [text.encode() for _, text in (*phrases, *notices)], SEPARATORS
        )
        self._numbers = {
            word: word_id for word_id, word in enumerate(words.vocabulary.to_pylist())
        }
        texts = np.split(words.codes.astype(np.int64), words.offsets[1:-1])
        if min(map(len, texts)) < 2:
            raise ValueError("every phrase and notice needs at least two words")
        self._phrases = texts[: len(phrases)]
        self.stride = max(map(len, texts))
        bigrams = [self._pair(text[:-1], text[1:]) for text in texts]
        self._pairs = np.unique(np.concatenate(bigrams))
        self.templates = [
            np.unique(np.searchsorted(self._pairs, text_bigrams)).tolist()
            for text_bigrams in bigrams
        ]

    @property
    def n_tokens(self) -> int:
        return len(self._pairs)

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._numbers) + second

    def numbered(self, words: Words) -> np.ndarray:
        """Map each word to its id in the catalogue's vocabulary, or -1 if it is out of vocabulary."""
        return words.mapped(lambda word: self._numbers.get(word, -1), np.int32)

    def places(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's exact phrase matches as structs of start position (`word`) and `phrase` index."""
        matches = [np.empty((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase)
                <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            starts = starts[
                (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            matches.append(np.column_stack([starts, np.full(len(starts), phrase_id)]))
        starts, phrase_ids = np.unique(np.concatenate(matches), axis=0).T
        relative_starts = (
            starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
        )
        entries = pa.StructArray.from_arrays(
            [relative_starts, phrase_ids], ["word", "phrase"]
        )
        return to_list_array(np.searchsorted(starts, offsets), entries)

    def blocks(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's blocks, two strides long, with their `tokens`. Bigrams not in any template are dropped."""
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = self._pair(word_ids[starts], word_ids[starts + 1])
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        is_valid = np.isin(bigrams, self._pairs) & (
            starts + 1 < offsets[text_indices + 1]
        )
        tokens = np.searchsorted(self._pairs, bigrams[is_valid])
        text_starts = offsets[text_indices[is_valid]]
        stride_starts = (
            starts[is_valid] - (starts[is_valid] - text_starts) % self.stride
        )
        block_starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - self.stride, text_starts)]
        )
        block_starts, tokens = np.divmod(
            np.unique(block_starts * self.n_tokens + np.tile(tokens, 2)), self.n_tokens
        )
        token_offsets = np.flatnonzero(run_starts(block_starts))
        block_starts = block_starts[token_offsets]
        relative_starts = (
            block_starts - offsets[np.searchsorted(offsets, block_starts, "right") - 1]
        )
        token_lists = to_list_array(np.append(token_offsets, len(tokens)), tokens)
        entries = pa.StructArray.from_arrays(
            [relative_starts, token_lists], ["first_word", "tokens"]
        )
        return to_list_array(np.searchsorted(block_starts, offsets), entries)


def scan_texts(
    documents: DataFrame, catalogue: Catalogue, id_column: str, text_column: str
) -> DataFrame:
    """Scan the texts once and materialize `row`, `id`, `n_words`, exact phrase matches (`places`) and `blocks`."""

    def scan_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            words = split_words(chunk["text"].to_pylist(), SEPARATORS)
            word_ids = catalogue.numbered(words)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_words": np.diff(words.offsets),
                    "places": catalogue.places(word_ids, words.offsets),
                    "blocks": catalogue.blocks(word_ids, words.offsets),
                }
            )

    df = documents.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return materialize(
        map_batches(df, scan_batches, _SCAN_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def _token_ranks(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank tokens by ascending corpus frequency. The collect to the driver is bounded by the catalogue size."""
    counts = Counter(
        dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    )
    return np.argsort(
        np.argsort([counts[token] for token in range(n_tokens)], kind="stable")
    ).tolist()


def find_matching_blocks(
    scanned: DataFrame, catalogue: Catalogue, threshold: float
) -> DataFrame:
    """Return all matching block-template pairs: `row`, `id`, `first_word`, `template`, `label` and `containment`.

    Uses prefix filtering: with both sides sorted rarest token first, two sets that overlap by at least n must share
    a token before their last n - 1. Only the template prefixes are broadcast, so the blocks are not shuffled,
    regardless of token skew.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    min_overlaps = [
        math.ceil(Fraction(threshold).limit_denominator() * len(tokens))
        for tokens in catalogue.templates
    ]
    blocks = scanned.select("row", "id", inline("blocks"))
    ranks = _token_ranks(blocks, catalogue.n_tokens)
    ranked_templates = [
        sorted(ranks[token] for token in tokens) for tokens in catalogue.templates
    ]
    postings = create_local_dataframe(
        scanned.sparkSession,
        (
            (
                token,
                template_id,
                catalogue.labels[template_id],
                tokens,
                position,
                min_overlaps[template_id],
            )
            for template_id, tokens in enumerate(ranked_templates)
            for position, token in enumerate(
                tokens[: len(tokens) - min_overlaps[template_id] + 1]
            )
        ),
        "token int, template int, label string, wanted array<int>, wanted_position int, need int",
    )

    rank_lookup = lit(np.array(ranks, np.int32))
    size = F.size("tokens")
    df = blocks.filter(size >= min(min_overlaps))
    df = df.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    probes = df.select(
        "*",
        posexplode(F.slice("tokens", 1, size - min(min_overlaps) + 1)).alias(
            "position", "token"
        ),
    )
    length_filter = size >= col("need")
    positional_filter = least(
        size - col("position"), F.size("wanted") - col("wanted_position")
    ) >= col("need")
    candidates = probes.join(broadcast(postings), "token").filter(
        length_filter & positional_filter
    )

    # Keep each pair only at its first common token, which deduplicates pairs without a shuffle.
    overlap = array_intersect("tokens", "wanted")
    verified = candidates.filter(
        (array_min(overlap) == col("token")) & (F.size(overlap) >= col("need"))
    )
    containment = (F.size(overlap) / F.size("wanted")).alias("containment")
    return verified.select("row", "id", "first_word", "template", "label", containment)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    documents: DataFrame,
    catalogue: Catalogue | None = None,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the licences named or quoted anywhere in each row's text.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the exact phrase matches. `labels` also includes
    the labels of all matching templates, and `score` is their highest containment, or 0 if none match. Words are
    split on non-alphanumeric ASCII characters, and only A to Z are lower-cased.

    Null text is treated as empty and has no labels. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    catalogue = catalogue or Catalogue()
    scanned = scan_texts(documents, catalogue, id_column, text_column)
    matches = find_matching_blocks(scanned, catalogue, threshold)
    row_matches = matches.groupBy("row").agg(
        collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    base_labels = transform(
        "places", lambda occurrence: lit(catalogue.labels)[occurrence["phrase"]]
    )
    return scanned.join(row_matches, "row", "left").select(
        col("id").alias(id_column),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _join_distinct_labels(base_labels).alias("base_labels"),
        _join_distinct_labels(concat(base_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        coalesce("best", lit(0.0)).alias("score"),
    )
