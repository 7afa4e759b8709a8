"""Pack examples into training sequences under multiple limits, as a vector bin packing problem.

Each example has a demand vector: its token count, one segment and its loss token count. Sequences are filled one at
a time using the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing"): among the buffered
examples that fit, pick the one whose demand has the largest dot product with the remaining capacity, with both
vectors normalised by the limits.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.tokens import TOKEN_TYPE, Encoder
from candlemill.llm.words import chunk_batches, to_utf8_bytes
from candlemill.llm.workers import Batches, map_batches

TOKEN_BYTES = TOKEN_TYPE.itemsize

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, loss_tokens long, token_ids binary, segments array<struct<"
    "example_id: long, example_tokens: long, start: long, length: long, offset: long, loss_tokens: long>>"
)

_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """The token range [`start`, `end`) of an example. Tokens from `loss_start` onward contribute to the loss."""

    example_id: int | None
    token_ids: bytes
    loss_start: int
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return (
            self.end - self.start,
            1,
            max(self.end - max(self.start, self.loss_start), 0),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and the remainder. Either may be empty."""
        end = min(
            self.end,
            self.start + max_tokens,
            max(self.start, self.loss_start) + max_loss_tokens,
        )
        return self._replace(end=end), self._replace(start=end)


class _LookaheadBuffer:
    """A bounded buffer of pieces read ahead from a stream and not yet packed."""

    def __init__(self, source: Iterator[Piece], size: int, limits: SequenceLimits):
        self.pieces: list[Piece] = []
        self._supply = source
        self._demands = np.zeros((3, size))
        self._scale = 1 / np.array(astuple(limits), float) ** 2

    def add(self, piece: Piece) -> None:
        self._demands[:, len(self.pieces)] = piece.demand
        self.pieces.append(piece)

    def refill(self) -> None:
        for piece in islice(self._supply, self._demands.shape[1] - len(self.pieces)):
            self.add(piece)

    def take_best(self, capacity: np.ndarray, must_fit: bool) -> Piece | None:
        """Remove and return the piece with the highest dot-product score, or None if no piece qualifies."""
        if not self.pieces:
            return None
        demands = self._demands[:, : len(self.pieces)]
        scores = (capacity * self._scale) @ demands
        if must_fit:
            scores *= (demands[0] <= capacity[0]) & (demands[2] <= capacity[2])
        best_idx = scores.argmax()
        if not scores[best_idx]:
            return None
        demands[:, best_idx] = demands[:, -1]
        self.pieces[best_idx], self.pieces[-1] = self.pieces[-1], self.pieces[best_idx]
        return self.pieces.pop()


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while remainder.start < remainder.end:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def fill_sequences(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    cut_to_fill: bool,
    buffer_size: int,
) -> Iterator[list[Piece]]:
    """Pack examples into sequences, assigning every token to exactly one sequence."""
    buffer = _LookaheadBuffer(_split_to_limits(examples, limits), buffer_size, limits)
    buffer.refill()
    while buffer.pieces:
        sequence = []
        capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        while (
            capacity[0]
            and capacity[1]
            and (piece := buffer.take_best(capacity, must_fit=True))
        ):
            sequence.append(piece)
            capacity -= piece.demand
            buffer.refill()
        if (
            cut_to_fill
            and capacity[0]
            and capacity[1]
            and (piece := buffer.take_best(capacity, must_fit=False))
        ):
            prefix, remainder = piece.cut(int(capacity[0]), int(capacity[2]))
            buffer.add(remainder)
            if prefix.start < prefix.end:
                sequence.append(prefix)
        yield sequence


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    segments, offset = [], 0
    for piece in pieces:
        length, _, loss_tokens = piece.demand
        segments.append(
            (
                piece.example_id,
                len(piece.token_ids) // TOKEN_BYTES,
                piece.start,
                length,
                offset,
                loss_tokens,
            )
        )
        offset += length
    token_ids = b"".join(
        piece.token_ids[piece.start * TOKEN_BYTES : piece.end * TOKEN_BYTES]
        for piece in pieces
    )
    return (
        sequence_id,
        offset,
        sum(segment[-1] for segment in segments),
        token_ids,
        segments,
    )


def pack_examples(
    examples: DataFrame,
    vocabulary_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    cut_to_fill: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    buffer_size: int = 1024,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per sequence with its unpadded `token_ids` and `segments`.

    Each example is encoded as its prompt, its text and `eos_id`. The prompt is excluded from the loss, so a
    segment's loss mask covers its last `loss_tokens` tokens. An example is split only if it exceeds a limit on its
    own. With `cut_to_fill`, one is also split whenever no whole example fits the remaining capacity.

    Each task packs its own partition with a lookahead of `buffer_size` pieces, so there is no shuffle and memory is
    bounded. A retried task produces the same sequences as long as its rows arrive in the same order, as they do
    from files or after a sort. Sequence ids are unique but not consecutive.

    Null texts and prompts are treated as empty, so an example with neither is just `eos_id`. Every row is a separate
    example, even if its id is null or duplicated. Other columns are ignored. Empty input produces no sequences.
    """
    broadcast_encoder = examples.sparkSession.sparkContext.broadcast(
        Encoder(vocabulary_file)
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA)))
    eos_bytes = np.array([eos_id], TOKEN_TYPE).tobytes()

    def tokenize_examples(batches: Batches) -> Iterator[Piece]:
        for chunk in chunk_batches(batches, "prompt", "text"):
            prompts, texts = (
                broadcast_encoder.value.encode(chunk[name].to_pylist())
                for name in ("prompt", "text")
            )
            for example_id, prompt, text in zip(
                chunk["id"].to_pylist(), prompts, texts, strict=True
            ):
                token_ids = prompt + text + eos_bytes
                yield Piece(
                    example_id,
                    token_ids,
                    len(prompt) // TOKEN_BYTES,
                    0,
                    len(token_ids) // TOKEN_BYTES,
                )

    def pack_partition(batches: Batches) -> Batches:
        sequences = fill_sequences(
            tokenize_examples(batches), limits, cut_to_fill, buffer_size
        )
        for batch in batched(
            enumerate(sequences, TaskContext.get().partitionId() << 32),
            _SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array([_sequence_row(*entry) for entry in batch], row_type)
            )

    input_df = examples.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(prompt_column or lit("")).alias("prompt"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return map_batches(input_df, pack_partition, SEQUENCE_SCHEMA)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, each with its slice of the sequence's `token_ids`."""
    segment_token_ids = substring(
        "token_ids", col("offset") * TOKEN_BYTES + 1, col("length") * TOKEN_BYTES
    )
    return sequences.select("sequence_id", "token_ids", inline("segments")).withColumn(
        "token_ids", segment_token_ids
    )


def pad_sequences(
    sequences: DataFrame, length: int = SequenceLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Convert packed sequences to training inputs: `token_ids` and per-token `segment_ids`, `positions`, `loss_mask`.

    Each sequence is padded to `length` with `pad_id`, unless its length is a power of two, which already batches
    well. Longer sequences are never truncated. Segment ids start at 1 and positions restart at 0 in each segment, so
    attention can be restricted to a single example. Padding has segment id 0 and is excluded from the loss. Empty
    input produces an empty result.
    """
    n_tokens = col("n_tokens")
    pad_length = (
        when((bit_count(n_tokens) == 1) | (n_tokens > length), 0)
        .otherwise(length - n_tokens)
        .cast("int")
    )

    def build_padded_array(
        segment_fn: Callable[[Column, Column], Column], pad_value: int | bool
    ) -> Column:
        return concat(
            flatten(transform("segments", segment_fn)),
            array_repeat(lit(pad_value), pad_length),
        )

    def build_segment_ids(segment: Column, index: Column) -> Column:
        return array_repeat(index + 1, segment["length"].cast("int"))

    def build_positions(segment: Column, _: Column) -> Column:
        return F.sequence(lit(0), segment["length"].cast("int") - 1)

    def build_loss_mask(segment: Column, index: Column) -> Column:
        return transform(
            build_positions(segment, index),
            lambda pos: pos >= segment["length"] - segment["loss_tokens"],
        )

    pad_bytes = lit(np.array([pad_id], TOKEN_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            "token_ids", ((n_tokens + pad_length) * TOKEN_BYTES).cast("int"), pad_bytes
        ).alias("token_ids"),
        build_padded_array(build_segment_ids, 0).alias("segment_ids"),
        build_padded_array(build_positions, 0).alias("positions"),
        build_padded_array(build_loss_mask, False).alias("loss_mask"),
    )
