"""Splitting many texts into words at once, inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from candlemill.llm.frames import text_or_empty

WHITE_SPACE = b" \t\n\v\f\r"

# The working arrays of a chunk take about twenty times its text.
_CHUNK_BYTES = 2 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """A text as the bytes that `split_words` takes; null is empty."""
    return text_or_empty(text).cast("binary")


def chunk_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with a few megabytes in the named binary columns. No row is divided."""
    for batch in batches:
        if batch.num_rows:
            sizes = sum(
                pc.binary_length(batch[column]).to_numpy() for column in columns
            )
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
            yield from (
                batch[start:end] for start, end in pairwise([0, *cuts, batch.num_rows])
            )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the run to which each element belongs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """The words of text i are `vocabulary[code]` for the codes in `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def mapped(self, function: Callable[[bytes], int], dtype: type) -> np.ndarray:
        """The value of `function` for every word of the texts. It is called once per distinct word."""
        return np.fromiter(
            map(function, self.vocabulary.to_numpy(zero_copy_only=False)), dtype
        )[self.codes]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word of the texts, the same in any chunk."""
        return self.mapped(xxhash.xxh3_64_intdigest, np.uint64)


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split UTF-8 texts at runs of ASCII `separators`, which include the space. `lower` affects A to Z only."""
    joined = b" ".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return Words(
        vocabulary=encoded.dictionary,
        codes=encoded.indices.to_numpy(),
        offsets=np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        ),
    )
