"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlemill.llm.words import lengths_to_offsets, split_words

TOKEN_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 << 20
_CACHE_PAGES = 64
_WORDS_PER_CALL = 256

_WHITESPACE_PROBE = b" It's one,  two\n\nor\t3 4 . \r\n"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """A size-bounded cache of token ids by word, stored in pages so that inserts do not copy the whole cache."""

    _SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

    def __init__(self) -> None:
        self._pages: list[pa.RecordBatch] = []

    def recall(self, vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices in `vocabulary` of the cached words, and their token ids."""
        cached = pa.Table.from_batches(self._pages, self._SCHEMA)
        indices = pc.index_in(cached["word"], value_set=vocabulary)
        return (
            indices.drop_null().to_numpy(),
            cached["ids"].filter(indices.is_valid()).combine_chunks(),
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        page = pa.record_batch([words, ids], self._SCHEMA)
        if self._pages and self._pages[-1].nbytes < _REMEMBERED_BYTES // _CACHE_PAGES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)
        while sum(page.nbytes for page in self._pages) > _REMEMBERED_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the pages.
            del self._pages[len(self._pages) // 2 :]


class Encoder:
    """A tokenizer that can be broadcast, so that only the driver needs the vocabulary file.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids. Each distinct word
    is then encoded once and cached, which is many times faster than encoding whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memory = _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._encode_whole(_WHITESPACE_PROBE) == b"".join(
            map(self._encode_whole, _WHITESPACE_PROBE.split())
        )

    def _encode_whole(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE).tobytes()

    def _encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Return each word's token ids by encoding all words as a single text and splitting the tokens by offset."""
        prefixed_words = [f" {word.decode(errors='replace')}" for word in words]
        encoding = self._tokenizer.encode(
            "".join(prefixed_words), add_special_tokens=False
        )
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets],
            lengths_to_offsets([len(word) for word in prefixed_words]),
        )
        buffers = [
            None,
            pa.py_buffer(token_offsets * TOKEN_TYPE.itemsize),
            pa.py_buffer(np.array(encoding.ids, TOKEN_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of the distinct words in `vocabulary`, encoding only cache misses."""
        hit_indices, cached_ids = self._memory.recall(vocabulary)
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        encoded = map(
            self._encode_words,
            batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        new_ids = pa.chunked_array(encoded, cached_ids.type).combine_chunks()
        self._memory.add(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as little-endian 32-bit token ids, without adding special tokens."""
        if not any(texts):
            return list(texts)
        if not self._drops_white_space:
            return [self._encode_whole(text) for text in texts]
        words = split_words(texts, lower=False)
        ids = self._ids_of(words.vocabulary).take(words.codes)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()
