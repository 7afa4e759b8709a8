import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.words import chunk_batches, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBÉé \t\n\x0b\x0c\r\x1c\xa0\x00", max_size=12), max_size=6))
def test_split_words_matches_lowercased_ascii_whitespace_split(texts):
    encoded = [text.encode() for text in texts]
    words = split_words(encoded)
    for i, text in enumerate(encoded):
        codes = words.codes[words.offsets[i] : words.offsets[i + 1]]
        assert words.vocabulary.take(codes).to_pylist() == re.findall(
            rb"[^\x20\x09-\x0d]+", text.lower()
        )


def test_chunk_batches_splits_large_batches_and_preserves_rows():
    texts = [b"x" * size for size in (10, 5_000_000, 0, 1_500_000, 1_500_000, 3)]
    batch = pa.record_batch({"text": texts})
    chunks = list(chunk_batches([batch[:0], batch], "text"))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks) > 2
