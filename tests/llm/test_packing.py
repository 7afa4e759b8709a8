import zlib
from collections import defaultdict
from itertools import batched
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.packing import (
    SequenceLimits,
    Piece,
    fill_sequences,
    pack_examples,
    pad_sequences,
    explode_segments,
)
from candlemill.llm.recipes import VOCABULARY
from candlemill.llm.tokens import Encoder, vocabulary_path
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)


def make_reference_encoder(vocabulary_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_pieces(shapes):
    return [
        Piece(example_id, b"", length - loss_tokens, 0, length)
        for example_id, (length, loss_tokens) in enumerate(shapes)
    ]


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_across_cache_hits_and_evictions(name, monkeypatch):
    monkeypatch.setattr("candlemill.llm.tokens._REMEMBERED_BYTES", 100_000)
    rng = Random(0)
    alphabet = [
        *"aAΣİß'sdt1.-\u0344\u0323\u0301\u00a0\u2003\x85\x1c😀 \t\n\x0b\x0c\r",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(2_000)]
    encoder = Encoder(vocabulary_path(name))
    reference_encode = make_reference_encoder(name)
    for batch in (*batched(texts, 300), texts[:5], [""], [" "], []):
        encoded = encoder.encode([text.encode() for text in batch])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            reference_encode(text) for text in batch
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(1, 50).flatmap(
            lambda length: st.tuples(st.just(length), st.integers(0, length))
        )
    ),
    st.builds(
        SequenceLimits, st.integers(1, 30), st.integers(1, 5), st.integers(1, 30)
    ),
    st.booleans(),
    st.integers(1, 6),
)
def test_packs_every_token_exactly_once_within_limits(
    shapes, limits, split_to_fill, pool_size
):
    spans = defaultdict(list)
    for sequence in fill_sequences(
        make_pieces(shapes), limits, split_to_fill, pool_size
    ):
        usage = np.sum([piece.demand for piece in sequence], axis=0)
        assert (
            sequence
            and (usage <= (limits.tokens, limits.segments, limits.loss_tokens)).all()
        )
        for piece in sequence:
            spans[piece.example_id].append(range(piece.start, piece.end))
    for example_id, (length, loss_tokens) in enumerate(shapes):
        assert sorted(token for span in spans[example_id] for token in span) == list(
            range(length)
        )
        assert (
            split_to_fill
            or len(spans[example_id]) == 1
            or length > limits.tokens
            or loss_tokens > limits.loss_tokens
        )


def test_dot_product_heuristic_pairs_examples_with_complementary_demands():
    sequences = list(
        fill_sequences(
            make_pieces([(50, 5)] * 10 + [(50, 45)] * 10),
            SequenceLimits(100, 4, 50),
            False,
            64,
        )
    )
    assert [[piece.demand[2] for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 10


def test_only_response_tokens_count_towards_loss(spark):
    # Synthetic instruction data.
    rows = [
        (1, "add two and two", "four"),
        (2, None, "hello there"),
        (3, "say nothing", None),
    ]
    examples_df = create_local_dataframe(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    packed_df = pack_examples(
        examples_df,
        vocabulary_path(VOCABULARY),
        1,
        SequenceLimits(16, 8, 4),
        prompt_column="question",
    )
    layout = [
        [(seg.example_id, seg.length, seg.loss_tokens) for seg in row.segments]
        for row in packed_df.collect()
    ]
    assert layout == [[(2, 3, 3), (3, 3, 1)], [(1, 6, 2)]]


def test_sequences_are_padded_and_masked_unless_length_is_power_of_two(spark):
    # Synthetic instruction data.
    rows = [
        (1, "add two and two for me", "four"),
        (2, None, "hello there"),
        (3, "say nothing", None),
    ]
    examples_df = create_local_dataframe(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    packed_df = pack_examples(
        examples_df,
        vocabulary_path(VOCABULARY),
        1,
        SequenceLimits(10, 8, 4),
        prompt_column="question",
    )
    padded, unpadded = sorted(
        pad_sequences(packed_df, 10, pad_id=70_000).collect(),
        key=lambda row: row.n_tokens,
    )
    reference_encode = make_reference_encoder(VOCABULARY)

    expected_ids = [
        *reference_encode("hello there"),
        1,
        *reference_encode("say nothing"),
        1,
    ]
    assert (
        np.frombuffer(padded.token_ids, "<u4").tolist() == expected_ids + [70_000] * 4
    )
    assert padded.segment_ids == [1, 1, 1, 2, 2, 2, 0, 0, 0, 0]
    assert padded.positions == [0, 1, 2, 0, 1, 2, 0, 0, 0, 0]
    assert padded.loss_mask == [True, True, True, False, False, True] + [False] * 4
    assert np.frombuffer(unpadded.token_ids, "<u4").tolist() == [
        *reference_encode("add two and two for me four"),
        1,
    ]
    assert unpadded.loss_mask == [False] * 6 + [True] * 2
    assert sorted(
        len(row.positions) for row in pad_sequences(packed_df, 5).collect()
    ) == [6, 8]
    assert pad_sequences(packed_df.limit(0)).collect() == []


def test_edge_case_and_duplicate_rows_round_trip_without_shuffle(shuffling_spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(1), 3_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    documents_df = with_conflicting_columns(
        make_text_df(shuffling_spark, rows), "id", "prompt", "offset"
    )
    packed_df = pack_examples(
        documents_df, vocabulary_path(VOCABULARY), 1, SequenceLimits(64, 3, 64)
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    reference_encode = make_reference_encoder(VOCABULARY)
    for segment in sorted(
        explode_segments(packed_df).collect(), key=lambda segment: segment.start
    ):
        actual[segment.example_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*reference_encode(text), 1]
    assert actual == expected
    assert (
        packed_df.collect() == packed_df.collect()
        and "Exchange" not in get_physical_plan(packed_df)
    )


def test_packing_query_fills_sequences_and_preserves_all_tokens(spark, small_data):
    reference_encode = make_reference_encoder(VOCABULARY)
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 1], "<u4")
        for row in documents
    }
    segments = queries.packed_documents(spark, small_data).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert sorted(sequence_lengths.values())[1:] == [2048] * (len(sequence_lengths) - 1)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_examples(make_text_df(spark, []), vocabulary_path(VOCABULARY), 1).collect()
        == []
    )
