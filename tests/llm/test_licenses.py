import re
from fractions import Fraction
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from candlemill.llm import queries
from candlemill.llm.license_texts import NOTICES, PHRASES
from candlemill.llm.licenses import (
    Catalogue,
    find_matching_blocks,
    scan_licenses,
    scan_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_license_summary(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in ((label, split_words(phrase)) for label, phrase in PHRASES)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = Random(4)

    def generate_phrase(length):
        return " ".join(rng.choices("abcdefgh", [8, 5, 3, 2, 2, 1, 1, 1], k=length))

    notices = [(f"notice-{i}", generate_phrase(rng.randint(2, 14))) for i in range(25)]
    rows = [(doc_id, generate_phrase(rng.randint(0, 70))) for doc_id in range(120)]
    catalogue = Catalogue((), notices)
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(0, len(words), catalogue.stride):
            block_bigrams = set(
                pairwise(words[start : start + 2 * catalogue.stride + 1])
            )
            for label, notice in notices:
                notice_bigrams = set(pairwise(split_words(notice)))
                if len(block_bigrams & notice_bigrams) >= Fraction(
                    str(threshold)
                ) * len(notice_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            label,
                            len(block_bigrams & notice_bigrams) / len(notice_bigrams),
                        )
                    )
    matches_df = find_matching_blocks(
        scan_texts(make_text_df(spark, rows), catalogue, "doc_id", "text"),
        catalogue,
        threshold,
    )
    assert expected and sorted(
        matches_df.select("id", "first_word", "label", "containment").collect()
    ) == sorted(expected)


def test_detects_line_wrapped_and_edited_notice_at_any_offset(spark):
    rng = Random(1)
    notice = dict(NOTICES)["bsd"].replace("binary", "compiled").replace(", ", ",\n * ")
    rows = [
        (offset, f"{generate_text(rng, offset, 1)} {notice} {generate_text(rng, 5)}")
        for offset in (*range(70), 100_000)
    ]
    interleaved_text = " and then ".join(notice.split())
    result_df = scan_licenses(make_text_df(spark, [*rows, (-1, interleaved_text)]))
    result_df = result_df.select("doc_id", "base_labels", "labels", "score")
    assert sorted(result_df.collect()) == [
        (-1, "", "", 0.0),
        *((offset, "", "bsd", 0.9) for offset, _ in rows),
    ]


def test_counts_all_phrase_occurrences_within_document_boundaries(shuffling_spark):
    texts = [
        "CC BY-NC, cc_by_nc and under\nthe MIT license",
        "cc by",
        "nc",
        "écc by nc",
        "Apache License, Version 2.0",
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[4])]
    actual = scan_licenses(
        with_conflicting_columns(
            make_text_df(shuffling_spark, rows), "id", "row", "labels"
        )
    ).collect()
    assert sorted((tuple(row)[:6] for row in actual), key=str) == sorted(
        (reference_license_summary(*row) for row in rows), key=str
    )
    assert actual.count((0, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)) == 2


def test_license_scan_query_matches_reference_and_adds_labels(spark, medium_data):
    documents = (
        pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    for row, document in zip(
        sorted(queries.license_scan(spark, medium_data).collect()),
        documents,
        strict=True,
    ):
        assert tuple(row)[:6] == reference_license_summary(
            document["doc_id"], document["text"]
        )
        assert ("gpl" in row.labels.split(",")) == (
            "GNU General Public License" in document["text"]
        )
        assert bool(row.labels) == (row.score > 0)


def test_empty_input_returns_empty_report(spark):
    assert scan_licenses(make_text_df(spark, [])).collect() == []
