import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from candlemill.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    has_python_operator,
    make_text_df,
    with_conflicting_columns,
)


def reference_root_hash(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections, current_section = [], ""
    for line in (text or "").split("\n"):
        paragraph_hash = digest(
            "paragraph",
            "".join(
                digest("sentence", sentence)
                for sentence in re.split(r"(?<=[.!?]) ", line)
            ),
        )
        current_section += paragraph_hash
        if not line or paragraph_hash[0] in "01":
            sections, current_section = [*sections, current_section], ""
    return digest(
        "root",
        "".join(
            digest("section", section)
            for section in [*sections, current_section]
            if section
        ),
    )


def test_root_hashes_match_reference_without_python_udfs_or_shuffles(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(Random(1), 40),
        generate_text(Random(2), 20_000, 3),
    ]
    texts += ["A. B! C? 3.5 d.  E. ", ". . .", texts[-1].replace("\n", " ")]
    documents_df = with_conflicting_columns(
        make_text_df(spark, ((None, text) for text in texts)), "tree", "root", "digest"
    )
    trees_df = fingerprint_documents(documents_df)
    rows = trees_df.select("text", "root", col("tree.root").alias("found")).collect()
    assert rows == [(text, "own root", reference_root_hash(text)) for text in texts]
    assert not has_python_operator(trees_df) and "Exchange" not in get_physical_plan(
        trees_df
    )


def test_similarity_is_weighted_fraction_of_shared_leaves(spark):
    pairs = [
        ("aaaa\nbb", "aaaa\nbb"),
        ("aaaa\nbb", "aaaa\nc"),
        ("aaaa\nbb", "bb\naaaa"),
        ("a", "b"),
        (None, ""),
    ]
    result_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        tree_similarity(merkle_tree("a"), merkle_tree("b"))
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [1, 5 / 12, 8 / 10, 0, 1]
    )


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    pairs = [
        ("One. Two! Six?", "One. Two! Ten?"),
        ("One. Two.", "One.\nTwo."),
        ("One. Two.", "One.  Two."),
    ]
    result_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        tree_similarity(merkle_tree("a"), merkle_tree("b"))
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [10 / 22, 10 / 12, 5 / 18]
    )


def test_locates_sentence_level_edits(spark):
    old_df = fingerprint_documents(
        make_text_df(spark, [(1, "Title\n\nOne. Two. Three."), (2, "Left. Right.")])
    )
    new_df = fingerprint_documents(
        make_text_df(spark, [(1, "Title\n\nZero! One. Three."), (2, "Right. Left.")])
    )
    edits_df = locate_edits(old_df, new_df, by_sentence=True).select(
        "doc_id", "change", "paragraph", "sentence", "n_chars"
    )
    assert sorted(edits_df.collect()) == [
        (1, "added", 2, 0, 5),
        (1, "removed", 2, 1, 4),
    ]


def test_locates_paragraph_edits_and_preserves_other_section_hashes(spark):
    lines = generate_text(Random(3), 200).split("\n")
    edited_lines = [
        *lines[:20],
        "Inserted.",
        *lines[20:150],
        "Replaced!!",
        *lines[151:],
    ]
    old_df = fingerprint_documents(
        make_text_df(
            spark, [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (None, "x")]
        )
    )
    new_df = fingerprint_documents(
        make_text_df(spark, [(1, "\n".join(edited_lines)), (2, "same"), (4, None)])
    )
    assert sorted(locate_edits(old_df, new_df).drop("section").collect()) == [
        (1, "added", 20, 9),
        (1, "added", 151, 10),
        (1, "removed", 150, len(lines[150])),
        (3, "removed", 0, 4),
        (4, "added", 0, 0),
    ]
    before, after = (
        {section.digest for section in df.filter("doc_id = 1").first().tree.sections}
        for df in (old_df, new_df)
    )
    assert len(before) > 15 and len(before - after) <= 3


def test_empty_input_returns_no_trees_or_edits(spark):
    trees_df = fingerprint_documents(make_text_df(spark, []))
    assert trees_df.collect() == locate_edits(trees_df, trees_df).collect() == []
