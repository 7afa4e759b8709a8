from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm import hyperminhash, near_duplicates, queries
from candlemill.llm.components import connected_components
from candlemill.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_text_df,
    with_conflicting_columns,
)


def reference_clusters(rows, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            if min_label != max_label:
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    )


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited_words[position] = generate_words(rng, 1)[0]
    return edited_words


def make_edge_case_corpus():
    """Build rows covering near-threshold clusters, a long transitive chain, a shared passage, and short and edge-case texts."""
    rng = Random(5)
    base, excluded_base, chain_words, passage = (
        generate_words(rng, size) for size in (200, 150, 300, 60)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(90)]
    texts += [
        apply_random_edits(rng, excluded_base, rng.randint(1, 3)) for _ in range(50)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 7)]
    texts += [passage + generate_words(rng, rng.randint(1, 40)) for _ in range(60)]
    texts += [base[:length] for length in range(1, 16)] + [generate_words(rng, 50_000)]
    texts += [apply_random_edits(rng, texts[-1], 20)]
    texts = [" ".join(words) for words in texts] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "a b",
        "b a",
        "a a a a a a a",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("session", "matching"),
    [
        ("spark", MatchConfig(0.8, block_documents=5)),
        ("shuffling_spark", MatchConfig(0.85, block_documents=16)),
    ],
)
def test_clusters_spanning_many_blocks_match_brute_force(request, session, matching):
    rows = make_edge_case_corpus()
    documents_df = with_conflicting_columns(
        make_text_df(request.getfixturevalue(session), rows), "id", "bucket", "kept"
    )
    assert sorted(
        near_duplicate_groups(documents_df, matching).collect()
    ) == reference_clusters(rows, matching.threshold)


def test_near_duplicates_query_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    assert sorted(
        queries.near_duplicates(spark, small_data).collect()
    ) == reference_clusters(rows, 0.85)


@pytest.fixture
def visits(monkeypatch):
    """Record how many shingle sets are assigned to tiles in the initial and subsequent comparison passes."""
    counts = []
    original_links = near_duplicates._links

    def links_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return counts


def test_large_cluster_needs_about_one_tile_assignment_per_document(spark, visits):
    rng = Random(1)
    base = generate_words(rng, 400)
    documents_df = make_text_df(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 1)))
            for doc_id in range(1_000)
        ],
    )
    groups_df = near_duplicate_groups(documents_df, MatchConfig(block_documents=20))
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(visits) < 1_200


def test_documents_sharing_only_a_passage_stay_distinct_without_comparing_all_block_pairs(
    spark, visits
):
    rng = Random(1)
    passage = generate_words(rng, 60)
    texts = [
        " ".join(passage + generate_words(rng, rng.randint(9, 20)))
        for _ in range(3_000)
    ]
    groups_df = near_duplicate_groups(
        make_text_df(spark, enumerate(texts)), MatchConfig(block_documents=20)
    )
    assert groups_df.filter("kept").count() == 3_000
    assert sum(visits) < 5 * 3_000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = generate_words(Random(2), 24)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (4, " ".join(words)),
        (7, at_threshold),
        (9, below_threshold),
        (1, "twice"),
        (1, "twice"),
        (2, "TWICE"),
    ]
    rows += [(None, "twice"), (None, None), (5, None), (6, "")]
    documents_df = with_conflicting_columns(
        make_text_df(spark, rows), "kept", "row"
    ).select("kept", "text", "doc_id", "row")
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        0,
        1,
        4,
        5,
        6,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_text_df(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "one long, other long")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 400), 500)
    ]
    assert sorted(components_df.collect()) == expected


def sketch_random_sets(size, overlap, n_other_sets):
    rng = np.random.default_rng(size)
    base_set = rng.integers(0, 2**64, size, np.uint64)
    other_sets = [
        np.append(base_set[:overlap], rng.integers(0, 2**64, size - overlap, np.uint64))
        for _ in range(n_other_sets)
    ]
    return hyperminhash.build_sketches(
        [np.sort(hashes) for hashes in (base_set, *other_sets)]
    )


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = 3 << 56 | 0b0001_1010101010_1 << 41
    registers = hyperminhash.build_sketches(
        [np.array([min_hash, min_hash + (1 << 54)], np.uint64)]
    )[0]
    assert registers[3] == 4 << 10 | 0b1010101010
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_jaccard_estimate_is_close_to_true_similarity(size):
    registers = sketch_random_sets(size, size * 9 // 10, 20)
    estimates = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.full(20, size)
    )
    assert estimates == pytest.approx(np.full(20, 9 / 11), abs=0.1)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketch_random_sets(3_000, 0, 400)
    observed = np.mean(
        [
            np.count_nonzero((left == right) & (left != 0))
            for left, right in combinations(registers, 2)
        ]
    )
    assert hyperminhash.expected_collisions(3_000, np.array([3_000]))[
        0
    ] == pytest.approx(observed, rel=0.1)


@pytest.mark.parametrize("size", [9, 45, 900])
def test_lsh_bands_collide_at_threshold_but_not_for_disjoint_sets(size):
    width = hyperminhash.band_width(0.8, 1e-5)
    similar_keys = hyperminhash.band_keys(
        sketch_random_sets(size, size * 8 // 9, 300), width
    )
    disjoint_keys = hyperminhash.band_keys(sketch_random_sets(size, 0, 300), width)
    assert (similar_keys[1:] == similar_keys[0]).any(axis=1).all()
    assert len(np.unique(disjoint_keys)) == disjoint_keys.size
