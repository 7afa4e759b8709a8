from collections import Counter, defaultdict
from random import Random

import pytest

from candlemill.llm import queries
from candlemill.llm.boilerplate import (
    line_occurrences,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from candlemill.llm.frames import BROADCAST_BYTES_SETTING, read_corpus_table
from candlemill.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    has_python_operator,
    with_conflicting_columns,
)

WHITESPACE = " \t\v\f\r"


def make_site_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    ).coalesce(3)


def reference_remove_boilerplate(rows, min_sites, keep_first=True):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, source, text in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)] |= {source} - {None}
            doc_ids_by_line[line.strip(WHITESPACE)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        return (
            not line
            or len(sites_by_line[line]) < min_sites
            or (keep_first and doc_id == min(doc_ids_by_line[line]))
        )

    cleaned_rows = Counter()
    for doc_id, source, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, line.strip(WHITESPACE))
        ]
        cleaned_rows[
            doc_id,
            source,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        ] += 1
    return cleaned_rows


def test_edge_case_rows_match_reference(any_spark):
    rows = [
        (page, f"site{page % 4}", f"Own {page}\n\n Share this\r\nHome of {page % 4}")
        for page in range(40)
    ]
    rows += [(50 + i, f"site{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [
        (None, "site1", "Share this"),
        (None, None, "Share this\nShare this\nno site"),
        rows[7],
        (7, "x", "y"),
    ]
    rows += [
        (99, "site2", f"{generate_text(Random(1), 30_000, 2)}\nShare this\n"),
        (98, None, "Home of 1"),
    ]
    docs_df = with_conflicting_columns(
        make_site_df(any_spark, rows), "id", "site", "line", "hit_id", "removed_lines"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == docs_df.columns
    assert Counter(
        cleaned_df.select("doc_id", "source", "text", "removed_lines").collect()
    ) == reference_remove_boilerplate(rows, 3)
    assert cleaned_df.select("hit_id", "line").distinct().collect() == [
        ("own hit_id", "own line")
    ]


def test_lines_near_threshold_are_classified_exactly_despite_sketch_error(spark):
    site_counts = (*range(180, 221), 20, 600)
    rows = [
        (site, f"s{site}", "\n".join(f"on {n} sites" for n in site_counts if site < n))
        for site in range(600)
    ]
    docs_df = make_site_df(spark, rows)
    sketches_df = build_site_sketches(
        line_occurrences(docs_df, "doc_id", "text", "source"), sketch_bits=7
    )
    assert sorted(
        row[0] for row in sketches_df.selectExpr("hll_sketch_estimate(sites)").collect()
    ) != sorted(site_counts)
    cleaned_df = remove_boilerplate(
        docs_df, min_sites=200, keep_first=False, sketch_bits=7
    )
    assert Counter(cleaned_df.collect()) == reference_remove_boilerplate(
        rows, 200, keep_first=False
    )
    assert not has_python_operator(sketches_df) and not has_python_operator(cleaned_df)


def test_frequent_line_near_threshold_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    line_hash_expr = "CASE WHEN id < 4 THEN 'on four sites' WHEN id < 100 THEN string(id) ELSE 'footer' END AS line_hash"
    occurrences_df = session.range(0, 200_000, 1, 4).selectExpr(
        "id", "nullif(id % 6, 5) AS site", line_hash_expr
    )
    boilerplate_df = find_boilerplate_lines(occurrences_df, min_sites=5)
    assert boilerplate_df.collect() == [("footer", 100)]
    assert "skew=true" in get_physical_plan(boilerplate_df)


def test_cleaned_documents_query_matches_reference(spark, medium_data):
    rows = (
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "source", "text")
        .collect()
    )
    assert Counter(
        queries.cleaned_documents(spark, medium_data).drop("n_chars").collect()
    ) == reference_remove_boilerplate(rows, 5)


def test_handles_empty_input_and_rejects_min_sites_below_two(spark):
    assert remove_boilerplate(make_site_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two sites"):
        remove_boilerplate(make_site_df(spark, []), min_sites=1)
