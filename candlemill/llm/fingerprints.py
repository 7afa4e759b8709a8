"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing subtrees locate edits.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line or a paragraph
whose digest is below a threshold (one in eight). Boundaries do not depend on position, so an insertion leaves all
other sections unchanged. The leaves are sentences, so texts without line breaks can still match partially.
This module uses only DataFrame operations, and the cost is linear in text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    col,
    concat,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from candlemill.llm.frames import let, text_or_empty
from candlemill.scratch import materialize

_DIGEST_CHARS = 64
_SECTION_BOUNDARY_THRESHOLD = "2"

# Split on exactly one space after terminal punctuation, so a paragraph can be reconstructed from its sentences.
_SENTENCE_SPLIT_PATTERN = " (?<=[.!?] )"


def _digest(level: str, content: Column) -> Column:
    """Hash `content` with a `level` prefix for domain separation, so a sentence cannot collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, array_join(children["digest"], ""))


def _sentence_node(text: Column) -> Column:
    return struct(
        _digest("sentence", text).alias("digest"), length(text).alias("n_chars")
    )


def _paragraph_node(line: Column) -> Column:
    def build_paragraph(sentences: Column) -> Column:
        digest = _parent_digest("paragraph", sentences)
        return struct(
            digest.alias("digest"),
            length(line).alias("n_chars"),
            sentences.alias("sentences"),
        )

    return let(
        transform(split(line, _SENTENCE_SPLIT_PATTERN), _sentence_node), build_paragraph
    )


def _section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_last = index == size(paragraphs) - 1
        return when(
            is_last
            | (paragraph["n_chars"] == 0)
            | (paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        digest = _parent_digest("section", children)
        return struct(
            digest.alias("digest"),
            start.alias("first_paragraph"),
            children.alias("paragraphs"),
        )

    def split_into_sections(ends: Column) -> Column:
        return zip_with(
            F.slice(concat(array(lit(0)), ends), 1, size(ends)), ends, build_section
        )

    return let(
        array_compact(transform(paragraphs, get_section_end)), split_into_sections
    )


def _root_node(sections: Column) -> Column:
    return struct(
        _parent_digest("root", sections).alias("root"), sections.alias("sections")
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a `root` hash over `sections`, `paragraphs` and `sentences`, each with a `digest`. Treat null as empty."""
    return let(
        let(
            transform(split(text_or_empty(text), "\n"), _paragraph_node), _section_nodes
        ),
        _root_node,
    )


def _weighted_nodes(tree: Column) -> Column:
    """Encode the root and each leaf as a string (digest followed by weight) so array set functions can hash them."""
    leaves = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
    weighted_leaves = transform(
        leaves,
        lambda leaf: concat(leaf["digest"], (leaf["n_chars"] + 1).cast("string")),
    )
    return array_append(weighted_leaves, concat(tree["root"], lit("1")))


def _total_weight(nodes: Column) -> Column:
    weights = transform(
        nodes, lambda node: substr(node, lit(_DIGEST_CHARS + 1)).cast("long")
    )
    return aggregate(weights, lit(0).cast("long"), lambda total, weight: total + weight)


def tree_similarity(tree: Column, other_tree: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct sentences. Only identical texts score 1."""
    return let(
        transform(array(tree, other_tree), _weighted_nodes),
        lambda pair: _total_weight(array_intersect(pair[0], pair[1]))
        / _total_weight(array_union(pair[0], pair[1])),
    )


def fingerprint_documents(
    documents: DataFrame, text_column: str = "text", tree_column: str = "tree"
) -> DataFrame:
    """Add the Merkle tree of each document's full text, without a shuffle.

    Null text is treated as empty, giving a single blank paragraph. Duplicate rows get identical trees. Other columns
    pass through, including nulls, but an existing `tree_column` is overwritten. Empty input produces empty output.
    """
    return documents.withColumn(tree_column, merkle_tree(text_column))


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes with no matching digest in the other version of the same document."""
    counterparts = nodes.select("id", "digest", (~col("is_new")).alias("is_new"))
    return nodes.join(counterparts, ["id", "digest", "is_new"], "anti")


def _diff_children(nodes: DataFrame, level: str, *parent_columns: str) -> DataFrame:
    """Explode unmatched nodes and return their unmatched children, with each child's index in the `level` column."""
    children = materialize(nodes).select(
        "id", "is_new", *parent_columns, posexplode(f"{level}s").alias(level, "child")
    )
    return _find_unmatched_nodes(
        children.select("id", "is_new", *parent_columns, level, "child.*")
    )


def locate_edits(
    old: DataFrame,
    new: DataFrame,
    id_column: str = "doc_id",
    tree_column: str = "tree",
    by_sentence: bool = False,
) -> DataFrame:
    """Return the paragraphs `removed` and `added` between two corpus versions, using only their fingerprints.

    Only documents with differing roots are expanded, and within them only the unmatched sections. Section and
    paragraph indices are zero-based within each version. A document present in only one version is reported as
    entirely removed or added. Moved paragraphs are not reported, and rows with a null id are ignored.

    With `by_sentence`, return one row per changed `sentence`, with a zero-based index within its paragraph.
    """

    def select_roots(df: DataFrame, is_new: bool) -> DataFrame:
        tree = col(tree_column)
        columns = [col(id_column), lit(is_new), tree["root"], tree["sections"]]
        return (
            df.select(*columns)
            .toDF("id", "is_new", "digest", "sections")
            .filter("id IS NOT NULL")
        )

    roots = _find_unmatched_nodes(
        select_roots(old, False).union(select_roots(new, True))
    )
    paragraphs = _diff_children(
        _diff_children(roots, "section"), "paragraph", "section", "first_paragraph"
    )
    edits = paragraphs.withColumn("paragraph", expr("first_paragraph + paragraph"))
    index_columns = ["section", "paragraph"]
    if by_sentence:
        edits = _diff_children(edits, "sentence", *index_columns)
        index_columns = [*index_columns, "sentence"]
    change_type = when(col("is_new"), "added").otherwise("removed").alias("change")
    return edits.select(
        col("id").alias(id_column), change_type, *index_columns, "n_chars"
    )
