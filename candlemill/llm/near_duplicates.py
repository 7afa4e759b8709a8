"""Cluster near-duplicate documents with LSH banding of HyperMinHash registers, verified on full shingle sets.

Candidate pairs are never materialized, since one cluster of duplicates may cover a large part of the corpus:

1. Documents with identical shingle sets are deduplicated before banding.
2. Each document that shares a band joins the candidate group (`family`) of the smallest id in its buckets. Groups
   are hash-partitioned into blocks of bounded size, and a task links the documents of one block. The group's most
   central document (`hub`) is replicated to all its blocks, so a cluster of any size is connected in linear time.
3. In large groups, the shingles unique to each document are counted. These counts prune most documents that only
   share a passage, also in linear time.
4. Remaining unconnected documents that share a band are compared in *tiles* (pairs of blocks). This fallback is
   exact: bucket sizes are not capped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.llm import hyperminhash
from candlemill.llm.components import connected_components
from candlemill.llm.frames import broadcast_if_small
from candlemill.llm.words import (
    chunk_batches,
    to_list_array,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from candlemill.llm.workers import Batches, map_batches
from candlemill.scratch import materialize

_SKETCH_SCHEMA = "id long, n_shingles long, digest binary, bands array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Similarity criteria and per-task size limits for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.
    `miss_rate` is the LSH false negative rate for pairs exactly at the threshold; it is far lower for closer pairs.
    A block holds about `block_documents` documents, or fewer if they total more than `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_documents: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )


def _to_fraction(threshold: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio to avoid rounding errors for pairs exactly at the threshold."""
    return Fraction(threshold).limit_denominator().as_integer_ratio()


def _build_sketches(
    texts: DataFrame, config: MatchConfig, with_sets: bool
) -> DataFrame:
    """Compute each text's shingle count, set digest and band keys; `with_sets` adds its registers and shingle set."""
    band_width = hyperminhash.band_width(config.threshold, config.miss_rate)

    def sketch(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            sets = hyperminhash.shingle_sets(
                split_words(chunk["text"].to_pylist()), config.shingle_words
            )
            sizes = np.array([len(shingles) for shingles in sets])
            registers = hyperminhash.build_sketches(sets)
            # Skip sets so small that one extra shingle puts them below the threshold: they only match identical sets.
            needs_bands = sizes / (sizes + 1) >= config.threshold
            band_keys = hyperminhash.band_keys(registers[needs_bands], band_width)
            columns = {
                "id": chunk["id"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": to_list_array(
                    lengths_to_offsets(needs_bands * band_keys.shape[1]),
                    band_keys.ravel(),
                ),
            }
            if with_sets:
                columns["registers"] = [row.tobytes() for row in registers]
                columns["shingles"] = to_list_array(
                    lengths_to_offsets(sizes), np.concatenate(sets).view(np.int64)
                )
            yield pa.record_batch(columns)

    return map_batches(
        texts,
        sketch,
        _SKETCH_SCHEMA
        + (", registers binary, shingles array<long>" if with_sets else ""),
    )


def _link_tile(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return, for each document in a tile, the lowest row index in its connected component.

    Documents with the same label start out connected. Rows with `on_right` must come last and are only compared
    with the left side; `diagonal` tiles compare all pairs. Already connected pairs are skipped. Any other pair must
    share a band, pass the Jaccard estimate filter and meet the threshold on its full shingle sets to be linked.
    """
    _, first_rows, label_codes = np.unique(
        tile["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[label_codes]
    n_left = np.count_nonzero(~tile["on_right"].to_numpy())
    is_diagonal = tile["diagonal"][0].as_py()
    if not is_diagonal and n_left in (0, len(tile)):
        return roots

    sizes = tile["n_shingles"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    sets = np.split(codes, offsets[1:-1])
    max_overlap = np.add.reduceat(doc_freqs[codes] > 1, offsets[:-1], dtype=np.int64)
    numerator, denominator = _to_fraction(threshold)
    min_estimate = hyperminhash.min_jaccard_estimate(threshold)
    shingle_mask = np.zeros(len(doc_freqs), bool)

    for row in range(n_left):
        others = np.arange(row + 1 if is_diagonal else n_left, len(tile))
        min_overlap = -(-numerator * (sizes + sizes[row]) // (numerator + denominator))
        others = others[
            (
                (roots != roots[row])
                & (np.minimum(max_overlap, max_overlap[row]) >= min_overlap)
            )[others]
        ]
        others = others[(bands[others] == bands[row]).any(axis=1)]
        if not len(others):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        shingle_mask[sets[row]] = True
        for other in others[estimates >= min_estimate]:
            if (
                roots[other] != roots[row]
                and np.count_nonzero(shingle_mask[sets[other]]) >= min_overlap[other]
            ):
                min_root, max_root = sorted((roots[row], roots[other]))
                roots[roots == max_root] = min_root
        shingle_mask[sets[row]] = False
    return roots


def _links(visits: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Shuffle each document's shingle set to its assigned (`block`, `other`) tiles and return (`id`, `root`) edges.

    A tile emits at most one edge per document. If the tile has a hub, the hub is the root of its component.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("on_right", "ascending"), ("is_hub", "descending"), ("id", "ascending")]
        )
        roots = _link_tile(tile, threshold)
        ids = tile["id"].to_numpy()
        labels = tile["label"].to_numpy()
        is_new_edge = labels != labels[roots]
        return pa.table({"id": ids[is_new_edge], "root": ids[roots[is_new_edge]]})

    tiles = visits.select(
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
        (col("block") > col("other")).alias("on_right"),
        (col("block") == col("other")).alias("diagonal"),
        "id",
        "label",
        "is_hub",
    )
    return materialize(
        tiles.join(sets, "id")
        .groupBy("left", "right")
        .applyInArrow(find_edges, "id long, root long")
    )


def _block(group_column: str, block_index: Column) -> Column:
    return xxhash64(group_column, block_index.cast("long"))


def _home_block(group_column: str) -> Column:
    return _block(group_column, pmod(xxhash64("id"), "blocks"))


def _all_blocks(group_column: str, count: str) -> Column:
    return transform(
        sequence(lit(0), col(count) - 1),
        lambda block_index: _block(group_column, block_index),
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared LSH bucket, with the bucket's `size` and smallest id (`first`)."""
    entries = sketches.select("id", "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    return materialize(
        entries.join(broadcast_if_small(buckets.filter("size > 1")), "bucket")
    )


def _assign_candidate_groups(members: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each candidate's group (`family`) and block `load`, plus the group's `hub` and number of `blocks`."""
    load = greatest(
        F.max("n_shingles") / config.block_shingles, lit(1 / config.block_documents)
    )
    candidates = members.groupBy("id").agg(
        F.min("first").alias("family"),
        F.sum("size").alias("centrality"),
        load.alias("load"),
    )
    candidates = materialize(candidates)
    groups = candidates.groupBy("family").agg(
        max_by("id", struct("centrality", "id")).alias("hub"),
        ceil(F.sum("load")).alias("blocks"),
    )
    return candidates.join(broadcast_if_small(groups), "family")


def _assign_home_blocks(groups: DataFrame) -> DataFrame:
    """Assign each candidate to one block, and replicate each hub to every block of its group."""
    is_hub = col("id") == col("hub")
    blocks = when(is_hub, _all_blocks("family", "blocks")).otherwise(
        array(_home_block("family"))
    )
    assigned = groups.select(
        "id",
        col("id").alias("label"),
        is_hub.alias("is_hub"),
        explode(blocks).alias("block"),
    )
    return assigned.withColumn("other", col("block"))


def _compute_mismatch_budgets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each id's count of shingles unique to its set (`private`) and remaining mismatch budget (`allowance`).

    Unique shingles are in a pair's union but not its intersection, so their combined count can be at most
    (1 - threshold) / threshold times the maximum possible overlap. The budget is how many the other document may have.
    """
    numerator, denominator = _to_fraction(threshold)
    keyed = sets.withColumn("owner", xxhash64("digest"))
    by_shingle = keyed.select("owner", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    counts = (
        keyed.select("id", "owner", "n_shingles")
        .join(unique.groupBy("owner").count(), "owner", "left")
        .fillna(0)
    )
    budget = expr(
        f"(n_shingles - count) * {denominator - numerator} DIV {numerator} - count"
    )
    return counts.groupBy("id").agg(
        F.min("count").alias("private"), F.max(budget).alias("allowance")
    )


def _assign_subgroups(
    groups: DataFrame, block_edges: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each candidate a subgroup (`camp`) and the `label` of its current connected component.

    A single-block group is one subgroup. A multi-block (`divided`) group splits in two: documents connected to the hub,
    which need not be compared with each other, and the rest. Only multi-block groups get mismatch budgets.
    """
    labelled = groups.join(block_edges, "id", "left").select(
        "id",
        "family",
        "hub",
        "load",
        coalesce("root", "id").alias("label"),
        (col("blocks") > 1).alias("divided"),
    )
    in_hub_component = col("divided") & (col("label") == col("hub"))
    subgroups = labelled.withColumn("camp", xxhash64("family", in_hub_component)).drop(
        "family", "hub"
    )
    multi_block_sets = sets.join(
        broadcast_if_small(groups.filter("blocks > 1").select("id")), "id", "semi"
    )
    return materialize(
        subgroups.join(
            _compute_mismatch_budgets(multi_block_sets, threshold), "id", "left"
        )
    )


def _assign_cross_subgroup_blocks(
    members: DataFrame, subgroups: DataFrame
) -> DataFrame:
    """Return block assignments covering all pairs that share a band, have not been compared and could still be linked.

    A document is routed to every subgroup with a potential match in one of its buckets. Only these documents are
    partitioned into the subgroups' blocks.
    """
    candidates = materialize(members.select("bucket", "id").join(subgroups, "id"))
    bucket_stats = candidates.groupBy("bucket", col("camp").alias("host")).agg(
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        F.min("private").alias("least_private"),
        F.max("allowance").alias("most_allowed"),
    )
    routes = (
        candidates.join(materialize(bucket_stats), "bucket")
        .filter("(host != camp OR divided) AND (lowest != label OR highest != label)")
        .filter("(least_private <= allowance AND private <= most_allowed) IS NOT FALSE")
    )
    routes = materialize(
        routes.select("id", "label", "load", "camp", "host").distinct()
    )
    sizes = broadcast_if_small(
        routes.drop("host")
        .distinct()
        .groupBy("camp")
        .agg(ceil(F.sum("load")).alias("blocks"))
    )
    return (
        routes.join(sizes, "camp")
        .join(sizes.toDF("host", "host_blocks"), "host")
        .select(
            "id",
            "label",
            lit(False).alias("is_hub"),
            _home_block("camp").alias("block"),
            explode(_all_blocks("host", "host_blocks")).alias("other"),
        )
    )


def near_duplicate_groups(
    documents: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Words are split on ASCII whitespace, only A to Z are lower-cased, and texts are never truncated. Null or blank
    text has an empty shingle set and matches nothing. Rows with the same id are treated as one document, which can
    match on any of their texts. Rows with a null id cannot be referenced, so they are kept with a null component.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    sketches = materialize(_build_sketches(texts, config, with_sets=False))
    valid = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    by_digest = valid.groupBy("digest").agg(
        F.min("id").alias("root"), F.max("id").alias("last")
    )
    with_root = valid.join(
        broadcast_if_small(by_digest.filter("root < last").drop("last")),
        "digest",
        "left",
    )
    exact_edges = with_root.filter("root < id").select("id", "root")

    members = _bucket_members(with_root.filter("root IS NULL OR root = id"))
    groups = _assign_candidate_groups(members, config)
    candidate_texts = texts.join(broadcast_if_small(groups.select("id")), "id", "semi")
    sets = materialize(
        _build_sketches(candidate_texts, config, with_sets=True).filter(
            "size(bands) > 0"
        )
    )
    block_edges = _links(_assign_home_blocks(groups), sets, config.threshold)
    subgroups = _assign_subgroups(groups, block_edges, sets, config.threshold)
    cross_block_edges = _links(
        _assign_cross_subgroup_blocks(members, subgroups), sets, config.threshold
    )

    components = connected_components(
        materialize(exact_edges.union(block_edges).union(cross_block_edges).distinct())
    )
    component = coalesce("component", "id")
    return sketches.join(components, col("id") == col("node"), "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts first. Rows with a null id and documents
    without words are always kept.
    """
    groups = near_duplicate_groups(documents, config, id_column, text_column).filter(
        col(id_column).isNotNull()
    )
    id_stats = groups.groupBy(id_column).agg(
        bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    unique = documents.join(
        broadcast_if_small(duplicates.select(id_column)), id_column, "anti"
    ).to(documents.schema)
    if duplicates.filter("kept").isEmpty():
        return unique
    same_id_rows = documents.join(
        broadcast_if_small(duplicates.filter("kept").select(id_column)),
        id_column,
        "semi",
    )
    deduplicated = same_id_rows.groupBy(id_column).agg(
        min_by(struct("*"), to_utf8_bytes(text_column)).alias("row")
    )
    return unique.unionByName(deduplicated.select("row.*"))
