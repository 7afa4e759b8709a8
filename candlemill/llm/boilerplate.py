"""Remove lines that appear on many different sites, such as cookie notices and share buttons.

Boilerplate is detected by distinct site count, so a line repeated only within one site is kept.
This module uses only DataFrame operations, and lines are shuffled as 128-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from candlemill.llm.frames import let, broadcast_if_small, unique_column_name
from candlemill.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Sketch estimates within this many standard errors of the threshold are treated as borderline.
_MARGIN_STD_ERRORS = 6


def _split_lines(text_column: str) -> Column:
    return split(text_column, "\n")


def line_occurrences(
    documents: DataFrame, id_column: str, text_column: str, site_column: str
) -> DataFrame:
    """Return one row per non-blank line, with its document key, `site`, `line_no` and the trimmed line's `line_hash`."""
    keyed = documents.select(
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
        when(col(site_column).isNotNull(), xxhash64(site_column)).alias("site"),
        col(text_column).alias("text"),
    )
    lines = keyed.select(
        "id",
        "text_hash",
        "site",
        posexplode(_split_lines("text")).alias("line_no", "line"),
    )
    trimmed = lines.withColumn("line", btrim("line", lit(" \t\v\f\r"))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line_hash", unhex(md5("line"))).drop("line")


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return a HyperLogLog sketch of each line's `sites`, and its minimum document id as `first_id`.

    Each task builds partial sketches that are then merged, so hot keys shuffle little data.
    """
    return occurrences.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites"),
        F.min("id").alias("first_id"),
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find lines on at least `min_sites` sites using sketch estimates, with exact counts for borderline cases."""
    margin = max(min_sites * _MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2), 1)
    sketches = build_site_sketches(occurrences, sketch_bits)
    estimates = sketches.select(
        "line_hash", "first_id", hll_sketch_estimate("sites").alias("estimate")
    )
    candidates = materialize(estimates.filter(col("estimate") >= min_sites - margin))
    is_above_margin = col("estimate") > min_sites + margin

    borderline = occurrences.join(
        broadcast_if_small(candidates.filter(~is_above_margin).drop("estimate")),
        "line_hash",
    )
    # Deduplicate on a struct: plain columns would reuse the join's partitioning and stop Spark splitting skewed partitions.
    line_sites = borderline.select(
        struct("line_hash", "first_id", "site").alias("sighting")
    ).distinct()
    site_counts = (
        line_sites.select("sighting.*")
        .groupBy("line_hash", "first_id")
        .agg(count("site").alias("n_sites"))
    )
    confirmed = site_counts.filter(col("n_sites") >= min_sites)
    return (
        candidates.filter(is_above_margin)
        .drop("estimate")
        .union(confirmed.drop("n_sites"))
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = True,
    sketch_bits: int = SKETCH_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    count_column: str = "removed_lines",
) -> DataFrame:
    """Return every row with boilerplate lines removed from its text and the number removed in `count_column`.

    With `keep_first`, each line is retained in the lowest-id document that contains it. Without this, an article
    copied by many sites would be removed from the corpus entirely.

    Lines are split on line feeds and trimmed for comparison only; retained lines are unchanged. Blank lines are
    always retained, null text stays null, and text containing only boilerplate becomes empty. Null sites do not count
    towards `min_sites`, but their documents are still cleaned. A null id never counts as first, and duplicate rows
    are cleaned identically. Other columns pass through, but an existing `count_column` is overwritten. Empty input
    produces empty output.
    """
    if min_sites < 2:
        raise ValueError("a line on fewer than two sites is not shared")
    occurrences = materialize(
        line_occurrences(documents, id_column, text_column, site_column)
    )
    boilerplate = broadcast_if_small(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    lines_to_remove = occurrences.join(boilerplate, "line_hash")
    if keep_first:
        lines_to_remove = lines_to_remove.filter("id IS NULL OR id != first_id")
    hits = lines_to_remove.groupBy("id", "text_hash").agg(collect_set("line_no"))

    hit_id, hit_hash, hit_lines = (
        unique_column_name(documents, name)
        for name in ("hit_id", "hit_hash", "hit_lines")
    )
    join_condition = col(id_column).eqNullSafe(col(hit_id)) & (
        xxhash64(text_column) == col(hit_hash)
    )
    joined = documents.join(
        broadcast_if_small(hits.toDF(hit_id, hit_hash, hit_lines)),
        join_condition,
        "left",
    )
    cleaned_text = let(
        _split_lines(text_column), lambda lines: _remove_lines(lines, col(hit_lines))
    )
    updated_columns = {
        text_column: when(col(hit_lines).isNull(), col(text_column)).otherwise(
            cleaned_text
        ),
        count_column: coalesce(array_size(hit_lines), lit(0)).cast("long"),
    }
    return joined.withColumns(updated_columns).drop(hit_id, hit_hash, hit_lines)
