"""Mix sources to target weights by Poisson resampling of their documents.

Uses only DataFrame operations and derives all randomness from hashes, so the mixture is deterministic regardless
of partitioning or task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from candlemill.llm.frames import broadcast_if_small, unique_column_name
from candlemill.scratch import materialize


def _hash_to_uniform(hashed: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hashed, 12) + 0.5) / float(1 << 52)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    Probability masses are tracked in log space because the first one underflows for a mean over 745.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cumulative = acc["cumulative"] + exp(acc["log_mass"])
        return struct(
            (acc["log_mass"] + log(mean / count)).alias("log_mass"),
            cumulative.alias("cumulative"),
            when(cumulative < probability, count)
            .otherwise(acc["count"])
            .alias("count"),
        )

    counts = sequence(lit(1).cast("long"), ceil(mean + 9 * sqrt(mean) + 9))
    initial = struct(
        (-mean).alias("log_mass"),
        lit(0.0).alias("cumulative"),
        lit(0).cast("long").alias("count"),
    )
    return aggregate(counts, initial, accumulate_cdf)["count"]


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    pairs = (
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    )
    mapped_weight = try_element_at(
        create_map(*pairs).cast("map<string, double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return each `source` with its `size`, `target_share` of the mixture and `rate` (expected copies per document).

    `weights` are normalized over the sources present, and unlisted sources get zero weight. By default, a source's
    weight is its size raised to 1 / `temperature`. Each document has size 1 unless `size` is given, e.g. as a token
    count; null and negative sizes count as 0. The mixture is `epochs` times the size of the corpus.
    Null is treated as a regular source value.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    doc_sizes = documents.select(
        col(source_column).cast("string").alias("source"), doc_size.alias("size")
    )
    sources = (
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    )
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    weighted = materialize(sources.withColumn("weight", weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / lit(total_weight)
    rate = share * lit(total_size) * epochs / col("size")
    return weighted.filter("weight > 0").select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    draw_column: str = "draw",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, with its source's rate as the mean, and shuffle.

    `draw_column` is a struct of the source's `target_share` and `rate`, the document's number of `copies`, the
    row's 1-based `copy_no`, and the `shuffle_key` used to repartition and sort within partitions. Each copy has its
    own key, so large sources and heavily upsampled documents do not cause partition skew.

    Sampling depends on the seed, id and text, any of which may be null; rows with the same id and text get the same
    random draw. Documents whose source has no rate are dropped. Other columns pass through, but an existing
    `draw_column` is overwritten. Empty input returns an empty DataFrame.
    """
    names = (
        "rated_source",
        "target_share",
        "rate",
        "ticket",
        "copies",
        "copy_no",
        "shuffle_key",
    )
    source, share, rate, doc_hash, copies, copy_no, key = temp_columns = [
        unique_column_name(documents, name) for name in names
    ]
    rate_lookup = broadcast_if_small(
        rates.select("source", "target_share", "rate").toDF(source, share, rate)
    )
    sampled = (
        documents.join(
            rate_lookup, col(source_column).cast("string").eqNullSafe(col(source))
        )
        .withColumn(doc_hash, xxhash64(lit(seed), id_column, text_column))
        .withColumn(
            copies, poisson_quantile(col(rate), _hash_to_uniform(col(doc_hash)))
        )
        .withColumn(
            copy_no, explode(when(col(copies) > 0, sequence(lit(1), col(copies))))
        )
        .withColumn(key, xxhash64(doc_hash, copy_no))
    )
    fields = {
        "target_share": share,
        "rate": rate,
        "copies": copies,
        "copy_no": copy_no,
        "shuffle_key": key,
    }
    draw = struct(*(col(column).alias(name) for name, column in fields.items()))
    return (
        sampled.repartition(key)
        .sortWithinPartitions(key)
        .withColumn(draw_column, draw)
        .drop(*temp_columns)
    )
