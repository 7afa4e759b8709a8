"""Build a globally sorted index of archived captures with an external merge sort.

Each archive file's captures are sorted locally into one run. The runs are then range-partitioned, and each task
merges its slices of all runs with a loser tree. Partitioning uses the full sort key, so even the captures of a
single URL can be distributed across tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    substring,
)

from candlemill.llm.frames import broadcast_if_small, text_or_empty
from candlemill.llm.workers import map_rows
from candlemill.scratch import materialize
from candlemill.session import create_local_dataframe

_SORT_KEY = ("url_key", "timestamp", "file", "offset")
_DETAIL_COLUMNS = (
    "length",
    "url",
    "page_id",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
)

# Capture groups: host, path and query string.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(?::80|:443)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as `org,example,blog)/page?a=1&b=2`.

    The key is lower-cased and omits the scheme, `www`, default port, trailing slash and fragment. The host is reversed
    so that a domain's pages sort together, and query parameters are sorted.
    """
    host, path, query = (
        regexp_extract(lower(text_or_empty(url)), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    host_and_path = concat(
        array_join(reverse(split(host, r"\.")), ","), lit(")/"), btrim(path, lit("/"))
    )
    return concat_ws("?", host_and_path, sorted_query)


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """K-way merge runs sorted by their entries' first field, using a loser tree with one comparison per level.

    The runs are the leaves. Each internal node stores the run that lost its comparison, so advancing the winning
    run only repeats the comparisons on its path to the root. Ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(heads)

    def precedes(run: int, other_run: int) -> bool:
        if heads[run] is None or heads[other_run] is None:
            return heads[other_run] is None
        return (heads[run][0], run) < (heads[other_run][0], other_run)

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_range(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge the run slices in this range partition, appending the partition id and local rank to each row."""
    runs = groupby(rows, itemgetter(-1, _SORT_KEY.index("file")))
    slices = [[(row[: len(_SORT_KEY)], row) for row in run] for _, run in runs]
    partition_id = TaskContext.get().partitionId()
    return (
        (*row, partition_id, rank) for rank, (_, row) in enumerate(merge_runs(slices))
    )


def _sorted_runs(records: DataFrame) -> DataFrame:
    """Sort index entries into runs and add `run_rank`. A run is one file's rows within one partition (`sorter`)."""
    timestamp = substring(regexp_replace(text_or_empty("warc_date"), r"\D", ""), 1, 14)
    entries = records.withColumns(
        {"url_key": url_key("url"), "timestamp": timestamp}
    ).select(*_SORT_KEY, *_DETAIL_COLUMNS)
    run_columns = {
        "sorter": spark_partition_id(),
        "run_rank": monotonically_increasing_id(),
    }
    return entries.sortWithinPartitions("file", *_SORT_KEY).withColumns(run_columns)


def build_capture_index(records: DataFrame, range_entries: int = 50_000) -> DataFrame:
    """Rank the output of `read_archives` by `url_key` and `timestamp`, breaking ties by file and offset.

    Each capture gets a zero-based global `position` and a sequence number within its URL: `capture_no` of
    `n_captures`. Each task merges about `range_entries` captures. Null URLs and dates are treated as empty strings,
    and other columns are ignored. Empty input produces empty output.
    """
    runs = materialize(_sorted_runs(records))
    partitioned = runs.repartitionByRange(
        max(math.ceil(runs.count() / range_entries), 1), *_SORT_KEY
    )
    slices = partitioned.sortWithinPartitions("run_rank").drop("run_rank")
    merged = materialize(
        map_rows(
            slices, _merge_range, f"{slices.schema.toDDL()}, range_no int, rank long"
        )
    )

    # The offsets DataFrame has one row per merge task. Spark knows its size and broadcasts it only if it is small.
    partition_sizes = dict(sorted(merged.groupBy("range_no").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    indexed = merged.join(
        create_local_dataframe(
            records.sparkSession, offsets, "range_no int, start long"
        ),
        "range_no",
    )
    indexed = indexed.select(
        *_SORT_KEY, *_DETAIL_COLUMNS, (col("start") + col("rank")).alias("position")
    )

    url_stats = indexed.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("count")
    )
    return indexed.join(
        broadcast_if_small(url_stats.filter("count > 1")), "url_key", "left"
    ).select(
        *indexed.columns,
        (col("position") - coalesce("first", "position") + 1).alias("capture_no"),
        coalesce("count", lit(1)).alias("n_captures"),
    )
