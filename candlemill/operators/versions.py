"""Slowly changing dimension (SCD) Type 2 history: every version of a record with its validity period.

A version is open while its `valid_to` is null. It is closed when a tracked column changes or the record
is missing from a run. A record that reappears starts a new version. Untracked columns keep the
values they had when the version started.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

from candlemill.functions.times import moment, moment_sql
from candlemill.operators.skew import measure_skew


@dataclass(frozen=True)
class ScdConfig:
    """A record's business key and the tracked columns that trigger a new version when they change.

    `tolerances` maps a computed column to the absolute difference below which two values are considered equal.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    tolerances: Mapping[str, float] = field(default_factory=dict)

    def state(self) -> Column:
        """Return the tracked columns as a struct."""
        return struct(*self.tracked)

    def agrees_with(self, struct_col: str) -> Column:
        """Check whether the tracked columns match those in `struct_col`. Null equals null and NaN equals NaN."""

        def build_match_sql(name: str) -> str:
            equality_sql = f"`{name}` <=> {struct_col}.`{name}`"
            if name not in self.tolerances:
                return equality_sql
            return f"({equality_sql} OR (abs(`{name}` - {struct_col}.`{name}`) < {self.tolerances[name]}) IS TRUE)"

        return expr(
            " AND ".join(
                [f"{struct_col} IS NOT NULL", *map(build_match_sql, self.tracked)]
            )
        )

    def has_key(self) -> Column:
        """Check that all key columns are non-null, since later runs cannot match a null key."""
        return reduce(and_, (col(key).isNotNull() for key in self.keys))


def is_open() -> Column:
    """True for a record's current version."""
    return col("valid_to").isNull()


def is_closed() -> Column:
    """True for a superseded or deleted version. Closed versions are immutable."""
    return col("valid_to").isNotNull()


def is_valid_at(as_of: Column) -> Column:
    """True for a version that was current at the `as_of` timestamp."""
    return (col("valid_from") <= as_of) & (is_open() | (col("valid_to") > as_of))


def status() -> Column:
    """Return CURRENT for an open version and HISTORICAL otherwise."""
    return when(is_open(), "CURRENT").otherwise("HISTORICAL")


def next_run_ts(run_timestamps: Sequence[datetime]) -> Column:
    """Return the timestamp after the row's `run_ts` in the ascending `run_timestamps`, or null for the last run."""
    ts_array = expr(f"array({', '.join(map(moment_sql, run_timestamps))})").cast(
        "array<timestamp_ntz>"
    )
    return get(ts_array, array_position(ts_array, col("run_ts")).cast("int"))


def _version_id(config: ScdConfig, valid_from: Column) -> Column:
    """Hash the key, `valid_from` and tracked columns into a surrogate key that is stable across reruns."""
    return md5(concat_ws("|", *config.keys, valid_from, xxhash64(*config.tracked)))


def _with_scd_columns(
    df: DataFrame, config: ScdConfig, valid_from: Column, valid_to: Column
) -> DataFrame:
    return df.select(
        _version_id(config, valid_from).alias("scd_id"),
        "*",
        valid_from.alias("updated_at"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def build_initial_versions(
    snapshot: DataFrame, config: ScdConfig, run_ts: datetime
) -> DataFrame:
    """Build the initial history with one open version per record. `snapshot` must have one row per key."""
    return _with_scd_columns(
        snapshot.filter(config.has_key()),
        config,
        moment(run_ts),
        lit(None).cast("timestamp_ntz"),
    )


def build_versions_from_runs(
    snapshots: DataFrame, config: ScdConfig, run_timestamps: Sequence[datetime]
) -> DataFrame:
    """Build the history for all runs with a single sort. `run_timestamps` must be in ascending order.

    `snapshots` holds a full snapshot for each run, with at most one row per key and `run_ts`, so the number
    of runs bounds the rows per key. An empty snapshot closes all open versions.
    """
    window = Window.partitionBy(*config.keys).orderBy("run_ts")
    is_unchanged_next_run = col("_next_seen").eqNullSafe(
        col("_following_run")
    ) & config.agrees_with("_next_state")
    flagged_df = (
        snapshots.filter(config.has_key())
        .withColumns(
            {
                "_following_run": next_run_ts(run_timestamps),
                "_next_state": lead(config.state()).over(window),
                "_next_seen": lead("run_ts").over(window),
            }
        )
        .withColumn("_is_last", ~is_unchanged_next_run)
        .withColumn("_is_first", lag("_is_last", 1, True).over(window))
    )
    # Once intermediate rows are filtered out, a version's last row immediately follows its first.
    valid_to = when(col("_is_last"), col("_following_run")).otherwise(
        lead("_following_run").over(window)
    )
    first_rows = (
        flagged_df.filter("_is_first OR _is_last")
        .withColumn("_ends", valid_to)
        .filter("_is_first")
    )
    versions = _with_scd_columns(
        first_rows.select(*snapshots.columns, "_ends"),
        config,
        col("run_ts"),
        col("_ends"),
    )
    return versions.drop("run_ts", "_ends")


def _match_open_versions(
    open_versions: DataFrame,
    new_versions: DataFrame,
    config: ScdConfig,
    since: datetime,
) -> DataFrame:
    """Full outer join new versions to the open versions (as `_stored`) with the same key and state at `since`.

    A corrupt history may have any number of open versions per key. Spark cannot split a skewed partition
    in a full outer join, so a skewed history uses a left join and an anti join instead.
    """
    stored = open_versions.select(struct("*").alias("_stored"))
    same_key = reduce(and_, (col(key) == col("_stored")[key] for key in config.keys))
    is_from_first_run = col("valid_from") == moment(since)
    same_state = config.agrees_with("_stored")
    if measure_skew(open_versions, config.keys).is_even:
        # `least` acts as AND but stops Spark from extracting extra join keys, so versions partitioned by key need no shuffle.
        return new_versions.join(
            stored, same_key & least(is_from_first_run, same_state), "full"
        )
    join_condition = same_key & is_from_first_run & same_state
    stored_states = open_versions.select(
        struct(*config.keys, *config.tracked).alias("_stored")
    ).distinct()
    unmatched = new_versions.join(stored_states, join_condition, "left_anti")
    return stored.join(new_versions, join_condition, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def merge_scd_history(
    history: DataFrame, new_versions: DataFrame, config: ScdConfig, since: datetime
) -> DataFrame:
    """Merge `new_versions`, built from the runs starting at `since`, into the stored `history`.

    A stored open version that is unchanged in the run at `since` is kept in place of the matching new
    version. All other open versions are closed at `since`. Closed versions and those with a null key
    column pass through unchanged. The result has the same columns as `history`.
    """
    is_mergeable = is_open() & config.has_key()
    # Most new versions match a stored one, so compute IDs after the join and only for unmatched versions.
    joined = _match_open_versions(
        history.filter(is_mergeable),
        new_versions.select(*history.columns).drop("scd_id"),
        config,
        since,
    )
    new_cols = {name: col(name) for name in history.columns} | {
        "scd_id": _version_id(config, col("valid_from"))
    }
    is_new = col("_stored").isNull()
    is_expired = col("valid_from").isNull()
    merged_cols = {
        name: when(is_new, value).otherwise(col("_stored")[name])
        for name, value in new_cols.items()
    }
    merged_cols["valid_to"] = when(is_expired, moment(since)).otherwise(col("valid_to"))
    return history.filter(~is_mergeable).union(joined.select(*merged_cols.values()))
