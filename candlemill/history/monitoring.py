"""Monitoring for history tables: integrity checks, growth metrics and changes between loads."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from candlemill.functions.times import day_of
from candlemill.history.reads import version_series
from candlemill.history.snapshots import PRICE_TRACKING
from candlemill.models.staging import BAR_KEY, sound_bars
from candlemill.operators.rolling import global_cumulative_window
from candlemill.session import create_local_dataframe
from candlemill.warehouse.progress import get_run_timestamps


def _with_next_version(versions: DataFrame, window: WindowSpec) -> DataFrame:
    return versions.withColumns(
        {f"next_{name}": lead(name).over(window) for name in ("scd_id", "valid_from")}
    )


def find_integrity_violations(versions: DataFrame) -> DataFrame:
    """Return one row per version and violated rule, or no rows if the history is valid.

    A version must have a symbol, must end after it starts, and must be closed by the time the next
    one starts. Gaps between versions are allowed: the bar was temporarily missing from the source.
    """
    versions = versions.select("scd_id", *BAR_KEY, "valid_from", "valid_to")
    keyed_versions = versions.filter("symbol IS NOT NULL")
    violated_rules = array(
        when(expr("valid_to <= valid_from"), "bad_interval"),
        when(expr("valid_to IS NULL AND next_scd_id IS NOT NULL"), "left_open"),
        when(expr("valid_to > next_valid_from"), "overlap"),
    )
    violations = (
        version_series(keyed_versions)
        .apply(keyed_versions, _with_next_version, lookahead=1)
        .withColumn("rule_name", explode(violated_rules))
        .filter("rule_name IS NOT NULL")
        .selectExpr(
            "scd_id",
            "rule_name",
            *BAR_KEY,
            "IF(rule_name = 'bad_interval', NULL, next_scd_id) AS next_scd_id",
        )
    )
    null_key_violations = versions.filter("symbol IS NULL").select(
        "scd_id", lit("null_key").alias("rule_name"), *BAR_KEY
    )
    return violations.unionByName(null_key_violations, allowMissingColumns=True)


def growth_by_day(versions: DataFrame) -> DataFrame:
    """Count the versions opened and closed per day, with running totals of stored and open versions."""
    events = versions.select(
        posexplode(array(day_of("valid_from"), day_of("valid_to"))).alias(
            "end", "run_date"
        )
    )
    cumulative_window = global_cumulative_window("run_date")
    return (
        events.filter("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(
            count_if(col("end") == 0).alias("opened"),
            count_if(col("end") == 1).alias("closed"),
        )
        .withColumn("stored_total", F.sum("opened").over(cumulative_window))
        .withColumn(
            "open_total", col("stored_total") - F.sum("closed").over(cumulative_window)
        )
    )


def _adjacent_runs(loads: DataFrame) -> DataFrame:
    runs = get_run_timestamps(loads)
    schema = "run_ts timestamp_ntz, run_before timestamp_ntz, run_after timestamp_ntz"
    return create_local_dataframe(
        loads.sparkSession,
        zip(runs, [None, *runs], [*runs[1:], None], strict=False),
        schema,
    )


def changes_between_loads(loads: DataFrame) -> DataFrame:
    """Count the bars added, removed, changed and unchanged since the previous load, per load and symbol."""
    run_window = Window.partitionBy(*BAR_KEY).orderBy("run_ts")
    # The broadcast side has one row per run of the loader.
    bars = sound_bars(loads, [*BAR_KEY, "run_ts"]).join(
        broadcast(_adjacent_runs(loads)), "run_ts"
    )
    comparison_columns = {
        "seen_before": lag("run_ts").over(run_window) == col("run_before"),
        "seen_after": lead("run_ts").over(run_window).eqNullSafe(col("run_after")),
        "previous_state": lag(PRICE_TRACKING.state()).over(run_window),
        "previous_open": lag("open").over(run_window),
    }
    change_type = (
        when(expr("seen_before IS NOT TRUE"), "added")
        .when(~PRICE_TRACKING.agrees_with("previous_state"), "changed")
        .when(expr("open <> previous_open"), "open_only")
        .otherwise("unchanged")
    )
    current_event = struct("run_ts", change_type.alias("kind"))
    removal_event = struct(
        expr("IF(seen_after, NULL, run_after)").alias("run_ts"),
        lit("removed").alias("kind"),
    )
    change_types = ("added", "removed", "changed", "open_only", "unchanged")
    return (
        bars.withColumns(comparison_columns)
        .select("symbol", inline(array(current_event, removal_event)))
        .filter("run_ts IS NOT NULL")
        .groupBy("run_ts", "symbol")
        .agg(*(count_if(col("kind") == name).alias(name) for name in change_types))
    )
