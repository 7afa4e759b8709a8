"""Repair a history table that fails its integrity checks, without losing any versions."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, lead, least

from candlemill.functions.labels import first_matching_label
from candlemill.history.reads import version_series
from candlemill.history.snapshots import history_partition
from candlemill.scratch import materialize
from candlemill.warehouse import QUALITY, Table

QUARANTINED_VERSIONS = (QUALITY, "quarantined_versions")

TRUNCATED_REASON = "cut_short"

_INVALID_VERSION_RULES = {
    "no_symbol": "symbol IS NULL",
    "never_in_force": "valid_to <= valid_from",
}
_OVERLAP_RULES = {
    "superseded_at_once": "successor_from = valid_from",
    TRUNCATED_REASON: "successor_from IS NOT NULL AND (valid_to <= successor_from) IS NOT TRUE",
}


def _with_successor(versions: DataFrame, window: WindowSpec) -> DataFrame:
    return versions.withColumn("successor_from", lead("valid_from").over(window))


def diagnose_versions(versions: DataFrame) -> DataFrame:
    """Annotate each version with its violation `reason`, if any, and the start time of the next valid version."""
    invalid_reason = first_matching_label(_INVALID_VERSION_RULES)
    valid_versions = versions.filter(invalid_reason.isNull())
    with_successors = version_series(valid_versions).apply(
        valid_versions, _with_successor, lookahead=1
    )
    invalid_versions = versions.filter(invalid_reason.isNotNull()).withColumn(
        "reason", invalid_reason
    )
    return with_successors.withColumn(
        "reason", first_matching_label(_OVERLAP_RULES)
    ).unionByName(invalid_versions, allowMissingColumns=True)


def _apply_repairs(diagnosed_versions: DataFrame) -> DataFrame:
    retained_versions = diagnosed_versions.filter(
        col("reason").isNull() | (col("reason") == TRUNCATED_REASON)
    )
    return retained_versions.withColumn(
        "valid_to", least("valid_to", "successor_from")
    ).drop("successor_from", "reason")


def build_repaired_history(versions: DataFrame) -> DataFrame:
    """Return the history with at most one version per bar valid at any time. A valid history is unchanged.

    Each version is truncated to end no later than its successor starts. Among versions with the same start time,
    only the highest id is kept. Versions with a null symbol or an empty or inverted validity interval are dropped.
    """
    return _apply_repairs(diagnose_versions(versions))


def repair_history(history: Table, quarantine: Table) -> None:
    """Repair a history table in place, first quarantining the original of every dropped or truncated version.

    Quarantine writes are idempotent on id and reason, so a job that fails between the two commits is safe to retry.
    """
    diagnosed_versions = materialize(diagnose_versions(history.read()))
    violations = diagnosed_versions.filter("reason IS NOT NULL").drop("successor_from")
    if quarantine.exists():
        violations = violations.join(
            quarantine.read(), ["scd_id", "reason"], "left_anti"
        ).select(*violations.columns)
    quarantine.append(violations)
    history.replace(_apply_repairs(diagnosed_versions), part=history_partition())
