"""Declarative data quality checks on a table and its filtered views, run with shared scans and shuffles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from candlemill.scratch import materialize
from candlemill.session import create_local_dataframe

LABEL_COLUMNS = ("table_name", "test_name", "column_name")

_UNIQUE, _NON_EMPTY = "unique", "non_empty"
_REPORT_SCHEMA = "table_name string, test_name string, column_name string, rows_checked bigint, failures bigint"


class FailedChecksError(RuntimeError):
    """At least one data test failed."""


@dataclass(frozen=True)
class Check:
    """A check on a subject's columns. `violation` is the SQL predicate for a row-level failure."""

    subject: "Subject"
    test: str
    columns: tuple[str, ...]
    violation: str = "false"

    @property
    def label(self) -> tuple[str, str, str]:
        """The `LABEL_COLUMNS` values that identify this check in a report."""
        return self.subject.name, self.test, ",".join(self.columns)

    @property
    def bad_row(self) -> str:
        """The SQL predicate for a row-level failure within the subject's scope."""
        return f"({self.subject.scope}) AND ({self.violation})"


@dataclass(frozen=True)
class Subject:
    """A named dataset to check: a whole table, or a view of it filtered by the SQL predicate `scope`."""

    name: str
    scope: str = "true"

    def not_null(self, column: str) -> Check:
        """Build a check that counts one failure per null in the column. NaN and empty strings are not null."""
        return Check(self, "not_null", (column,), f"`{column}` IS NULL")

    def unique(self, *columns: str) -> Check:
        """Build a check that counts one failure per duplicated key. Keys containing a null are ignored."""
        return Check(self, _UNIQUE, columns)

    def non_empty(self) -> Check:
        """Build a check that fails if there are no rows."""
        return Check(self, _NON_EMPTY, ("*",))

    def holds(self, name: str, condition: str, *columns: str) -> Check:
        """Build a custom check that counts one failure per row where the SQL `condition` is false."""
        return Check(self, name, columns, f"NOT ({condition})")


class CheckResults(NamedTuple):
    """`report` has one row per check; `failing_rows` lists each row once per check it fails, label columns first."""

    report: DataFrame
    failing_rows: DataFrame


def _find_duplicate_keys(
    df: DataFrame, key: Sequence[str], checks: Mapping[str, Check]
) -> DataFrame:
    """Return the values of `key` that fail a uniqueness check on that key, with one flag column per check."""
    scopes = {
        flag: check.subject.scope
        for flag, check in checks.items()
        if check == check.subject.unique(*key)
    }
    return materialize(
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
        .groupBy(*key)
        .agg(
            *(
                expr(f"count_if({scope}) > 1").alias(flag)
                for flag, scope in scopes.items()
            )
        )
        .filter(" OR ".join(scopes))
    )


def _build_report(
    df: DataFrame, duplicates: Mapping[tuple, DataFrame], checks: Mapping[str, Check]
) -> DataFrame:
    count_exprs = (
        f"array(count_if({check.subject.scope}), count_if({check.bad_row}))"
        for check in checks.values()
    )
    counts = df.selectExpr(*count_exprs).first()
    duplicate_counts = {}
    for key, keys_df in duplicates.items():
        duplicate_counts |= (
            keys_df.select(
                *(count_if(flag).alias(flag) for flag in keys_df.columns[len(key) :])
            )
            .first()
            .asDict()
        )
    results = [
        (
            *check.label,
            row_count,
            (
                int(row_count == 0)
                if check.test == _NON_EMPTY
                else duplicate_counts.get(flag, violation_count)
            ),
        )
        for (flag, check), (row_count, violation_count) in zip(
            checks.items(), counts, strict=True
        )
    ]
    return create_local_dataframe(df.sparkSession, results, _REPORT_SCHEMA).withColumn(
        "passed", col("failures") == 0
    )


def _find_failing_rows(
    df: DataFrame, duplicates: Mapping[tuple, DataFrame], checks: Mapping[str, Check]
) -> DataFrame:
    flagged = df.withColumns(
        {
            flag: expr(check.bad_row)
            for flag, check in checks.items()
            if check.test != _UNIQUE
        }
    )
    for key, keys_df in duplicates.items():
        flagged = flagged.join(keys_df, list(key), "left")
    labels = array(
        *(when(col(flag), lit(list(check.label))) for flag, check in checks.items())
    )
    return (
        flagged.filter(" OR ".join(checks))
        .withColumn("_label", explode(array_compact(labels)))
        .selectExpr(
            *(f"_label[{index}] AS {name}" for index, name in enumerate(LABEL_COLUMNS)),
            *df.columns,
        )
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> CheckResults:
    """Run the checks, using one scan for all row-level checks and one shuffle per uniqueness key."""
    checks_by_flag = {f"_fails_{index}": check for index, check in enumerate(checks)}
    unique_keys = {check.columns for check in checks if check.test == _UNIQUE}
    duplicates = {
        key: _find_duplicate_keys(df, key, checks_by_flag) for key in unique_keys
    }
    return CheckResults(
        _build_report(df, duplicates, checks_by_flag),
        _find_failing_rows(df, duplicates, checks_by_flag),
    )


def failures_by_label(report: DataFrame) -> dict[tuple[str, str, str], int]:
    """Return the failure count of each failed check in the report, keyed by label."""
    return {
        tuple(row[name] for name in LABEL_COLUMNS): row.failures
        for row in report.filter("NOT passed").collect()
    }


def raise_on_failures(report: DataFrame) -> None:
    """Raise `FailedChecksError` if any check in the report failed."""
    failures = sorted(failures_by_label(report).items())
    if failures:
        details = "; ".join(
            f"{test}({table}.{column}): {count}"
            for (table, test, column), count in failures
        )
        raise FailedChecksError(f"failed data tests: {details}")
