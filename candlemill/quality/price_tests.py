"""Run data tests on raw and staged prices and store their results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlemill.functions.times import moment
from candlemill.functions.validity import STAGING_RULE
from candlemill.models.staging import BAR_KEY
from candlemill.quality.checks import Check, Subject, run_checks
from candlemill.warehouse import QUALITY, Warehouse
from candlemill.warehouse.progress import format_run_label

TEST_RESULTS = (QUALITY, "test_results")
TEST_FAILURES = (QUALITY, "test_failures")

RAW_ROWS = Subject("raw")
STAGED_ROWS = Subject("staged", STAGING_RULE)

# A daily run is marked as failed if any of these checks fails.
NOT_NULL_CHECKS = (
    RAW_ROWS.not_null("symbol"),
    RAW_ROWS.not_null("date"),
    STAGED_ROWS.not_null("symbol"),
    STAGED_ROWS.not_null("date"),
    STAGED_ROWS.not_null("close"),
)
ALL_CHECKS = (
    *NOT_NULL_CHECKS,
    RAW_ROWS.unique(*BAR_KEY),
    STAGED_ROWS.unique(*BAR_KEY),
    RAW_ROWS.non_empty(),
)


def record_results(warehouse: Warehouse, report: DataFrame, run_ts: datetime) -> None:
    """Write a run's test report. A rerun overwrites only its own partition."""
    run_report = report.withColumn("run_ts", moment(run_ts)).coalesce(1)
    run_label = format_run_label(run_ts)
    warehouse.table(*TEST_RESULTS).update(
        run_report, part=lit(run_label), replacing=[run_label]
    )


def read_test_results(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Read the stored test report for the run at `run_ts`."""
    return (
        warehouse.table(*TEST_RESULTS).read([format_run_label(run_ts)]).drop("run_ts")
    )


def audit_prices(
    warehouse: Warehouse,
    raw: DataFrame,
    run_ts: datetime,
    checks: Sequence[Check] = ALL_CHECKS,
) -> DataFrame:
    """Run the checks, store the results and failing rows, and return the report."""
    report, failing_rows = run_checks(raw, checks)
    warehouse.table(*TEST_FAILURES).replace(failing_rows)
    record_results(warehouse, report, run_ts)
    return read_test_results(warehouse, run_ts)
