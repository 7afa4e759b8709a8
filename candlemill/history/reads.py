"""Read current versions, point-in-time snapshots and audit trails from a history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import array, col, datediff, desc, explode, expr, lag

from candlemill.functions.times import day_of, moment
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.models.staging import BAR_KEY
from candlemill.operators.dedupe import deduplicate_by_rank
from candlemill.operators.series import Series
from candlemill.operators.skew import repartition_unless_skewed
from candlemill.operators.versions import is_closed, is_valid_at, is_open, status

# Sort order of a bar's versions. The id breaks ties on start time, which occur only in a corrupt history.
VERSION_ORDER = ("valid_from", "scd_id")


def version_series(versions: DataFrame) -> Series:
    """Return a `Series` keyed by bar and sorted in version order."""
    return Series.measure(versions, BAR_KEY, VERSION_ORDER)


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that have not been superseded or deleted."""
    return versions.filter(is_open())


def expired_versions(versions: DataFrame) -> DataFrame:
    """Return closed versions with `days_valid`, a difference in calendar days rather than 24-hour periods."""
    return versions.filter(is_closed()).withColumn(
        "days_valid", datediff(day_of("valid_to"), day_of("valid_from"))
    )


def prices_as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the price table as of each timestamp, in a single pass over the history."""
    starts_by_latest = col("valid_from") <= moment(max(timestamps))
    ends_after_earliest = is_open() | (col("valid_to") > moment(min(timestamps)))
    # Repartition before the explode so each version is shuffled once, not once per timestamp.
    effective_versions = (
        repartition_unless_skewed(versions.filter("symbol IS NOT NULL"), ["symbol"])
        .filter(starts_by_latest & ends_after_earliest)
        .withColumn("as_of", explode(array(*map(moment, timestamps))))
        .filter(is_valid_at(col("as_of")))
        .select("as_of", *BAR_KEY, *OHLCV_COLUMNS, "scd_id", "valid_from")
    )
    return deduplicate_by_rank(effective_versions, [*BAR_KEY, "as_of"], VERSION_ORDER)


def with_previous_version(
    versions: DataFrame, columns: Sequence[str], position: str | None = None
) -> DataFrame:
    """Add `previous_<column>` from each version's predecessor, and optionally its 1-based `position`."""

    def with_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {f"previous_{name}": lag(name).over(window) for name in columns}
        )

    return version_series(versions).apply(
        versions, with_lag_columns, lookback=1, position=position
    )


def build_audit_trail(versions: DataFrame) -> DataFrame:
    """Return every version with its version number, the close it replaced and the adjustment amount."""
    closes = versions.select("scd_id", *BAR_KEY, "close", "valid_from", "valid_to")
    return with_previous_version(closes, ["close"], position="version_no").select(
        "scd_id",
        *BAR_KEY,
        col("version_no").cast("int"),
        "close",
        "previous_close",
        expr("close - previous_close").alias("price_adjustment"),
        "valid_from",
        "valid_to",
        status().alias("status"),
    )


def get_latest_versions(versions: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` versions, sorted by descending bar date and then descending version order."""
    return versions.orderBy(*map(desc, ("date", *VERSION_ORDER))).limit(count)
