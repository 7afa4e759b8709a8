"""Archive closed history versions that are past the retention period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlemill.functions.times import moment, subtract_months
from candlemill.history.snapshots import (
    OPEN_PARTITION,
    closed_partition,
    history_partition,
)
from candlemill.operators.versions import is_open
from candlemill.warehouse import SNAPSHOTS, Table
from candlemill.warehouse.table import UNPARTITIONED

PRICE_ARCHIVE = (SNAPSHOTS, "price_history_archive")

RETENTION_MONTHS = 12


def _exclude_archived(archived: DataFrame, expired: DataFrame) -> DataFrame:
    """Drop already archived versions, checking only archive rows from the earliest `valid_to` in `expired` onward."""
    min_valid_to = expired.agg(F.min("valid_to")).first()[0] or datetime.max
    archived_ids = archived.filter(col("valid_to") >= moment(min_valid_to)).select(
        "scd_id"
    )
    return expired.join(archived_ids, "scd_id", "left_anti").select(*expired.columns)


def archive_versions(
    history: Table, archive: Table, run_ts: datetime, months: int = RETENTION_MONTHS
) -> None:
    """Archive versions closed more than `months` months before `run_ts`, without scanning newer partitions.

    The archive is committed first and skips ids it already contains. A job that fails between the two
    commits therefore loses no data, and the next run completes the move.
    """
    cutoff = subtract_months(run_ts, months)
    is_expired = col("valid_to") < moment(cutoff)
    partitions = {
        name
        for name in history.parts() - {OPEN_PARTITION}
        if name == UNPARTITIONED or name <= closed_partition(cutoff)
    }
    versions = history.read(partitions)

    expired = versions.filter(is_expired)
    archive.append(
        _exclude_archived(archive.read(), expired) if archive.exists() else expired
    )
    history.update(
        versions.filter(is_open() | ~is_expired),
        part=history_partition(closed_since=cutoff),
        replacing=partitions,
    )
