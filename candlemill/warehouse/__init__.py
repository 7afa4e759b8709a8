"""Atomic publishing of results as Parquet tables, so readers never see partial writes."""

from candlemill.warehouse.layers import (
    ANALYTICS,
    QUALITY,
    RAW,
    SNAPSHOTS,
    STAGING,
    Warehouse,
    resolve_layer,
)
from candlemill.warehouse.table import EmptyBatchError, MissingTableError, Table

__all__ = [
    "ANALYTICS",
    "QUALITY",
    "RAW",
    "SNAPSHOTS",
    "STAGING",
    "EmptyBatchError",
    "MissingTableError",
    "Table",
    "Warehouse",
    "resolve_layer",
]
