"""Strict validation and deduplication of raw bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from candlemill.functions.labels import all_matching_labels
from candlemill.functions.validity import (
    OHLCV_COLUMNS,
    MAX_SYMBOL_LENGTH,
    PRICE_COLUMNS,
    passes_staging,
)
from candlemill.models.staging import BAR_KEY, BAR_RANKING
from candlemill.session import run_concurrently
from candlemill.warehouse import QUALITY, STAGING, Warehouse

QUARANTINED_BARS = (QUALITY, "quarantined_bars")
ACCEPTED_BARS = (STAGING, "accepted_bars")


def _validation_rules() -> dict[str, str]:
    """Map each rejection reason to its SQL predicate. Null and non-finite values are excluded from range checks."""
    finite = {
        name: f"IF(abs({name}) < double('Infinity'), {name}, NULL)"
        for name in OHLCV_COLUMNS
    }
    open_close = f"{finite['open']}, {finite['close']}"
    return {
        "symbol": f"symbol IS NULL OR length(symbol) NOT BETWEEN 1 AND {MAX_SYMBOL_LENGTH}",
        "date": "date IS NULL",
        "missing": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
        "not_finite": " OR ".join(
            f"abs({name}) >= double('Infinity')" for name in OHLCV_COLUMNS
        ),
        "price": " OR ".join(f"{finite[name]} <= 0" for name in PRICE_COLUMNS),
        "volume": f"{finite['volume']} < 0",
        "high_below_low": f"{finite['high']} < {finite['low']}",
        "outside_range": f"greatest({open_close}) > {finite['high']} OR least({open_close}) < {finite['low']}",
    }


def _is_suspect() -> Column:
    return expr(f"({' OR '.join(_validation_rules().values())}) IS TRUE")


def find_suspect_bars(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their `reasons` and whether they pass the looser staging rule."""
    validation_columns = {
        "reasons": all_matching_labels(_validation_rules()),
        "passes_staging": coalesce(passes_staging(), lit(False)),
    }
    return raw.filter(_is_suspect()).withColumns(validation_columns)


def accepted_bars(raw: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule."""
    return raw.filter(~_is_suspect())


def write_quarantined_and_accepted(warehouse: Warehouse, raw: DataFrame) -> None:
    """Write each raw row to either the quarantine table or the accepted table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(*QUARANTINED_BARS).replace(find_suspect_bars(raw)),
        lambda: warehouse.table(*ACCEPTED_BARS).replace(accepted_bars(raw)),
    )


def deduplicate_raw_bars(raw: DataFrame) -> DataFrame:
    """Return one row per non-null symbol and date, with the number of `copies` and whether they were `conflicting`."""
    ranking_struct = struct(*BAR_RANKING)
    return (
        raw.filter("symbol IS NOT NULL AND date IS NOT NULL")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(ranking_struct).alias("kept"),
            F.min(ranking_struct).alias("least"),
            count("*").alias("copies"),
        )
        .selectExpr(
            *BAR_KEY,
            *(f"kept.{name}" for name in OHLCV_COLUMNS),
            "copies",
            "NOT kept <=> least AS conflicting",
        )
    )
