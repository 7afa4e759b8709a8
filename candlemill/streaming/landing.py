"""Streaming ingestion of text files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import day_of, start_of_month
from candlemill.functions.validity import has_valid_ohlcv
from candlemill.models.staging import BAR_KEY
from candlemill.operators.dedupe import deduplicate_by_rank
from candlemill.scratch import cached
from candlemill.session import run_concurrently
from candlemill.sources.landing import (
    select_rejected_lines,
    select_valid_lines,
    parse_lines,
)
from candlemill.streaming.parts import get_partition_scope_by_value
from candlemill.streaming.sinks import Batch, create_batch_writer
from candlemill.warehouse import QUALITY, RAW, Warehouse

LIVE_PRICES = (RAW, "live_prices")
LIVE_REJECTED_LINES = (QUALITY, "live_rejected_lines")


def _get_latest_lines(bars: DataFrame) -> DataFrame:
    return deduplicate_by_rank(bars, BAR_KEY, ["arrived_at", "file_name", "line_no"])


def landing_upsert(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest valid line per symbol and date, and quarantine all invalid lines.

    Stored bars keep their source metadata, so a file read out of order cannot overwrite newer data.
    """
    prices_table = warehouse.table(*LIVE_PRICES)
    rejected_table = warehouse.table(*LIVE_REJECTED_LINES)

    def write_batch(batch: Batch) -> None:
        bars = select_valid_lines(batch.rows)
        month = start_of_month("date")
        with cached(batch.rows):
            run_concurrently(
                warehouse.spark,
                lambda: batch.merge(
                    prices_table,
                    bars,
                    _get_latest_lines,
                    get_partition_scope_by_value(bars, month),
                ),
                lambda: batch.append(
                    rejected_table,
                    select_rejected_lines(batch.rows),
                    day_of("arrived_at"),
                ),
            )

    parsed_lines = parse_lines(lines).withColumn(
        "reason", coalesce("reason", when(~has_valid_ohlcv(), "implausible"))
    )
    return create_batch_writer(parsed_lines, warehouse, "landing_upsert", write_batch)
