"""Parse replies from the price source.

A reply contains a wide frame: a header of (ticker, field) columns, and rows with an index string and cell values.
A null ticker, as in a single-level header, defaults to the requested symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)

from candlemill.functions.text import parse_date, parse_timestamp
from candlemill.functions.validity import (
    OHLCV_COLUMNS,
    has_valid_ohlcv,
    is_symbol_too_long,
    has_null_ohlcv,
)
from candlemill.operators.candles import INTRADAY_INTERVALS

# Maximum fetch attempts per symbol, and the mapping from OHLCV columns to the source's field names.
MAX_ATTEMPTS = 2
FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}

_DATE_LENGTH = len("yyyy-MM-dd")

# Columns propagated to each bar from its reply, or from the request if it has been joined in.
_LINEAGE_COLUMNS = ("request_id", "reply_id", "run_ts", "bar_interval")


def _ticker_field_names(ticker_column: str) -> Column:
    """Return the header's field names, with null at positions that belong to other tickers."""
    return transform(
        "frame_header",
        lambda column: when(
            coalesce(column.ticker, "symbol") == col(ticker_column), column.field
        ),
    )


def _explode_bars(frames: DataFrame, ticker_column: str) -> DataFrame:
    """Explode frame rows into bars for the ticker. Field positions are resolved once per frame, not per row."""
    field_names = _ticker_field_names(ticker_column)
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in frames.columns]
    field_positions = (
        (array_position(field_names, field) - 1).cast("int").alias(name)
        for name, field in FIELDS.items()
    )
    return (
        frames.withColumn("place", struct(*field_positions))
        .select(
            *lineage_columns,
            ticker_column,
            "place",
            posexplode("frame_rows").alias("index", "row"),
        )
        .select(
            *lineage_columns,
            (col("index") + 1).alias("row_no"),
            col("row.index_text").alias("index_text"),
            col(ticker_column).alias("symbol"),
            parse_date(substring("row.index_text", 1, _DATE_LENGTH)).alias("date"),
            *(get("row.cells", f"place.{name}").alias(name) for name in FIELDS),
        )
    )


def flatten_frames(replies: DataFrame) -> DataFrame:
    """Return one bar per successful reply, frame row and ticker, without validation or a shuffle."""
    tickers = array_distinct(
        transform("frame_header", lambda column: coalesce(column.ticker, "symbol"))
    )
    frames = replies.filter(col("error_text").isNull()).withColumn(
        "ticker", explode(tickers)
    )
    return _explode_bars(frames, "ticker").select(
        "reply_id", "row_no", "symbol", "date", *OHLCV_COLUMNS
    )


def parse_daily_bars(replies: DataFrame) -> DataFrame:
    """Parse daily bars for each reply's requested symbol, setting `reason` on rows invalid for the raw table."""
    reason = (
        when(is_symbol_too_long(), "symbol")
        .when(col("date").isNull(), "date")
        .when(has_null_ohlcv(), "missing")
    )
    return _explode_bars(replies, "symbol").withColumn("reason", reason)


def parse_intraday_bars(replies: DataFrame) -> DataFrame:
    """Parse bars from replies with an intraday `bar_interval`, adding `ts` in UTC and a `reason` for invalid bars."""
    reason = (
        when(is_symbol_too_long(), "symbol")
        .when(
            col("bar_interval").isNull()
            | ~col("bar_interval").isin(*INTRADAY_INTERVALS),
            "interval",
        )
        .when(col("ts").isNull(), "time")
        .when(has_null_ohlcv(), "missing")
        .when(~has_valid_ohlcv(), "implausible")
    )
    bars = (
        _explode_bars(replies, "symbol")
        .drop("date")
        .withColumn("ts", parse_timestamp("index_text"))
    )
    return bars.withColumn("reason", reason)


def request_outcomes(requested_symbols: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the outcome, attempt count and `reply_id` to load for each requested symbol.

    The first reply without an error is selected. Frames are reduced to a row count and a header validity
    flag, then combined with the requests in a single shuffle.
    """
    has_all_fields = (
        size(array_except(lit(list(FIELDS.values())), _ticker_field_names("symbol")))
        == 0
    )
    reply_summary = struct(
        "attempt",
        "reply_id",
        coalesce(array_size("frame_rows.index_text"), lit(0))
        .cast("long")
        .alias("rows"),
        coalesce(has_all_fields, lit(False)).alias("has_all_fields"),
    )
    attempts_df = replies.filter(col("attempt").between(1, MAX_ATTEMPTS)).select(
        "request_id",
        "symbol",
        "attempt",
        when(col("error_text").isNull(), reply_summary).alias("success"),
    )
    setting_aggregates = (
        F.max(name).alias(name) for name in ("run_ts", "bar_interval")
    )
    aggregated_df = (
        requested_symbols.unionByName(attempts_df, allowMissingColumns=True)
        .groupBy("request_id", "symbol")
        .agg(
            *setting_aggregates,
            F.min("success").alias("used"),
            F.max("attempt").alias("last_attempt"),
        )
        .filter("run_ts IS NOT NULL")
    )
    outcome = (
        when(col("last_attempt").isNull(), "no_reply")
        .when(col("used").isNull(), "failed")
        .when(col("used.rows") == 0, "no_data")
        .when(~col("used.has_all_fields"), "bad_header")
        .otherwise("delivered")
    )
    return aggregated_df.select(
        "request_id",
        "symbol",
        "run_ts",
        "bar_interval",
        outcome.alias("outcome"),
        coalesce("used.attempt", "last_attempt", lit(0)).alias("attempts"),
        when(outcome == "delivered", col("used.rows"))
        .otherwise(0)
        .alias("rows_delivered"),
        col("used.reply_id").alias("reply_id"),
    )
