"""Input tables and their declared schemas. Timestamps have no time zone and are interpreted as UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.files import HadoopFileSystem

_OHLCV_SCHEMA = "open double, high double, low double, close double, volume double"
_VALIDITY_SCHEMA = (
    "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_REQUESTS_SCHEMA = "request_id bigint, run_ts timestamp_ntz, symbols string, time_period string, bar_interval string"
_REPLIES_SCHEMA = (
    "reply_id bigint, request_id bigint, symbol string, attempt int, fetched_at timestamp_ntz, error_text string, "
    "frame_header array<struct<ticker: string, field: string>>, "
    "frame_rows array<struct<index_text: string, cells: array<double>>>"
)

SCHEMAS = {
    "raw_prices": f"symbol string, date date, {_OHLCV_SCHEMA}",
    "price_loads": f"run_ts timestamp_ntz, symbol string, date date, {_OHLCV_SCHEMA}",
    "price_versions": f"scd_id string, symbol string, date date, {_OHLCV_SCHEMA}, {_VALIDITY_SCHEMA}",
    "signal_versions": (
        "scd_id bigint, symbol string, date date, close double, price_change double, rsi_14 double, "
        f"rsi_signal string, {_VALIDITY_SCHEMA}"
    ),
    "load_requests": _REQUESTS_SCHEMA,
    "vendor_replies": _REPLIES_SCHEMA,
    "intraday_requests": _REQUESTS_SCHEMA,
    "intraday_replies": _REPLIES_SCHEMA,
    "landing_lines": "file_name string, line_no int, arrived_at timestamp_ntz, line string",
    "minute_bars": f"symbol string, ts timestamp_ntz, {_OHLCV_SCHEMA}, received_at timestamp_ntz",
    "trades": "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty bigint, received_at timestamp_ntz",
    "trading_days": "date date, session_open timestamp_ntz, session_close timestamp_ntz",
}


def get_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopFileSystem(spark, data_dir).exists(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and future files, oldest first."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    path = table_path(data_dir, name)
    # The file source rejects a plain path to a single file, but accepts it as a glob pattern.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}")
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
