"""Create load requests and expand their symbol lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode, posexplode

from candlemill.functions.text import parse_symbol_list
from candlemill.functions.validity import is_symbol_too_long
from candlemill.session import create_local_dataframe
from candlemill.sources.tables import SCHEMAS

_SETTING_COLUMNS = ("run_ts", "time_period", "bar_interval")


def create_single_request(
    spark: SparkSession, run_ts: datetime, symbols: str, period: str, interval: str
) -> DataFrame:
    """Create a single-row request DataFrame for one run and a comma-separated list of symbols."""
    return create_local_dataframe(
        spark, [(0, run_ts, symbols, period, interval)], SCHEMAS["load_requests"]
    )


def explode_symbols(requests: DataFrame) -> DataFrame:
    """Explode each request's comma-separated list into one row per distinct symbol, without a shuffle."""
    symbols = array_distinct(parse_symbol_list("symbols"))
    return requests.select(
        "request_id", explode(symbols).alias("symbol"), *_SETTING_COLUMNS
    )


def split_requests(requests: DataFrame) -> DataFrame:
    """Return the same rows as `explode_symbols`, with each symbol's first list position and occurrence count."""
    exploded_df = requests.select(
        "request_id",
        *_SETTING_COLUMNS,
        posexplode(parse_symbol_list("symbols")).alias("index", "symbol")
    )
    return (
        exploded_df.groupBy("request_id", "symbol", *_SETTING_COLUMNS)
        .agg(
            (F.min("index") + 1).alias("list_position"),
            count("*").cast("int").alias("times_listed"),
        )
        .withColumn("too_long", is_symbol_too_long())
    )
