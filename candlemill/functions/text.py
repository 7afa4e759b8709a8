"""Parse symbols, dates and numbers from strings. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    expr,
    lit,
    split,
    substring,
    transform,
    when,
)

from candlemill.functions.numbers import as_column

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"([+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?\z"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"


def parse_symbol_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-blank symbols, preserving order and duplicates."""
    symbols = transform(split(text, ","), lambda symbol: btrim(symbol, lit(" \t\r\n")))
    return array_remove(symbols, "")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double. Special values such as NaN yield null."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp with an optional offset of up to +/-18:00, normalized to UTC."""
    text = as_column(text)
    local_ts = substring(text, 1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    offset = substring(
        concat(text, lit("+00:00")), _TIMESTAMP_LENGTH + 1, len("+00:00")
    )
    offset_minutes = substring(offset, 2, 2).try_cast("int") * 60 + substring(
        offset, 5, 2
    ).try_cast("int")
    offset_interval = when(offset.startswith("-"), -offset_minutes).otherwise(
        offset_minutes
    ) * expr("INTERVAL 1 MINUTE")
    return when(text.rlike(_TIMESTAMP_PATTERN), local_ts - offset_interval)
