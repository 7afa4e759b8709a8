"""Date and `timestamp_ntz` helpers, independent of the session time zone.

Arguments typed `str` are column names or SQL expressions.
"""

from calendar import monthrange
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from candlemill.functions.numbers import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment_sql(value: datetime) -> str:
    """Format a datetime as a SQL `timestamp_ntz` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def moment(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal column. `F.lit` would apply the system time zone instead."""
    return expr(moment_sql(value))


def duration_sql(value: timedelta) -> str:
    """Format a timedelta as a SQL interval literal for timestamp arithmetic."""
    return f"INTERVAL '{value.total_seconds():.6f}' SECOND"


def subtract_months[Day: date](value: Day, months: int) -> Day:
    """Subtract calendar months, clamping the day to the end of the target month if needed."""
    year, month_index = divmod(value.year * 12 + value.month - 1 - months, 12)
    _, last_day = monthrange(year, month_index + 1)
    return value.replace(year=year, month=month_index + 1, day=min(value.day, last_day))


def day_of(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def start_of_day(date_column: Column | str) -> Column:
    """Cast a date to a `timestamp_ntz` at midnight."""
    return as_column(date_column).cast("timestamp_ntz")


def start_of_month(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def to_micros(ts: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"(({ts}) - {_EPOCH}) div {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in fractional seconds."""
    return expr(f"(({end}) - ({start})) div {_MICROSECOND} / 1e6")


def time_bucket_index(ts: str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `ts`, counting from midnight on 0001-01-01."""
    return expr(f"(({ts}) - {_MIN_TIMESTAMP}) div INTERVAL {bucket_seconds} SECONDS")


def time_bucket_start_from_index(
    bucket_index: Column | str, bucket_seconds: int
) -> Column:
    """Return the start timestamp of the bucket with the given `time_bucket_index`."""
    return expr(_MIN_TIMESTAMP) + as_column(bucket_index) * expr(
        f"INTERVAL {bucket_seconds} SECONDS"
    )


def time_bucket_start(ts: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket containing `ts`."""
    return time_bucket_start_from_index(
        time_bucket_index(ts, bucket_seconds), bucket_seconds
    )
