"""Lookback periods such as `180d`, `6mo` or `ytd`."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from candlemill.functions.times import subtract_months

_PERIOD_PATTERN = re.compile(r"([1-9][0-9]*)(d|wk|mo|y)")
_MONTHS_PER_UNIT = {"mo": 1, "y": 12}


def period_start(period: str, as_of: date, calendar: DataFrame) -> date | None:
    """Return the start date of a period that ends on `as_of`.

    `Nd` counts trading days in `calendar` and returns None if there are none on or before `as_of`. `Nwk`, `Nmo`
    and `Ny` use calendar time, `ytd` starts on January 1 and `max` is unbounded.
    """
    if period == "max":
        return date.min
    if period == "ytd":
        return as_of.replace(month=1, day=1)
    match = _PERIOD_PATTERN.fullmatch(period)
    if match is None:
        raise ValueError(
            f"{period!r} is not a period; use a number with d, wk, mo or y, or ytd or max"
        )
    count, unit = int(match[1]), match[2]
    if unit != "d":
        exclusive_start = (
            as_of - timedelta(weeks=count)
            if unit == "wk"
            else subtract_months(as_of, count * _MONTHS_PER_UNIT[unit])
        )
        return exclusive_start + timedelta(days=1)
    trading_days = (
        calendar.filter(col("date") <= as_of).orderBy(desc("date")).limit(count)
    )
    return trading_days.agg(F.min("date")).first()[0]


def filter_to_period(
    prices: DataFrame, period: str, as_of: date, calendar: DataFrame
) -> DataFrame:
    """Return the rows dated within the period. Literal bounds let the scan skip files outside the range."""
    start = period_start(period, as_of, calendar)
    return prices.filter(
        lit(False)
        if start is None
        else expr(f"date BETWEEN DATE '{start}' AND DATE '{as_of}'")
    )
