"""Detect bad prices that pass validation by iteratively sigma clipping each symbol's returns."""

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame

from candlemill.models.returns import MIN_RETURNS, with_returns
from candlemill.models.staging import BAR_KEY
from candlemill.operators.tasks import map_daily_series

MAX_DEVIATIONS = 4.0


def _sigma_clip_returns(returns: pd.DataFrame) -> pd.DataFrame:
    """Sigma clip all symbols at once and return the outliers. A symbol converges when an iteration removes nothing."""
    outliers = []
    for iteration in count(1):
        grouped = returns.groupby("symbol", sort=False)["log_return"]
        is_eligible = (grouped.transform("size") >= MIN_RETURNS) & (
            grouped.transform("min") < grouped.transform("max")
        )
        z_score = (
            returns["log_return"] - grouped.transform("mean")
        ) / grouped.transform("std")
        is_outlier = is_eligible & (z_score.abs() > MAX_DEVIATIONS)
        outliers.append(returns.assign(round_no=iteration, z_score=z_score)[is_outlier])
        if not is_outlier.any():
            return pd.concat(outliers)
        returns = returns[~is_outlier & returns["symbol"].isin(outliers[-1]["symbol"])]


def find_return_outliers(bars: DataFrame) -> DataFrame:
    """Find outlier returns by sigma clipping, each with the `round_no` that removed it and its `z_score` in that round.

    One extreme return inflates the standard deviation and masks smaller outliers, so the mean and standard
    deviation are recomputed after each round until no outliers remain.
    """
    returns = (
        with_returns(bars)
        .where("log_return IS NOT NULL")
        .select(*BAR_KEY, "close", "log_return")
    )
    schema = "symbol string, date date, close double, log_return double, round_no int, z_score double"
    return map_daily_series(returns, _sigma_clip_returns, schema)
