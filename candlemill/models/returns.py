"""Daily returns, market beta and market correlation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lag,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from candlemill.functions.numbers import clip
from candlemill.operators.rolling import daily_series_window

# Log returns are clipped to this magnitude so that one bad price cannot dominate the statistics.
RETURN_LIMIT = 0.2

# Minimum number of returns for a symbol to be included in cross-symbol statistics.
MIN_RETURNS = 20


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the close-to-close `log_return` and `clipped_return`. Both are null on a symbol's first bar."""
    returns = bars.withColumn(
        "log_return", log(col("close") / lag("close").over(daily_series_window()))
    )
    return returns.withColumn("clipped_return", clip(col("log_return"), RETURN_LIMIT))


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def market_betas(bars: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return on its trading days."""
    returns = (
        with_returns(bars)
        .filter("log_return IS NOT NULL")
        .selectExpr("symbol", "date", "clipped_return AS own")
    )
    market_returns = returns.groupBy("date").agg(avg("own").alias("market"))
    covariance = covar_pop("own", "market")
    beta = try_divide(covariance, var_pop("market"))
    correlation = try_divide(covariance, sqrt(var_pop("own") * var_pop("market")))
    # Market returns are safe to broadcast: one row per date, regardless of the number of symbols.
    return (
        returns.join(broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            when(_varies("market"), beta).alias("beta"),
            when(_varies("market") & _varies("own"), correlation).alias("correlation"),
        )
        .filter(col("days") >= MIN_RETURNS)
    )
