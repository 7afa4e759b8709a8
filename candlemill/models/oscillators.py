"""Range and volume indicators: average true range, stochastic oscillator and on-balance volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lag

from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import (
    daily_series_window,
    trailing_window,
    cumulative_window,
)


def oscillators(
    bars: DataFrame, period: int = 14, smoothing_period: int = 3
) -> DataFrame:
    """Compute the average true range, stochastic oscillator and on-balance volume for each bar.

    As in the other models, averages are simple moving averages and early bars use partial windows.
    The true range is a bar's range extended to include the previous close. `stochastic_k` is the close's
    position in the rolling high-low range, from 0 to 100, and is null when that range is zero;
    `stochastic_d` is its moving average. On-balance volume adds volume on up days and subtracts it on
    down days.
    """
    window = daily_series_window()
    rolling_window = trailing_window(window, period)
    lookback_columns = {
        "previous_close": lag("close").over(window),
        "lowest": F.min("low").over(rolling_window),
        "highest": F.max("high").over(rolling_window),
    }
    metric_columns = {
        "true_range": expr(
            "greatest(high, previous_close) - least(low, previous_close)"
        ),
        "stochastic_k": expr("100 * try_divide(close - lowest, highest - lowest)"),
        "flow": expr("coalesce(signum(close - previous_close), 0) * volume"),
    }
    return (
        bars.withColumns(lookback_columns)
        .withColumns(metric_columns)
        .select(
            *BAR_KEY,
            "close",
            "true_range",
            avg("true_range").over(rolling_window).alias("average_true_range"),
            "stochastic_k",
            avg("stochastic_k")
            .over(trailing_window(window, smoothing_period))
            .alias("stochastic_d"),
            F.sum("flow").over(cumulative_window(window)).alias("on_balance_volume"),
        )
    )
