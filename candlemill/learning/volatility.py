"""A GARCH(1,1) model per symbol with variance targeting: the long-run variance is fixed at the mean squared return."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.models.returns import with_returns
from candlemill.operators.tasks import map_daily_series

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999

# The likelihood can have several local maxima, so start with a grid search over all feasible
# (alpha, beta) pairs, then refine around the best one with a shrinking step size.
_GRID_STEPS = 20
_REFINEMENTS = 6


def _evaluate_garch_params(
    squared_returns: np.ndarray, day_counts: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the cost and final variance for each symbol and (alpha, beta) pair.

    `squared_returns` has one row per symbol, normalized by its mean. Rows must be sorted by
    `day_counts` descending, so that the symbols still active on a given day come first.
    """
    alpha = np.ascontiguousarray(params[..., 0])
    beta = np.ascontiguousarray(params[..., 1])
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    cost = np.zeros_like(alpha)
    for day in range(squared_returns.shape[1]):
        active = slice(np.count_nonzero(day_counts > day))
        squared_return = squared_returns[active, day, None]
        current_variance = variance[active]
        cost[active] += np.log(current_variance) + squared_return / current_variance
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * current_variance
        )
    return cost, variance


def _search(squared_returns: np.ndarray, day_counts: np.ndarray) -> np.ndarray:
    """Return each symbol's best (alpha, beta) pair by grid search, as an array of shape (symbols, 1, 2)."""

    def select_best_params(params: np.ndarray) -> np.ndarray:
        cost, _ = _evaluate_garch_params(squared_returns, day_counts, params)
        return np.take_along_axis(params, cost.argmin(axis=1)[:, None, None], axis=1)

    grid = (
        np.array(
            [
                pair
                for pair in product(range(_GRID_STEPS), repeat=2)
                if sum(pair) < _GRID_STEPS
            ]
        )
        / _GRID_STEPS
    )
    best_params = select_best_params(
        np.broadcast_to(grid, (len(day_counts), *grid.shape))
    )
    offsets = np.array(list(product((0, -1, 1), repeat=2))) / _GRID_STEPS
    for refinement in range(1, _REFINEMENTS + 1):
        candidates = best_params + offsets / 2**refinement
        is_feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= MAX_PERSISTENCE
        )
        best_params = select_best_params(
            np.where(is_feasible[..., None], candidates, best_params)
        )
    return best_params


def _fit_garch_batch(returns: pd.DataFrame) -> pd.DataFrame:
    """Fit a model for every symbol in the batch, vectorized across symbols."""
    by_symbol = returns.groupby("symbol", sort=False)["square"]
    stats = by_symbol.agg(days="size", mean_square="mean").sort_values(
        "days", ascending=False
    )
    day_counts = stats["days"].to_numpy()
    mean_square = stats["mean_square"].to_numpy()
    squared_returns = np.zeros((len(stats), day_counts.max()))
    squared_returns[
        stats.index.get_indexer(returns["symbol"]), returns["row_no"] - 1
    ] = returns["square"]
    squared_returns /= mean_square[:, None]

    best_params = _search(squared_returns, day_counts)
    cost, variance = _evaluate_garch_params(squared_returns, day_counts, best_params)
    return stats.reset_index().assign(
        alpha=best_params[:, 0, 0],
        beta=best_params[:, 0, 1],
        cost=cost[:, 0] + day_counts * np.log(mean_square),
        next_volatility=np.sqrt(variance[:, 0] * mean_square),
    )


def fit_garch(bars: DataFrame) -> DataFrame:
    """Estimate maximum-likelihood parameters and next-day volatility for each symbol with enough returns."""
    symbol_window = Window.partitionBy("symbol")
    is_eligible = (count("*").over(symbol_window) >= MIN_RETURNS) & (
        F.max("square").over(symbol_window) > 0
    )
    squared_returns = (
        with_returns(bars)
        .where("log_return IS NOT NULL")
        .selectExpr("symbol", "date", "clipped_return * clipped_return AS square")
        .withColumn("takes_part", is_eligible)
        .where("takes_part")
    )
    schema = "symbol string, days bigint, mean_square double, alpha double, beta double, cost double"
    return map_daily_series(
        squared_returns, _fit_garch_batch, f"{schema}, next_volatility double"
    )
