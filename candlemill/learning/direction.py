"""Predict from technical indicators whether a symbol's next close will be higher."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lead, lit

from candlemill.learning.linear import LinearModel, fit_classifier
from candlemill.models.indicators import with_indicators
from candlemill.models.returns import with_returns
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import daily_series_window, trailing_window
from candlemill.scratch import materialize
from candlemill.warehouse import ANALYTICS, QUALITY, Warehouse

log = logging.getLogger(__name__)

DIRECTION_MODEL = (ANALYTICS, "direction_model")
DIRECTION_EVALUATION = (QUALITY, "direction_evaluation")

# Every feature is bounded to [-1, 1] so that an outlier price cannot dominate the fit.
FEATURES = {
    "direction": "signum(move)",
    "direction_before": "signum(move_before)",
    "move_size": "coalesce(tanh(try_divide(move, 2 * usual_move)), 0)",
    "is_flat": "move = 0",
    "is_halted": "volume = 0",
    "flat_share": "flat_share",
    "rsi": "rsi_14 / 50 - 1",
    "trend": "tanh(10 * (sma_7 / sma_20 - 1))",
    "momentum": "tanh(10 * macd / ema_26)",
    "is_busy": "volume > avg_volume_20",
}


def direction_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's features without look-ahead, plus the `went_up` label and the date it becomes known."""
    window = daily_series_window()
    rolling_window = trailing_window(window, 20)
    window_cols = {
        "move_before": lag("move", 1, 0.0).over(window),
        "usual_move": avg(F.abs("move")).over(rolling_window),
        "flat_share": avg((col("move") == 0).cast("double")).over(rolling_window),
        "went_up": lead("close").over(window) > col("close"),
        "next_date": lead("date").over(window),
    }
    returns = with_returns(bars).withColumn(
        "move", coalesce("clipped_return", lit(0.0))
    )
    features = (
        f"nanvl(CAST({formula} AS double), 0) AS {name}"
        for name, formula in FEATURES.items()
    )
    return (
        with_indicators(returns, window)
        .withColumns(window_cols)
        .selectExpr(*BAR_KEY, "went_up", "next_date", *features)
    )


def train(warehouse: Warehouse, features: DataFrame, holdout_start: date) -> None:
    """Train on labels known before `holdout_start`, then save the model and its evaluation from that date onward."""
    train_df = features.filter(col("next_date") < holdout_start)
    holdout_df = features.filter(col("date") >= holdout_start)
    model, evaluation = fit_classifier(train_df, holdout_df, list(FEATURES), "went_up")
    model.save(warehouse.table(*DIRECTION_MODEL))
    log.info(
        "direction model: %s",
        warehouse.publish(*DIRECTION_EVALUATION, evaluation).first(),
    )


def predict(
    warehouse: Warehouse, bars: DataFrame, first_day: date, retrain: bool = True
) -> DataFrame:
    """Score each bar from `first_day` onward with the saved model's probability of a higher next close."""
    features = direction_features(bars)
    if retrain:
        features = materialize(features)
        train(warehouse, features, first_day)
    probability = LinearModel.load(warehouse.table(*DIRECTION_MODEL)).probability()
    return features.filter(col("date") >= first_day).select(
        *BAR_KEY, "went_up", probability.alias("up_probability")
    )
