"""Forecast each symbol's next trading volume.

The model uses log volume relative to the symbol's recent average, so one set of weights applies to
symbols of any size. Halted days carry no information about that average and are excluded from it.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    when,
)

from candlemill.learning.linear import LinearModel, fit_least_squares
from candlemill.models.returns import with_returns
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import (
    daily_series_window,
    trailing_window,
    cumulative_window,
)
from candlemill.scratch import materialize
from candlemill.warehouse import ANALYTICS, QUALITY, Warehouse

log = logging.getLogger(__name__)

VOLUME_MODEL = (ANALYTICS, "volume_model")
VOLUME_EVALUATION = (QUALITY, "volume_evaluation")

FEATURES = {
    "today": "log_volume - level",
    "day_before": "log_volume_before - level",
    "this_week": "week_level - level",
    "long_run": "long_run_level - level",
    "move_size": "abs(clipped_return)",
    "is_monday": "weekday(date) = 0",
    "is_tuesday": "weekday(date) = 1",
    "is_wednesday": "weekday(date) = 2",
    "is_thursday": "weekday(date) = 3",
}

_MAX_LOG_VOLUME = 700.0


def volume_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's features and `level` without lookahead, and add the next bar's volume and date."""
    window = daily_series_window()
    long_run_level = avg("log_volume").over(cumulative_window(window))
    window_columns = {
        "avg_volume_20": avg("volume").over(trailing_window(window, 20)),
        "level": coalesce(
            avg("log_volume").over(trailing_window(window, 20)), long_run_level
        ),
        "week_level": avg("log_volume").over(trailing_window(window, 5)),
        "long_run_level": long_run_level,
        "log_volume_before": lag("log_volume").over(window),
        "next_volume": lead("volume").over(window),
        "next_date": lead("date").over(window),
    }
    enriched = with_returns(bars).withColumn(
        "log_volume", when(col("volume") > 0, log1p("volume"))
    )
    feature_exprs = (
        f"coalesce(CAST({formula} AS double), 0) AS {name}"
        for name, formula in FEATURES.items()
    )
    passthrough_columns = (
        *BAR_KEY,
        "avg_volume_20",
        "next_volume",
        "next_date",
        "level",
    )
    return enriched.withColumns(window_columns).selectExpr(
        *passthrough_columns, *feature_exprs
    )


def _predict_volume(features: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the next volume for each row of `volume_features`. Symbols that have never traded get 0."""
    log_volume = least(
        greatest(col("level") + model.score(), lit(0.0)), lit(_MAX_LOG_VOLUME)
    )
    return features.select(
        *BAR_KEY, "avg_volume_20", "next_volume", expm1(log_volume).alias("forecast")
    )


def _mean_absolute_log_error(prediction_column: str) -> Column:
    return avg(F.abs(log1p(prediction_column) - log1p("next_volume")))


def train(warehouse: Warehouse, features: DataFrame, holdout_start: date) -> None:
    """Fit on data known before `holdout_start`, evaluate from that date onward, and save the model and metrics."""
    labelled = features.filter("next_volume > 0").withColumn(
        "step", expr("log1p(next_volume) - level")
    )
    training = labelled.filter(
        (col("next_date") < holdout_start) & col("step").isNotNull()
    )
    model = fit_least_squares(training, list(FEATURES), "step")
    model.save(warehouse.table(*VOLUME_MODEL))

    evaluation = _predict_volume(
        labelled.filter(col("date") >= holdout_start), model
    ).agg(
        count("*").alias("held_out_rows"),
        _mean_absolute_log_error("forecast").alias("log_error"),
        _mean_absolute_log_error("avg_volume_20").alias("baseline_log_error"),
    )
    log.info(
        "volume model: %s", warehouse.publish(*VOLUME_EVALUATION, evaluation).first()
    )


def predict(
    warehouse: Warehouse, bars: DataFrame, start_date: date, retrain: bool = True
) -> DataFrame:
    """Forecast the next volume for each bar from `start_date` onward, using the saved model."""
    features = volume_features(bars)
    if retrain:
        features = materialize(features)
        train(warehouse, features, start_date)
    return _predict_volume(
        features.filter(col("date") >= start_date),
        LinearModel.load(warehouse.table(*VOLUME_MODEL)),
    )
