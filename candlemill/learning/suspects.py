"""Predict from past corrections which current bars the source is likely to revise.

Training examples use the first reported version of each historical bar, sampled at a few ages at which it
was still uncorrected. The label indicates whether a correction followed within the horizon. Splits and dividends
restate every bar of a symbol and carry no signal about an individual bar, so they don't count as corrections.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from candlemill.functions.times import day_of
from candlemill.functions.validity import is_valid_bar
from candlemill.history.reads import VERSION_ORDER
from candlemill.history.revisions import MIN_RESTATEMENT_DATES
from candlemill.history.snapshots import PRICE_TRACKING
from candlemill.learning.linear import LinearModel, fit_classifier
from candlemill.models.staging import BAR_KEY
from candlemill.operators.rolling import daily_series_window
from candlemill.operators.series import Series
from candlemill.operators.skew import repartition_unless_skewed
from candlemill.scratch import materialize
from candlemill.warehouse import ANALYTICS, QUALITY, Warehouse

log = logging.getLogger(__name__)

REVISION_MODEL = (ANALYTICS, "revision_model")
REVISION_EVALUATION = (QUALITY, "revision_evaluation")

LABEL_HORIZON = timedelta(days=30)
HOLDOUT_PERIOD = timedelta(days=60)

# Ages in days at which a bar is sampled. Each age yields at most one labelled example per bar.
OBSERVED_AGES = (0, 5, 90)

_SHAPE_FEATURES = {
    "closes_at_edge": "high > low AND close IN (high, low)",
    "is_outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "is_halted": "volume = 0",
    "relative_volume": "IF(volume = 0, 0, tanh(log1p(volume) - usual_log_volume))",
    "range_size": "tanh(10 * (high - low) / close)",
    "move_size": "tanh(10 * abs(close - open) / open)",
}
# Bars loaded on their trading day are often provisional, so interaction terms weight their shape features separately.
_AGE_FEATURES = {
    "is_new": "age = 0",
    "log_age": "log1p(age)",
    **{f"new_{name}": f"IF(age = 0, {name}, 0)" for name in _SHAPE_FEATURES},
}
FEATURES = (*_SHAPE_FEATURES, *_AGE_FEATURES)


def _with_features(df: DataFrame, formulas: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"coalesce(CAST({sql} AS double), 0) AS {name}"
            for name, sql in formulas.items()
        ),
    )


def _with_shape_features(bars: DataFrame) -> DataFrame:
    avg_log_volume = avg(when(col("volume") > 0, log1p("volume"))).over(
        daily_series_window().rowsBetween(-20, -1)
    )
    return _with_features(
        bars.withColumn("usual_log_volume", avg_log_volume), _SHAPE_FEATURES
    )


def get_first_versions(versions: DataFrame) -> DataFrame:
    """Return each bar's first version, its report and first-change dates, and whether that change was a correction."""
    version_window = Window.partitionBy(*BAR_KEY).orderBy("report")
    earliest_versions = (
        repartition_unless_skewed(versions, ["symbol"])
        .filter(is_valid_bar())
        .groupBy(*BAR_KEY, *PRICE_TRACKING.tracked)
        .agg(F.min(struct(*VERSION_ORDER, "open")).alias("report"))
        .withColumn("state_no", row_number().over(version_window))
        .filter("state_no <= 2")
    )
    changed_close_count = count_if("close_changed").over(
        Window.partitionBy("symbol", "changed_at")
    )
    return (
        earliest_versions.withColumns(
            {
                "changed_at": lead("report.valid_from").over(version_window),
                "close_changed": lead("close").over(version_window) != col("close"),
            }
        )
        .filter("state_no = 1")
        .select(
            *BAR_KEY,
            "report.open",
            *PRICE_TRACKING.tracked,
            day_of("report.valid_from").alias("reported_on"),
            day_of("changed_at").alias("changed_on"),
            (
                col("changed_at").isNotNull()
                & (changed_close_count < MIN_RESTATEMENT_DATES)
            ).alias("is_correction"),
        )
    )


def build_revision_examples(
    versions: DataFrame, ages: Sequence[int] = OBSERVED_AGES
) -> DataFrame:
    """Build one example per bar and observed age, with its `observed_on` date and `corrected` label."""
    observations = (
        _with_shape_features(get_first_versions(versions))
        .withColumn("age", explode(lit(list(ages))))
        .withColumn("observed_on", date_add("date", "age"))
        .filter(
            "reported_on <= observed_on AND (changed_on IS NULL OR changed_on > observed_on)"
        )
        .withColumn(
            "corrected",
            expr(
                f"is_correction AND datediff(changed_on, observed_on) <= {LABEL_HORIZON.days}"
            ),
        )
    )
    return _with_features(observations, _AGE_FEATURES).select(
        "observed_on", "corrected", *FEATURES
    )


def train(
    warehouse: Warehouse,
    versions: DataFrame,
    run_date: date,
    ages: Sequence[int] = OBSERVED_AGES,
) -> None:
    """Train and save the model, holding out the latest examples with known outcomes for evaluation."""
    label_cutoff = run_date - LABEL_HORIZON
    examples = materialize(
        build_revision_examples(versions, ages).filter(
            col("observed_on") < label_cutoff
        )
    )
    is_holdout = col("observed_on") >= label_cutoff - HOLDOUT_PERIOD
    model, evaluation = fit_classifier(
        examples.filter(~is_holdout), examples.filter(is_holdout), FEATURES, "corrected"
    )
    model.save(warehouse.table(*REVISION_MODEL))
    log.info(
        "revision model: %s",
        warehouse.publish(*REVISION_EVALUATION, evaluation).first(),
    )


def rank_for_review(warehouse: Warehouse, bars: DataFrame, run_date: date) -> DataFrame:
    """Score each bar with the saved model and rank by revision probability, with rank 1 the most likely."""
    model = LinearModel.load(warehouse.table(*REVISION_MODEL))
    features = _with_shape_features(bars).withColumn(
        "age", greatest(datediff(lit(run_date), "date"), lit(0))
    )
    scored = _with_features(features, _AGE_FEATURES).select(
        *BAR_KEY,
        "close",
        "volume",
        col("age").alias("age_days"),
        model.probability().alias("revision_probability"),
    )
    queue = materialize(scored).withColumns(
        {"queue": lit("review"), "priority": -col("revision_probability")}
    )
    ranked = Series.measure(queue, ["queue"], ["priority", *BAR_KEY]).number(
        queue, "review_rank"
    )
    return ranked.drop("queue", "priority")
