"""Linear models fitted with MLlib, persisted as tables and scored with native column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, expr, log, when

from candlemill.functions.numbers import clip
from candlemill.session import create_local_dataframe
from candlemill.warehouse import Table

_INTERCEPT = "(intercept)"
_RIDGE_PENALTY = 1e-3

# Round the weights so that scores do not depend on task completion order.
_DIGITS = 6

# Clip the log-odds so that a probability never rounds to 0 or 1.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. The default model scores 0, a probability of 0.5."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = (
            f"{weight!r}D * `{name}`" for name, weight in sorted(self.weights.items())
        )
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + exp(-clip(self.score(), _MAX_LOG_ODDS)))

    def save(self, table: Table) -> None:
        """Overwrite `table` with one row per model term."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        table.replace(
            create_local_dataframe(
                table.spark, terms.items(), "term string, weight double"
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        """Load a model written by `save`."""
        terms = dict(table.read().collect())
        return cls(terms.pop(_INTERCEPT), terms)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    fitted = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    )
    weights = dict(
        zip(
            features, fitted.coefficients.toArray().round(_DIGITS).tolist(), strict=True
        )
    )
    return LinearModel(round(fitted.intercept, _DIGITS), weights)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear regression for `label` in a single pass using the normal equations."""
    if df.isEmpty():
        return LinearModel()
    examples = df.withColumn("label", col(label))
    return _fit(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), examples, features
    )


def _base_rate_model(base_rate: float | None) -> LinearModel:
    """Return an intercept-only model that predicts `base_rate`, or 0.5 if it is None."""
    if base_rate is None:
        return LinearModel()
    if base_rate in (0, 1):
        return LinearModel(math.copysign(_MAX_LOG_ODDS, base_rate - 0.5))
    return LinearModel(math.log(base_rate / (1 - base_rate)))


def _log_loss(label: str, model: LinearModel) -> Column:
    probability = model.probability()
    return avg(-log(when(col(label), probability).otherwise(1 - probability)))


def fit_classifier(
    train_df: DataFrame, holdout_df: DataFrame, features: Sequence[str], label: str
) -> tuple[LinearModel, DataFrame]:
    """Fit a logistic regression for the boolean `label` and return it with one row of holdout metrics.

    Unlabelled holdout rows are ignored. The baseline always predicts the training set's positive rate,
    and is returned as the model unless the training set contains both classes.
    """
    examples = train_df.withColumn("label", col(label).cast("double"))
    base_rate = examples.agg(avg("label")).first()[0]
    model = baseline = _base_rate_model(base_rate)
    if base_rate not in (None, 0, 1):
        model = _fit(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), examples, features
        )
    evaluation = holdout_df.filter(col(label).isNotNull()).agg(
        count("*").alias("held_out_rows"),
        _log_loss(label, model).alias("log_loss"),
        _log_loss(label, baseline).alias("baseline_log_loss"),
    )
    return model, evaluation
