"""Analyze the price history for source corrections, splits and dividend adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    struct,
    when,
)

from candlemill.functions.labels import first_matching_label
from candlemill.functions.numbers import percent_change
from candlemill.functions.ties import at_least, at_most
from candlemill.functions.times import day_of
from candlemill.functions.validity import PRICE_COLUMNS, is_finite, is_valid_price
from candlemill.history.reads import VERSION_ORDER, with_previous_version
from candlemill.history.snapshots import PRICE_TRACKING
from candlemill.models.staging import BAR_KEY
from candlemill.operators.percentiles import exact_median
from candlemill.operators.rolling import daily_series_window, with_moving_averages
from candlemill.operators.skew import repartition_unless_skewed
from candlemill.scratch import materialize

# A run that revises at least this many of a symbol's closes counts as a restatement, not as isolated corrections.
MIN_RESTATEMENT_DATES = 10

# A restatement is a split if its factor is <= SPLIT_FACTOR, and a reverse split if it is >= REVERSE_SPLIT_FACTOR.
SPLIT_FACTOR, REVERSE_SPLIT_FACTOR = 0.8, 1.25

# An isolated correction raises an alert if it changes the close by more than this percentage.
ALERT_PCT = 2.0

_SYMBOL_RUN_KEY = ["symbol", "valid_from"]


def filter_valid_closes(versions: DataFrame) -> DataFrame:
    """Return the versions with a non-null symbol and a finite, positive close."""
    return versions.filter(col("symbol").isNotNull() & is_valid_price("close"))


def find_close_revisions(versions: DataFrame) -> DataFrame:
    """Return the versions whose close differs from `previous_close`, the close of the previous valid version."""
    closes = filter_valid_closes(versions).select(
        "scd_id", *BAR_KEY, "valid_from", "close"
    )
    return with_previous_version(closes, ["close"]).filter("close <> previous_close")


def revision_patterns(versions: DataFrame) -> DataFrame:
    """Summarize revision counts, changed columns and the size of close changes per symbol and bar age band."""
    valid_versions = versions.filter(col("symbol").isNotNull() & is_finite("volume"))
    for name in PRICE_COLUMNS:
        valid_versions = valid_versions.filter(is_valid_price(name))
    tracked_columns = PRICE_TRACKING.tracked
    age_days = datediff(day_of("valid_from"), "date")
    revisions = with_previous_version(
        valid_versions.select(*BAR_KEY, *VERSION_ORDER, *tracked_columns),
        tracked_columns,
    ).select(
        "symbol",
        when(age_days <= 7, "week")
        .when(age_days <= 31, "month")
        .otherwise("later")
        .alias("age_band"),
        expr("close <> previous_close").alias("in_close"),
        expr("volume <> previous_volume").alias("in_volume"),
        expr("high <> previous_high OR low <> previous_low").alias("in_range"),
        F.abs(percent_change("close", "previous_close")).alias("close_pct"),
    )
    close_pct = when(col("in_close"), col("close_pct"))
    return (
        revisions.filter("in_close OR in_volume OR in_range")
        .groupBy("symbol", "age_band")
        .agg(
            count("*").alias("revisions"),
            count_if("in_close").alias("close_changes"),
            count_if("in_volume").alias("volume_changes"),
            count_if("in_range").alias("range_changes"),
            avg(close_pct).alias("mean_close_pct"),
            F.max(close_pct).alias("max_close_pct"),
        )
    )


def _find_restatements(revisions: DataFrame) -> DataFrame:
    """Return the runs that revised many of a symbol's closes, with the count and range of revised dates."""
    return (
        revisions.groupBy(*_SYMBOL_RUN_KEY)
        .agg(
            count_distinct("date").alias("bars_restated"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("bars_restated") >= MIN_RESTATEMENT_DATES)
    )


def detect_splits_and_adjustments(versions: DataFrame) -> DataFrame:
    """Detect symbol-wide restatements and classify each by its median ratio of new close to previous close."""
    revisions = find_close_revisions(versions)
    ratios = materialize(
        revisions.selectExpr(
            *_SYMBOL_RUN_KEY, "date", "close / previous_close AS ratio"
        )
    )
    split_rules = {
        "split": at_most("factor", SPLIT_FACTOR),
        "reverse_split": at_least("factor", REVERSE_SPLIT_FACTOR),
    }
    return (
        _find_restatements(ratios)
        .join(exact_median(ratios, _SYMBOL_RUN_KEY, "ratio", "factor"), _SYMBOL_RUN_KEY)
        .withColumn("kind", first_matching_label(split_rules, otherwise="adjustment"))
        .withColumnRenamed("valid_from", "restated_at")
    )


def unexpected_revisions(
    versions: DataFrame, alert_pct: float = ALERT_PCT
) -> DataFrame:
    """Return large close corrections that are not part of a restatement, flagging those later reverted."""
    revisions = materialize(find_close_revisions(versions))
    alerts = (
        revisions.withColumn("change_pct", percent_change("close", "previous_close"))
        .filter(f"NOT {at_most('abs(change_pct)', alert_pct)}")
        .join(_find_restatements(revisions), _SYMBOL_RUN_KEY, "left_anti")
    )
    sort_key = struct(*VERSION_ORDER)
    join_keys = [*BAR_KEY, "previous_close"]
    last_occurrences = (
        versions.withColumnRenamed("close", "previous_close")
        .join(alerts.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.max(sort_key).alias("last_reported"))
    )
    return alerts.join(last_occurrences, join_keys).select(
        "scd_id",
        *BAR_KEY,
        "valid_from",
        "close",
        "previous_close",
        "change_pct",
        (col("last_reported") > sort_key).alias("undone"),
    )


def revision_impact(versions: DataFrame) -> DataFrame:
    """Compare the 20-bar moving averages of first-reported and last-reported closes."""
    versioned_close = struct(*VERSION_ORDER, "close")
    closes = (
        filter_valid_closes(repartition_unless_skewed(versions, ["symbol"]))
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("versions"),
            F.min(versioned_close)["close"].alias("first_close"),
            F.max(versioned_close)["close"].alias("last_close"),
        )
    )
    sma_specs = {"first_sma_20": ("first_close", 20), "last_sma_20": ("last_close", 20)}
    closes_with_sma = with_moving_averages(closes, daily_series_window(), sma_specs)
    return closes_with_sma.withColumn("sma_ratio", expr("last_sma_20 / first_sma_20"))
