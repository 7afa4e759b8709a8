"""Predefined model queries on daily bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.learning import (
    clusters,
    direction,
    factor,
    peers,
    suspects,
    volatility,
    volume,
)
from candlemill.models.staging import read_valid_bars
from candlemill.sources.tables import read_table
from candlemill.warehouse import Warehouse


def predict_next_direction(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_SCORED_DAY,
    retrain: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Predict from technical indicators whether each symbol's next close will be higher, from `first_day` onward."""
    return direction.predict(
        Warehouse(spark, location), read_valid_bars(spark, data_dir), first_day, retrain
    )


def forecast_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_SCORED_DAY,
    retrain: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Forecast each symbol's next volume from `first_day` onward, aiming to beat the 20-bar moving average."""
    return volume.predict(
        Warehouse(spark, location), read_valid_bars(spark, data_dir), first_day, retrain
    )


def score_suspect_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    observed_ages: Sequence[int] = suspects.OBSERVED_AGES,
    retrain: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Rank the current bars for review by revision probability, using a model trained on past corrections."""
    warehouse = Warehouse(spark, location)
    if retrain:
        suspects.train(
            warehouse,
            read_table(spark, data_dir, "price_versions"),
            run_date,
            observed_ages,
        )
    return suspects.rank_for_review(
        warehouse, read_valid_bars(spark, data_dir), run_date
    )


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next day's volatility."""
    return volatility.fit_garch(read_valid_bars(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility, liquidity and price level."""
    return clusters.cluster_symbols(read_valid_bars(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the common factor that drives all symbols' returns."""
    return factor.market_factor(read_valid_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five peers with the most similar daily returns for each symbol."""
    return peers.correlated_peers(read_valid_bars(spark, data_dir))
