"""Built-in queries for signal analysis and backtesting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.backtests import episodes, hindsight, strategies
from candlemill.models.staging import read_valid_bars
from candlemill.sources.tables import read_table


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's overbought and oversold episodes with their start, end and duration."""
    return episodes.signal_episodes(read_valid_bars(spark, data_dir))


def signal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly occurrences of each RSI signal across all symbols."""
    return episodes.signal_frequency(read_valid_bars(spark, data_dir))


def signal_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose RSI signal changed between daily loads, which would bias a backtest."""
    return episodes.signal_restatements(read_table(spark, data_dir, "price_loads"))


def signals_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moments: Sequence[datetime] = defaults.AUDIT_TIMESTAMPS
) -> DataFrame:
    """Return each symbol's latest indicators and signals as of the given timestamps, ignoring later corrections."""
    return hindsight.signals_as_of(
        read_table(spark, data_dir, "price_versions"), moments
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-bar forward returns for each combination of RSI and trend signal."""
    return strategies.forward_returns(read_valid_bars(spark, data_dir))


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates of 7/20-bar and 50/200-bar moving average crossovers."""
    return strategies.crossovers(read_valid_bars(spark, data_dir))


def rsi_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades from buying on an oversold signal and selling on the next overbought signal."""
    return strategies.rsi_round_trips(read_valid_bars(spark, data_dir))


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover strategy for every symbol and every pair of the model's SMA lengths."""
    return strategies.parameter_sweep(read_valid_bars(spark, data_dir))
