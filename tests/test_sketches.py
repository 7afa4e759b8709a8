"""Tests that validate approximate and unordered query results against exact results."""

from collections import defaultdict
from itertools import product

import pytest

from candlemill import defaults
from candlemill.crosscheck import statement
from candlemill.history.queries import preview_symbol_history
from candlemill.reports import queries, sketches
from tests.builders import at, make_df
from tests.compare import query_duckdb


def assert_percentiles(
    estimates, exact, key_col, value_col, count_col, percentiles, rank_error
):
    groups = defaultdict(list)
    for row in exact.to_pylist():
        groups[row[key_col]].append(row[value_col])
    assert sorted((row[key_col], row.percentile) for row in estimates) == sorted(
        product(groups, percentiles)
    )
    for row in estimates:
        values, quantile = groups[row[key_col]], row.percentile / 100
        assert row[count_col] == len(values)
        assert row[value_col] in values
        assert (
            sum(value < row[value_col] for value in values)
            <= (quantile + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= row[value_col] for value in values)
            >= (quantile - rank_error) * len(values) - 1
        )


def test_trade_percentile_rank_error_is_within_one_percent(setting):
    estimates = queries.approx_trade_quantiles(*setting).collect()
    trades = query_duckdb(setting.data_dir, statement("sound_trades"))
    for value_col in ("price", "qty"):
        assert_percentiles(
            estimates, trades, "symbol", value_col, "trade_count", (5, 50, 95, 99), 0.01
        )


def test_return_percentile_rank_error_is_within_half_a_percent(setting):
    returns_sql = f"SELECT date, (close - open) / open * 100 AS return_pct FROM ({statement('sound_bars')})"
    estimates = queries.approx_return_quantiles(*setting).collect()
    returns = query_duckdb(setting.data_dir, returns_sql)
    assert_percentiles(
        estimates, returns, "date", "return_pct", "symbols", (1, 5, 50, 95, 99), 0.005
    )


def test_approx_active_symbols_are_close_to_exact_counts(setting):
    grain_queries = (
        f"SELECT '{grain}', date_trunc('{grain}', ts)::TIMESTAMP, min(ts), max(ts), count(DISTINCT symbol) "
        f"FROM ({statement('sound_trades')}) GROUP BY ALL"
        for grain in ("hour", "day", "week")
    )
    exact = sorted(
        tuple(row.values())
        for row in query_duckdb(
            setting.data_dir, " UNION ALL ".join(grain_queries)
        ).to_pylist()
    )
    expected = [
        (*period, pytest.approx(symbol_count, rel=0.05, abs=2))
        for *period, symbol_count in exact
    ]
    assert (
        sorted(map(tuple, queries.approx_active_symbols(*setting).collect()))
        == expected
    )


def test_merged_hourly_sketches_count_each_symbol_once_at_high_cardinality(spark):
    trades = [
        (n, f"S{n % 30_000}", at(0, 10 + n // 20_000), 1.0, 1, at(1))
        for n in range(60_000)
    ]
    counts_df = sketches.active_symbols(
        sketches.hourly_symbol_sketches(make_df(spark, "trades", trades))
    )
    for row in counts_df.collect():
        assert row.active_symbols == pytest.approx(
            20_000 if row.grain == "hour" else 30_000, rel=0.03
        )


def test_preview_returns_ten_stored_current_versions(setting):
    preview = preview_symbol_history(*setting).toArrow()
    condition = f"symbol = '{defaults.SYMBOL}' AND valid_to IS NULL"
    stored = query_duckdb(
        setting.data_dir,
        f"SELECT {', '.join(preview.column_names)} FROM price_versions WHERE {condition}",
    )
    preview_rows = set(map(repr, preview.to_pylist()))
    assert len(preview_rows) == 10
    assert preview_rows <= set(map(repr, stored.to_pylist()))
