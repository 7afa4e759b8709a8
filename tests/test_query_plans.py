"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from candlemill import defaults
from candlemill.catalog import all_queries
from candlemill.history.snapshots import PRICE_TRACKING, build_price_records
from candlemill.models.indicators import daily_indicators, indicator_model
from candlemill.models.staging import range_partitioned_staged_bars
from candlemill.operators.versions import merge_scd_history, build_initial_versions
from candlemill.sources.tables import read_table


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit hints apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.candlemill.minHotKeyRows", "2000")
    return session


@pytest.fixture
def plan_of(session, medium_data, capsys):
    def explain_query(query):
        df = (
            all_queries()[query](session, medium_data)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) \w*{name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "bollinger_bands",
        "rolling_vwap",
        "wilder_rsi",
        "signal_episodes",
        "crossover_parameter_sweep",
        "latest_signals",
        "chart_series",
        "volume_heatmap",
        "price_revisions",
        "signals_as_of",
        "signal_restatements",
        "minute_indicators",
        "resample_minute_bars",
    ],
)
def test_cleaning_windows_and_aggregations_share_one_shuffle(plan_of, name):
    assert count_operators(plan_of(name), "Exchange") == 1


def test_indicator_model_uses_one_shuffle_one_sort_and_no_join(
    session, medium_data, plan_of
):
    bars_df = range_partitioned_staged_bars(
        read_table(session, medium_data, "raw_prices")
    )
    plan = plan_of(
        indicator_model(
            daily_indicators(bars_df), defaults.RUN_TS
        ).sortWithinPartitions("symbol", "date")
    )
    assert [
        count_operators(plan, name) for name in ("Exchange", "Sort", "Join", "Python")
    ] == [1, 1, 0, 0]


def test_scd_merge_shuffles_each_side_once(session, medium_data, plan_of):
    records_df = build_price_records(
        read_table(session, medium_data, "raw_prices"), defaults.RUN_TS
    )
    versions_df = build_initial_versions(records_df, PRICE_TRACKING, defaults.RUN_TS)
    history_df = read_table(session, medium_data, "price_versions")
    merged_df = merge_scd_history(
        history_df, versions_df, PRICE_TRACKING, defaults.RUN_TS
    )
    assert count_operators(plan_of(merged_df), "Exchange") == 2


@pytest.mark.parametrize(
    "name", ["stage_prices", "flatten_wide_frames", "current_prices", "lookback_period"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert count_operators(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("newest_moving_averages", f"EqualTo(symbol,{defaults.SYMBOL})"),
        ("newest_price_revisions", f"EqualTo(symbol,{defaults.SYMBOL})"),
        ("current_prices", "IsNull(valid_to)"),
        ("lookback_period", "GreaterThanOrEqual(date,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_load_report_prunes_cells_column(plan_of):
    assert "cells" not in "".join(re.findall(r"ReadSchema: .*", plan_of("load_report")))
