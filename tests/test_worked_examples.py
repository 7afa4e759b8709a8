"""Edge case tests for each query, using small synthetic inputs and hand-calculated expected results."""

from datetime import date, timedelta
from itertools import count
from math import sqrt

import pytest

from candlemill.catalog import all_queries
from tests.builders import (
    NAN,
    at,
    make_bar,
    day,
    make_price_loads,
    series,
    collect_sorted_tuples,
    version,
    write_tables,
)

CALENDAR = [
    (day(offset), at(offset, 10, 0), at(offset, 10, 5))
    for offset in (0, 1, 2, 3, 4, 7, 8)
]


def make_trade(trade_id, ts, price, qty=10, symbol="A", delay=0):
    return trade_id, symbol, ts, float(price), qty, ts + timedelta(seconds=delay)


TRADES = [
    make_trade(2, at(0, 10, 0), 5),
    *[make_trade(1, at(0, 10, 0), 4, qty=30)] * 2,
    make_trade(3, at(0, 10, 4, 59.999999), 6, delay=90_000),
    make_trade(4, at(0, 10, 5), 8, qty=50),
    make_trade(5, at(0, 10, 1), NAN),
    make_trade(6, at(0, 10, 1), 99, qty=0),
]
MINUTE_BARS = [
    ("A", at(0, 10, 0), 1.0, 3.0, 1.0, 2.0, 10.0, at(0, 10, 1)),
    ("A", at(0, 10, 0), 1.0, 3.0, 1.0, 3.0, 5.0, at(0, 10, 20)),
    ("A", at(0, 10, 0), 1.0, 3.0, 1.0, -1.0, 5.0, at(0, 10, 30)),
    ("A", at(0, 10, 4), 4.0, 4.0, 2.0, 2.0, 20.0, at(0, 10, 5)),
    ("A", at(0, 10, 5), 7.0, 7.0, 7.0, 7.0, 1.0, at(0, 10, 6)),
]


def restated(symbol, factor, dates=10, restatement_day=20):
    """Build two price versions per date: a close of 100 and its restatement scaled by `factor`."""
    version_specs = (
        ("old", 100.0, at(15), at(restatement_day)),
        ("new", 100 * factor, at(restatement_day), None),
    )
    return [
        version(
            f"{symbol} {offset} {label}",
            make_bar(symbol, offset, close),
            valid_from,
            valid_to,
        )
        for label, close, valid_from, valid_to in version_specs
        for offset in range(dates)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, passing `options` as keyword arguments."""
    dir_counter = count()

    def run_query(query_name, options=None, **tables):
        return all_queries()[query_name](
            spark,
            write_tables(tmp_path / str(next(dir_counter)), **tables),
            **(options or {}),
        )

    return run_query


def assert_rows(df, columns, expected):
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in expected
    ]
    assert collect_sorted_tuples(df, *columns.split()) == expected_approx


def test_signal_episodes_include_initial_and_open_episodes(run):
    assert_rows(
        run("signal_episodes", raw_prices=series("A", [10, 11, 10, 8, 7])),
        "start_date rsi_signal end_date exit_date bars extreme_rsi return_pct",
        [
            (day(0), "Overbought", day(1), day(2), 2, 100, 10),
            (day(3), "Oversold", day(4), None, 2, 20, -12.5),
        ],
    )


def test_signal_continuing_into_new_month_is_not_counted_as_entry(run):
    bars = [
        make_bar("A", 25, 10.0),
        make_bar("A", 26, 11.0),
        make_bar("A", 27, 10.0),
        make_bar("A", 85, 8.0),
    ]
    assert_rows(
        run("signal_frequency", raw_prices=bars).filter(
            "bars > 0 OR month(month_start) = 2"
        ),
        "month_start rsi_signal bars entries bar_share entries_change",
        [
            (date(2025, 1, 1), "Overbought", 1, 1, 1, None),
            (date(2025, 2, 1), "Neutral", 1, 1, 0.5, 1),
            (date(2025, 2, 1), "Overbought", 1, 0, 0.5, -1),
            (date(2025, 2, 1), "Oversold", 0, 0, 0, 0),
            (date(2025, 4, 1), "Oversold", 1, 1, 1, None),
        ],
    )


def test_forward_returns_start_at_bar_20_and_do_not_count_zero_as_gain(run):
    assert_rows(
        run("signal_forward_returns", raw_prices=series("A", [10] * 21 + [11])),
        "rsi_signal trend_signal horizon cases mean_return_pct median_return_pct up_share",
        [("Overbought", "Neutral", 1, 2, 5, 5, 0.5)],
    )


def test_trend_crossovers_exclude_initial_trend(run):
    assert_rows(
        run("trend_crossovers", raw_prices=series("A", [10] * 7 + [17, 2, 40])),
        "date fast trend_signal fast_sma slow_sma previous_cross_date",
        [
            (day(8), 7, "Bearish", 69 / 7, 89 / 9, None),
            (day(9), 7, "Bullish", 99 / 7, 12.9, day(8)),
        ],
    )


def test_rsi_round_trips_skip_14_bar_warmup_exit_at_70_and_include_open_positions(run):
    assert_rows(
        run(
            "rsi_round_trips",
            raw_prices=series("A", [101] + [100] * 13 + [80, 79, 128, 10]),
        ),
        "entry_date entry_price exit_date exit_price bars_held return_pct",
        [(day(14), 80, day(16), 128, 2, 60), (day(17), 10, None, None, None, None)],
    )


def test_crossover_sweep_holds_position_when_previous_bar_is_bullish(run):
    assert_rows(
        run(
            "crossover_parameter_sweep", raw_prices=series("A", [10] * 7 + [20, 30, 15])
        ).filter("slow = 20"),
        "fast bars_held entries growth hold_growth",
        [(7, 2, 1, 0.75, 1.5), (12, 0, 0, 1, 1.5)],
    )


def test_signal_restatements_count_flips_across_load_with_missing_bar(run):
    closes_by_load = {1: [10, 11], 2: [10, 9], 3: [10], 4: [10, 11]}
    loads = make_price_loads(
        {load_day: series("A", closes) for load_day, closes in closes_by_load.items()}
    )
    assert_rows(
        run("signal_restatements", price_loads=loads),
        "date loads flips first_flip_at first_signal last_signal",
        [(day(1), 3, 2, at(2), "Overbought", "Overbought")],
    )


def test_signals_as_of_ignore_later_corrections(run):
    versions = [
        version("a", make_bar("A", 0, 10.0), at(0)),
        version("b", make_bar("A", 1, 11.0), at(1), at(3)),
        version("c", make_bar("A", 1, 9.0), at(3)),
    ]
    assert_rows(
        run(
            "signals_as_of",
            {"moments": [at(-1), at(2), at(3)]},
            price_versions=versions,
        ),
        "as_of date close sma_7 rsi_signal",
        [(at(2), day(1), 11, 10.5, "Overbought"), (at(3), day(1), 9, 9.5, "Oversold")],
    )


def test_bar_interval_is_end_exclusive_and_open_breaks_ties_by_lowest_trade_id(run):
    assert_rows(
        run("bars_from_trades", trades=TRADES).filter("bar_interval IN ('5m', '1d')"),
        "bar_interval bar_start open high low close volume trade_count vwap",
        [
            ("1d", at(0, 0, 0), 4, 8, 4, 8, 100, 4, 6.3),
            ("5m", at(0, 10, 0), 4, 6, 4, 6, 50, 3, 4.6),
            ("5m", at(0, 10, 5), 8, 8, 8, 8, 50, 1, 8),
        ],
    )


def test_trade_moving_averages_drop_duplicate_and_invalid_trades(run):
    assert_rows(
        run("trade_moving_averages", trades=TRADES),
        "trade_id trade_no price_change sma_20",
        [(1, 1, None, 4), (2, 2, 1, 4.5), (3, 3, 1, 5), (4, 4, 2, 5.75)],
    )


def test_session_vwap_excludes_trades_at_close_and_resets_daily(run):
    next_day_trade = make_trade(7, at(1, 10, 0), 9)
    saturday_trade = make_trade(8, at(5, 10, 0), 9)
    assert_rows(
        run(
            "session_vwap",
            trades=[*TRADES, next_day_trade, saturday_trade],
            trading_days=CALENDAR,
        ),
        "trade_id running_qty vwap",
        [(1, 30, 4), (2, 40, 4.25), (3, 50, 4.6), (7, 10, 9)],
    )


def test_resampling_uses_latest_valid_correction_without_filling_gaps(run):
    assert_rows(
        run("resample_minute_bars", minute_bars=MINUTE_BARS).filter(
            "bar_interval = '5m'"
        ),
        "bar_start open high low close volume minutes",
        [(at(0, 10, 0), 1, 4, 1, 2, 25, 2), (at(0, 10, 5), 7, 7, 7, 7, 1, 1)],
    )


def test_minute_indicator_windows_span_missing_minutes(run):
    assert_rows(
        run("minute_indicators", minute_bars=MINUTE_BARS),
        "ts sma_7 rsi_14 volume_signal",
        [
            (at(0, 10, 0), 3, 100, "Normal Volume"),
            (at(0, 10, 4), 2.5, 0, "High Volume"),
            (at(0, 10, 5), 4, 500 / 6, "Normal Volume"),
        ],
    )


def test_bollinger_bands_are_null_on_first_bar_and_zero_width_on_flat_series(run):
    assert_rows(
        run("bollinger_bands", raw_prices=series("A", [10] * 19 + [30])).filter(
            "day(date) IN (6, 7, 25)"
        ),
        "date sma_20 upper_band lower_band band_position",
        [
            (day(0), 10, None, None, None),
            (day(1), 10, 10, 10, "Inside"),
            (day(19), 11, 11 + 2 * sqrt(20), 11 - 2 * sqrt(20), "Above"),
        ],
    )


def test_vwap_is_null_without_volume_and_ytd_vwap_resets_yearly(run):
    bars = [
        make_bar("A", -7, 10.0, volume=0.0),
        make_bar("A", -6, 11.0, high=14.0),
        make_bar("A", -4, 20.0, volume=300.0),
    ]
    assert_rows(
        run("rolling_vwap", raw_prices=bars),
        "typical_price vwap_20 vwap_ytd",
        [(10, None, None), (12, 12, 12), (20, 18, 20)],
    )


def test_support_resistance_uses_latest_touch_date_and_strict_breakout_bounds(run):
    assert_rows(
        run("support_resistance", raw_prices=series("A", [10, 10, 12, 9])),
        "date support support_date resistance resistance_date breakout",
        [
            (day(0), None, None, None, None, "Inside"),
            (day(1), 10, day(0), 10, day(0), "Inside"),
            (day(2), 10, day(1), 10, day(1), "Up"),
            (day(3), 10, day(1), 12, day(2), "Down"),
        ],
    )


def test_ema_updates_once_per_bar_regardless_of_date_gaps(run):
    assert_rows(
        run(
            "exponential_macd",
            raw_prices=[make_bar("A", 0, 100.0), make_bar("A", 40, 451.0)],
        ),
        "ema_exact_12 ema_exact_26 macd_exact signal_line histogram",
        [(100, 100, 0, 0, 0), (154, 126, 28, 5.6, 22.4)],
    )


def test_wilder_rsi_starts_at_bar_15_and_includes_simple_rsi(run):
    assert_rows(
        run("wilder_rsi", raw_prices=series("A", [100] * 13 + [114, 100, 113])).filter(
            "day(date) >= 19"
        ),
        "date avg_gain avg_loss rsi_wilder rsi_signal rsi_14",
        [
            (day(13), None, None, None, None, 100),
            (day(14), 1, 1, 50, "Neutral", 50),
            (day(15), 26 / 14, 13 / 14, 200 / 3, "Neutral", 2700 / 41),
        ],
    )


def test_market_beta_has_null_correlation_for_flat_series_and_excludes_short_series(
    run,
):
    bars = [
        *series("A", [100, 110] * 10 + [100]),
        *series("FLAT", [5] * 21),
        make_bar("B", 50, 1.0),
        make_bar("B", 51, 2.0),
    ]
    beta_df = run("market_beta", raw_prices=bars)
    assert_rows(
        beta_df,
        "symbol days beta correlation",
        [("A", 20, 2, 1), ("FLAT", 20, 0, None)],
    )


def test_true_range_includes_previous_close(run):
    bars = [
        make_bar("A", 0, 10.0),
        make_bar("A", 1, 13.0, high=14.0, low=12.0),
        make_bar("A", 2, 11.0, volume=30.0),
    ]
    assert_rows(
        run("range_and_volume_indicators", raw_prices=bars),
        "date true_range average_true_range stochastic_k stochastic_d on_balance_volume",
        [
            (day(0), 0, 0, None, None, 0),
            (day(1), 4, 2, 75, 75, 100),
            (day(2), 2, 2, 25, 50, 70),
        ],
    )


def test_signal_version_stays_current_on_price_change_and_expires_on_neutral_signal(
    run,
):
    loads = make_price_loads(
        {
            1: series("A", [10, 9, 8]),
            2: series("A", [10, 8, 10]),
            3: series("A", [10, 11]),
        }
    )
    assert_rows(
        run("rsi_signal_history", price_loads=loads),
        "date close rsi_signal valid_from valid_to status",
        [
            (day(0), 10, "Overbought", at(1), None, "CURRENT"),
            (day(1), 9, "Oversold", at(1), at(3), "HISTORICAL"),
            (day(1), 11, "Overbought", at(3), None, "CURRENT"),
            (day(2), 8, "Oversold", at(1), at(2), "HISTORICAL"),
        ],
    )


def test_signal_history_merge_evaluates_each_current_version_independently(run):
    existing_rows = [
        (1, "A", 0, 100 - 1e-10, "Overbought"),
        (2, "A", 0, None, "Overbought"),
        (3, "A", 1, 0.0, "oversold"),
        (4, "A", 2, 100.0, "Overbought"),
        (5, None, 2, 100.0, "Overbought"),
    ]
    versions = [
        (scd_id, symbol, day(offset), 77.0, None, *signal, at(3), at(3), None)
        for scd_id, symbol, offset, *signal in existing_rows
    ]
    bars = series("A", [10, 9, 10])
    merged_df = run(
        "merge_signal_history",
        {"run_ts": at(4)},
        raw_prices=bars,
        signal_versions=versions,
    )
    assert_rows(
        merged_df.filter("close = 77"),
        "scd_id valid_to",
        [("1", None), ("2", at(4)), ("3", at(4)), ("4", at(4)), ("5", None)],
    )
    inserted_df = merged_df.filter("close != 77")
    assert_rows(
        inserted_df,
        "date price_change rsi_signal valid_from",
        [(day(1), -1, "Oversold", at(4))],
    )


def test_price_revisions_are_ordered_by_valid_from_and_scd_id_across_gaps(run):
    versions = [
        version("b", make_bar("A", 0, 10.0), at(1), at(2)),
        version("a", make_bar("A", 0, 12.0), at(1), at(1)),
        version("c", make_bar("A", 0, 10.0, volume=1.0), at(5)),
    ]
    assert_rows(
        run("price_revisions", price_versions=versions),
        "scd_id version_no previous_close price_adjustment status",
        [
            ("a", 1, None, None, "HISTORICAL"),
            ("b", 2, 12, -2, "HISTORICAL"),
            ("c", 3, 10, 0, "CURRENT"),
        ],
    )


def test_split_detection_requires_10_restated_dates_and_uses_inclusive_thresholds(run):
    versions = [
        *restated("S", 0.8),
        *restated("R", 1.25),
        *restated("D", 0.81),
        *restated("FEW", 0.5, dates=9),
    ]
    assert_rows(
        run("detect_splits", price_versions=versions),
        "symbol bars_restated last_date factor kind",
        [
            ("D", 10, day(9), 0.81, "adjustment"),
            ("R", 10, day(9), 1.25, "reverse_split"),
            ("S", 10, day(9), 0.8, "split"),
        ],
    )


def test_trades_are_adjusted_only_for_restatements_after_trade_date(run):
    trades = [make_trade(offset, at(offset, 23, 0), 100) for offset in (19, 20, 30, 31)]
    adjusted_df = run(
        "adjust_trades_for_splits",
        {"raw_ts": at(30)},
        trades=trades,
        price_versions=restated("A", 0.5),
        raw_prices=series("A", [45] * 10),
        price_loads=make_price_loads({31: series("A", [180] * 10)}),
    )
    assert_rows(
        adjusted_df,
        "trade_id restatements price_factor split_factor adjusted_price adjusted_qty",
        [
            (19, 3, 1.8, 2, 180, 5),
            (20, 2, 3.6, 4, 360, 2.5),
            (30, 1, 4, 4, 400, 2.5),
            (31, 0, 1, 1, 100, 10),
        ],
    )


def test_back_adjustment_applies_only_to_dates_not_covered_by_restating_load(run):
    loads = make_price_loads(
        {20: series("A", [50] * 12)[1:], 21: series("A", [45] * 12)[2:]}
    )
    adjusted_df = run(
        "back_adjust_prices",
        {"raw_ts": at(19)},
        raw_prices=series("A", [100] * 12),
        price_loads=loads,
    )
    assert_rows(
        adjusted_df.filter("day(date) <= 8"),
        "date close volume told_at restatements price_factor",
        [
            (day(0), 45, 200, at(19), 2, 0.45),
            (day(1), 45, 100, at(20), 1, 0.9),
            (day(2), 45, 100, at(21), 0, 1),
        ],
    )


def test_unexpected_revisions_flag_changes_over_2_percent_excluding_restatements(run):
    bar_args_by_id = {
        "a": (0, 100.0),
        "b": (0, 102.0),
        "c": (1, 100.0),
        "d": (1, 110.0),
        "e": (1, 100.0),
    }
    versions = [
        version(scd_id, make_bar("A", *bar_args_by_id[scd_id]), at(offset))
        for offset, scd_id in enumerate(bar_args_by_id)
    ]
    assert_rows(
        run("unexpected_revisions", price_versions=[*versions, *restated("S", 0.5)]),
        "scd_id change_pct undone",
        [("d", 10, True), ("e", -100 / 11, False)],
    )


def test_revision_patterns_use_end_inclusive_age_bands_and_ignore_open_only_changes(
    run,
):
    bars_by_age = {
        0: make_bar("A", 0, 100.0),
        7: make_bar("A", 0, 110.0),
        8: make_bar("A", 0, 110.0, volume=1.0),
        31: make_bar("A", 0, 110.0, volume=1.0, open=5.0),
        32: make_bar("A", 0, 88.0, volume=1.0),
    }
    assert_rows(
        run(
            "revision_patterns",
            price_versions=[
                version(str(age), bar, at(age)) for age, bar in bars_by_age.items()
            ],
        ),
        "age_band revisions close_changes volume_changes range_changes max_close_pct",
        [
            ("later", 1, 1, 0, 1, 20),
            ("month", 1, 0, 1, 0, None),
            ("week", 1, 1, 0, 1, 10),
        ],
    )


def test_revision_changes_moving_averages_of_later_dates(run):
    bars = [
        make_bar("A", 0, 10.0),
        make_bar("A", 0, 5.0),
        make_bar("A", 0, NAN),
        make_bar("A", 1, 20.0),
    ]
    assert_rows(
        run(
            "revision_impact",
            price_versions=[
                version(str(offset), bar, at(offset)) for offset, bar in enumerate(bars)
            ],
        ),
        "date versions first_sma_20 last_sma_20 sma_ratio",
        [(day(0), 2, 10, 5, 0.5), (day(1), 1, 15, 12.5, 5 / 6)],
    )


def test_load_changes_count_each_date_in_exactly_one_category(run):
    second_load = [
        make_bar("A", 1, 2.0),
        make_bar("A", 2, 1.0, open=2.0),
        make_bar("A", 3, 1.0),
        make_bar("A", 4, 1.0),
    ]
    assert_rows(
        run(
            "load_changes",
            price_loads=make_price_loads(
                {5: [*series("A", [1] * 4), make_bar("B", 0, 1.0)], 6: second_load}
            ),
        ),
        "run_ts symbol added removed changed open_only unchanged",
        [
            (at(5), "A", 4, 0, 0, 0, 0),
            (at(5), "B", 1, 0, 0, 0, 0),
            (at(6), "A", 1, 1, 1, 1, 1),
            (at(6), "B", 0, 1, 0, 0, 0),
        ],
    )


def test_history_growth_counts_versions_with_null_symbol_or_inverted_validity_interval(
    run,
):
    versions = [
        version("a", make_bar("A", 0, 1.0), at(1), at(3)),
        version("b", make_bar(None, 0, 1.0), at(1)),
        version("c", make_bar("A", 0, 1.0), at(2), at(1)),
    ]
    assert_rows(
        run("history_growth", price_versions=versions),
        "run_date opened closed stored_total open_total",
        [(day(1), 2, 1, 2, 1), (day(2), 1, 0, 3, 2), (day(3), 0, 1, 3, 1)],
    )


def test_known_close_applies_correction_at_valid_from_and_excludes_same_day_bar(run):
    noon = at(1, 12, 0)
    versions = [
        version("first", make_bar("A", 0, 10.0), at(0), noon),
        version("corrected", make_bar("A", 0, 8.0), noon),
        version("same day", make_bar("A", 1, 99.0), at(1, 9, 0)),
    ]
    trades = [
        make_trade(1, at(0, 19, 0), 12),
        make_trade(2, at(1, 11, 59), 12),
        make_trade(3, noon, 12),
    ]
    assert_rows(
        run("trades_with_known_close", trades=trades, price_versions=versions),
        "trade_id scd_id known_close change_pct",
        [(1, None, None, None), (2, "first", 10, 20), (3, "corrected", 8, 50)],
    )


def test_freshness_counts_trading_days_since_the_last_valid_bar(run):
    bars = [make_bar("FRESH", 7, 1.0), make_bar("NEVER", 7, 0.0)]
    bars += [
        make_bar("STALE", 3, 1.0),
        make_bar("STALE", 7, NAN),
        make_bar("STALE", 8, 1.0),
    ]
    assert_rows(
        run(
            "freshness_check",
            {"run_date": day(7)},
            raw_prices=bars,
            trading_days=CALENDAR,
        ),
        "symbol last_date days_behind is_fresh",
        [
            ("FRESH", day(7), 0, True),
            ("NEVER", None, None, False),
            ("STALE", day(3), 2, False),
        ],
    )


def test_weekend_bar_does_not_split_trading_day_gap(run):
    bars = [
        make_bar("A", 1, 1.0),
        make_bar("A", 3, -1.0),
        make_bar("A", 5, 1.0),
        make_bar("A", 8, 1.0),
    ]
    assert_rows(
        run("missing_trading_days", raw_prices=bars, trading_days=CALENDAR),
        "gap_start gap_end missing_days days_rejected",
        [(day(2), day(7), 4, 1)],
    )


def test_trade_reconciliation_treats_bar_low_and_high_as_inclusive(run):
    trades = [
        *TRADES,
        make_trade(7, at(0), 1, symbol="HALTED"),
        make_trade(8, at(0), 1, symbol="NO BAR"),
    ]
    bars = [
        make_bar("A", 0, 5.0, low=4.0, high=6.0, volume=200.0),
        make_bar("HALTED", 0, 1.0, volume=0.0),
    ]
    assert_rows(
        run("reconcile_trades_with_bars", trades=trades, raw_prices=bars),
        "symbol trade_count outside_count volume_share status",
        [
            ("A", 4, 1, 0.5, "outside"),
            ("HALTED", 1, 0, None, "ok"),
            ("NO BAR", 1, None, None, "no_bar"),
        ],
    )


def test_lateness_report_uses_exclusive_thresholds_and_exact_percentile(run):
    delays = [-1, 60, 60.5, 600, 3601] + [0] * 95
    trades = [
        make_trade(trade_id, at(0, 10, 59), NAN, delay=delay)
        for trade_id, delay in enumerate(delays)
    ]
    assert_rows(
        run("feed_lateness_report", trades=[*trades, trades[4]]),
        "hour_start deliveries trade_count early over_1m over_10m over_1h max_delay p99_delay",
        [(at(0, 10, 0), 101, 100, 1, 3, 1, 1, 3601, 600)],
    )


def test_chart_series_returns_11_series_per_bar(run):
    chart_df = run(
        "chart_series",
        raw_prices=[make_bar("A", 0, 10.0), make_bar("A", 1, 8.0, volume=0.0)],
    ).filter("day(date) = 7")
    assert {(row.chart, row.series): row.value for row in chart_df.collect()} == {
        ("price", "close"): 8,
        **{("price", f"sma_{window_size}"): 9 for window_size in (7, 20, 50, 200)},
        ("volume", "volume"): 0,
        ("volume", "avg_volume_20"): 50,
        ("macd", "macd"): 0,
        ("rsi", "rsi_14"): 0,
        ("rsi", "upper_band"): 70,
        ("rsi", "lower_band"): 30,
    }


def test_daily_candles_compute_body_wicks_and_gap(run):
    assert_rows(
        run(
            "daily_candles",
            raw_prices=[
                make_bar("A", 0, 10.0, open=8.0, high=13.0, low=7.0),
                make_bar("A", 1, 11.0),
            ],
        ),
        "date direction body upper_wick lower_wick gap_pct",
        [(day(0), "Up", 2, 3, 1, None), (day(1), "Flat", 0, 0, 0, 10)],
    )


def test_volume_heatmap_includes_weekend_and_zero_volume_bars(run):
    bars = [
        make_bar("A", 0, 1.0),
        make_bar("A", 6, 1.0, volume=250.0),
        make_bar("A", 7, 1.0, volume=0.0),
    ]
    bars += [make_bar("Z", 1, 1.0, volume=0.0)]
    assert_rows(
        run("volume_heatmap", raw_prices=bars),
        "symbol day_of_week bars avg_volume relative_volume",
        [("A", 1, 2, 50, 3 / 7), ("A", 7, 1, 250, 15 / 7), ("Z", 2, 1, 0, None)],
    )


def test_weekly_candles_end_on_sunday_across_month_boundaries(run):
    assert_rows(
        run(
            "period_candles",
            raw_prices=[
                make_bar("A", 25, 10.0, open=8.0),
                make_bar("A", 27, 12.0),
                make_bar("A", 28, 15.0),
            ],
        ),
        "grain period_start open close bars return_pct change_pct",
        [
            ("month", date(2025, 1, 1), 8, 10, 1, 25, None),
            ("month", date(2025, 2, 1), 12, 15, 2, 25, 50),
            ("week", date(2025, 1, 27), 8, 12, 2, 50, None),
            ("week", date(2025, 2, 3), 15, 15, 1, 0, 25),
        ],
    )


def test_volatility_requires_3_bars_and_drawdown_is_measured_from_peak(run):
    assert_rows(
        run(
            "symbol_statistics",
            raw_prices=[*series("A", [100, 150, 75, 75]), *series("B", [1, 2])],
        ),
        "symbol median_close volatility_pct total_return_pct max_drawdown_pct",
        [("A", 87.5, 50, -25, 50), ("B", 1.5, None, 100, 0)],
    )


def test_market_summary_breaks_ties_and_near_ties_by_ascending_symbol(run):
    first_day = [
        make_bar("A", 0, 11.0, open=10.0),
        make_bar("B", 0, 27 - 1e-10, open=30.0),
    ]
    second_day = [
        make_bar("A", 1, 11.0),
        make_bar("B", 1, 20.0, open=40.0, volume=200.0),
        make_bar("NEW", 1, 1.0),
    ]
    assert_rows(
        run("daily_market_summary", raw_prices=[*first_day, *second_day]),
        "symbols advancers decliners unchanged most_traded advance_decline_line top_mover top_mover_return_pct",
        [(2, 0, 0, 0, "A", 0, "A", 10), (3, 0, 1, 1, "B", -1, "B", -50)],
    )
