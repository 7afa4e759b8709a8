"""Tests for staging and the indicator models against hand-calculated expected values."""

import math
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from candlemill.models import indicators
from candlemill.models.analytics import build_models, join_models
from candlemill.models.staging import stage, staged_bars
from candlemill.sources.tables import read_table
from candlemill.warehouse import ANALYTICS, Warehouse
from tests.builders import (
    NAN,
    at,
    make_bar,
    collect_column,
    make_df,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows

ROWS = [
    *series("UPDOWN", [10, 11, 10.5]),
    *series("FALL", [10, 9]),
    *series("FLAT", [0.1] * 30),
    *series("AT70", [1, 1.7, 1.4]),
    *series("AT30", [1, 1.3, 0.6]),
    *series("RECOVERY", [10, *range(9, 24)]),
    *series("NAN", [1, NAN, *[1] * 8]),
    *series("SPIKE", [1e18, *[0.25] * 200]),
    *series("COUNT", range(1, 251)),
    *(make_bar("GAPS", 10 * i, float(i + 1)) for i in range(8)),
    make_bar("TWICE", 0, 9.0, volume=1.0),
    make_bar("TWICE", 0, 5.0, volume=2.0),
    *series(None, [4, 2]),
]


@pytest.fixture(scope="module")
def values(spark):
    """Return a function that looks up an indicator column for a symbol, ordered by date."""
    rows = (
        indicators.daily_indicators(staged_bars(make_df(spark, "raw_prices", ROWS)))
        .orderBy("date")
        .collect()
    )
    return lambda symbol, column: [row[column] for row in rows if row.symbol == symbol]


def test_first_bar_has_sma_equal_to_close_and_is_overbought(values):
    first_bar = {
        column: values("UPDOWN", column)[0]
        for column in ("sma_200", "macd", "price_change", "rsi_14", "rsi_signal")
    }
    assert first_bar == {
        "sma_200": 10,
        "macd": 0,
        "price_change": None,
        "rsi_14": 100,
        "rsi_signal": "Overbought",
    }


def test_rsi_reflects_ratio_of_gains_to_losses(values):
    assert values("UPDOWN", "rsi_14") == pytest.approx([100, 100, 200 / 3])
    assert values("FALL", "rsi_14") == [100, 0]
    assert values("FALL", "rsi_signal") == ["Overbought", "Oversold"]


def test_rsi_thresholds_are_inclusive_despite_rounding_error(values):
    assert values("AT70", "rsi_signal")[-1] == "Overbought"
    assert values("AT30", "rsi_signal")[-1] == "Oversold"


def test_flat_series_has_neutral_trend_and_normal_volume(values):
    assert set(values("FLAT", "rsi_14")) == {100}
    assert set(values("FLAT", "trend_signal")) == {"Neutral"}
    assert set(values("FLAT", "volume_signal")) == {"Normal Volume"}


def test_trend_is_neutral_while_both_moving_averages_cover_same_bars(values):
    assert values("COUNT", "trend_signal")[:8] == ["Neutral"] * 7 + ["Bullish"]


def test_moving_averages_are_unweighted_and_use_configured_window_size(values):
    for column, (source_column, window_size) in indicators.AVERAGES.items():
        assert values("COUNT", column)[-1] == (
            250 - (window_size - 1) / 2 if source_column == "close" else 100
        )


def test_windows_are_row_based_not_date_based(values):
    assert values("GAPS", "sma_7")[-1] == 5


def test_values_outside_window_do_not_affect_result(values):
    before, after = values("RECOVERY", "rsi_14")[-2:]
    assert before < after == 100
    assert [math.isnan(sma) for sma in values("NAN", "sma_7")] == [False] + [
        True
    ] * 7 + [False] * 2
    assert values("SPIKE", "sma_200")[-1] == 0.25


def test_deduplication_keeps_highest_volume_bar(values):
    assert values("TWICE", "close") == [5]


def test_null_symbol_bars_form_one_series(values):
    assert values(None, "sma_7") == [4, 3]


def test_staging_drops_only_invalid_rows(spark):
    invalid_cases = [
        {"open": 0.0},
        {"low": -1.0},
        {"volume": -1.0},
        {"high": 4.0},
        {"date": None},
        {"volume": None},
    ]
    valid_cases = [{"volume": 0.0}, {"open": 50.0}, {"high": NAN}, {"open": 4.0}]
    rows = [make_bar("DROP", 0, 5.0, **overrides) for overrides in invalid_cases]
    rows += [
        make_bar("KEEP", day_offset, 5.0, **overrides)
        for day_offset, overrides in enumerate(valid_cases)
    ]
    staged_df = stage(make_df(spark, "raw_prices", rows), at(0))
    assert collect_column(staged_df, "symbol") == ["KEEP"] * len(valid_cases)
    assert collect_column(staged_df, "daily_return_pct") == [0, -90, 0, 25]


@pytest.fixture(scope="module")
def built(large_spark, awkward_data):
    warehouse = Warehouse(large_spark)
    build_models(warehouse, read_table(large_spark, awkward_data, "raw_prices"), at(0))
    return warehouse


def test_wide_table_matches_join_of_narrow_tables(built, awkward_data):
    averages_df, rsi_df, wide_df = (
        built.table(ANALYTICS, name).read() for name in built.tables(ANALYTICS)
    )
    bars_df = staged_bars(read_table(built.spark, awkward_data, "raw_prices"))
    assert_same_rows(
        indicators.indicator_model_from_tables(bars_df, averages_df, rsi_df, at(0)),
        wide_df,
    )


def test_join_models_rebuilds_only_stale_tables(spark, warehouse):
    def run_join(rows):
        result_df = join_models(warehouse, make_df(spark, "raw_prices", rows), at(0))
        files = [
            warehouse.table(ANALYTICS, name).read().inputFiles()
            for name in ("moving_averages", "rsi_signals")
        ]
        return (
            collect_sorted_tuples(
                result_df, "date", "sma_7", "rsi_signal", "volume_signal"
            )[-1][1:],
            *files,
        )

    run_join(series("A", [4]))
    extended_result = run_join(series("A", [4, 2]))
    assert extended_result[0] == (3, "Oversold", "Normal Volume")
    assert run_join(series("A", [4, 2])) == extended_result
    high_volume_row, _, rsi_files = run_join(
        [make_bar("A", 0, 4.0), make_bar("A", 1, 2.0, volume=500.0)]
    )
    assert (high_volume_row, rsi_files) == (
        (3, "Oversold", "High Volume"),
        extended_result[2],
    )


def test_tables_are_globally_sorted_across_files(built):
    for name in built.tables(ANALYTICS):
        files = sorted(
            urlparse(uri).path
            for uri in built.table(ANALYTICS, name).read().inputFiles()
        )
        sort_keys = pq.read_table(files, columns=["symbol", "date"]).drop_null()
        assert len(files) > 1
        assert sort_keys.equals(
            sort_keys.sort_by([("symbol", "ascending"), ("date", "ascending")])
        )
