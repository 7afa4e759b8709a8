"""Tests for daily runs on a shared warehouse and for lookup and history queries on the published tables."""

import pytest
from pyspark.sql.functions import col

from candlemill.catalog import all_queries
from candlemill.functions.times import moment
from candlemill.history import queries as history
from candlemill.models.staging import RAW_PRICES
from candlemill.plans.daily_runs import RUN_REPORTS, run_pending_loads
from candlemill.plans.daily_transform import run_daily_transform
from candlemill.warehouse import ANALYTICS, Warehouse
from candlemill.warehouse.progress import LateLoadError
from tests.builders import (
    at,
    make_bar,
    day,
    make_df,
    make_price_loads,
    series,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.faults import stopped_at

# The bar with a null symbol fails a data quality check. The second load corrects A's third bar, making it neutral.
FIRST_LOAD = [
    *series("A", [10, 9, 8]),
    make_bar(None, 0, 1.0),
    make_bar("GONE", 0, 1.0),
]
SECOND_LOAD = [
    *series("A", [10, 9, 10, 20]),
    make_bar("NEW", 3, 5.0),
    make_bar(None, 0, 1.0),
]


@pytest.fixture(scope="module")
def loads(spark):
    return make_df(
        spark, "price_loads", make_price_loads({3: FIRST_LOAD, 5: SECOND_LOAD})
    )


@pytest.fixture(scope="module")
def published(spark, loads):
    """Return a warehouse after both daily runs, with the second run interrupted once and retried."""
    warehouse = Warehouse(spark)
    with stopped_at("signal_history", commit=2):
        run_pending_loads(warehouse, loads, "serving")
    run_pending_loads(warehouse, loads, "serving")
    return warehouse


def test_run_reports_reflect_state_after_each_run(published):
    count_cols = (
        "current_versions",
        "expired_versions",
        "revised_closes",
        "current_signals",
        "signals_closed",
    )
    assert collect_sorted_tuples(
        published.table(*RUN_REPORTS).read(),
        "run_ts",
        "symbol",
        "rsi_signal",
        "known_close",
        *count_cols,
    ) == [
        (at(3), "A", "Oversold", None, 3, 0, 0, 3, 0),
        (at(3), "GONE", "Overbought", None, 1, 0, 0, 1, 0),
        (at(5), "A", "Overbought", 8.0, 4, 1, 1, 3, 1),
        (at(5), "NEW", "Overbought", None, 1, 0, 0, 1, 0),
    ]


def test_history_queries_read_from_warehouse(spark, published):
    def run_query(query, **options):
        return query(spark, None, location=published.root, **options)

    assert collect_sorted_tuples(run_query(history.current_prices), "symbol", "close")[
        -2:
    ] == [("A", 20.0), ("NEW", 5.0)]
    assert collect_sorted_tuples(
        run_query(history.price_revisions).filter("version_no > 1"),
        "date",
        "price_adjustment",
    ) == [(day(2), 2.0)]
    assert collect_sorted_tuples(
        run_query(history.prices_as_of, moments=[at(4)]), "close"
    ) == [(1.0,), (8.0,), (9.0,), (10.0,)]
    signals_df = run_query(history.newest_signal_versions, symbol="A").filter(
        "status = 'HISTORICAL'"
    )
    assert collect_sorted_tuples(signals_df, "date", "rsi_signal", "valid_to") == [
        (day(2), "Oversold", at(5))
    ]


@pytest.mark.parametrize(
    "name",
    [
        "newest_moving_averages",
        "extreme_rsi_days",
        "newest_indicators",
        "latest_signals",
        "chart_series",
    ],
)
def test_lookups_read_either_layer_without_recomputing_indicators(
    spark, published, tmp_path, capsys, name
):
    query = all_queries()[name]
    options = {"symbol": "A"} if name == "newest_moving_averages" else {}
    expected = query(
        spark, write_tables(tmp_path, raw_prices=SECOND_LOAD), **options
    ).toArrow()
    for layer in (ANALYTICS, "serving"):
        stored_df = query(spark, None, location=published.root, layer=layer, **options)
        assert_same_rows(stored_df, expected)
        assert all(f"/{layer}/" in path for path in stored_df.inputFiles())
        stored_df.explain()
        assert "lag(" not in capsys.readouterr().out


def test_repeated_load_is_noop_and_late_load_is_rejected(published, loads):
    files_before = published.table(*RAW_PRICES).read().inputFiles()
    assert run_pending_loads(published, loads).count() == 4
    with pytest.raises(LateLoadError):
        run_pending_loads(published, loads.withColumn("run_ts", moment(at(4))))
    with pytest.raises(LateLoadError):
        run_daily_transform(published, at(4))
    assert published.table(*RAW_PRICES).read().inputFiles() == files_before


def test_interrupted_run_restarts_if_older_load_is_processed_first(
    warehouse, published, loads
):
    with stopped_at("moving_averages"):
        run_pending_loads(warehouse, loads.filter(col("run_ts") == moment(at(5))))
    assert_same_rows(
        run_pending_loads(warehouse, loads), published.table(*RUN_REPORTS).read()
    )
