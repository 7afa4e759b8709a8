"""Tests for the outputs and failure handling of the daily load and transform jobs."""

import pytest

from candlemill.history.snapshots import PRICE_HISTORY
from candlemill.models.staging import RAW_PRICES
from candlemill.plans.daily_load import LOAD_SUMMARY, REJECTED_ROWS, run_daily_load
from candlemill.plans.daily_transform import run_daily_transform, run_load_and_transform
from candlemill.plans.manifest import TABLES
from candlemill.plans.queries import daily_transform_run, load_raw_prices
from candlemill.plans.run_log import RunLog
from candlemill.warehouse import ANALYTICS, SNAPSHOTS, EmptyBatchError, Warehouse
from tests.builders import (
    at,
    make_bar,
    make_df,
    make_reply,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from tests.faults import failing_commits, stopped_at
from tests.jobs import counted_jobs

RUN_TS = at(3)
REPLIES = [
    make_reply(1, "A", [10.0, None, 9.0]),
    make_reply(2, "B", error="timed out"),
    make_reply(3, "B", [5.0], attempt=2),
    make_reply(4, "EMPTY"),
    make_reply(5, "DOWN", error="timed out"),
    make_reply(6, "DOWN", [1.0], attempt=3),
    make_reply(7, "ELEVENCHARS", [1.0]),
]


@pytest.fixture(scope="module")
def requests(spark):
    return make_df(
        spark,
        "load_requests",
        [(1, RUN_TS, "A, B,,EMPTY,DOWN,ELEVENCHARS,SILENT", "180d", "1d")],
    )


@pytest.fixture(scope="module")
def replies(spark):
    return make_df(spark, "vendor_replies", REPLIES)


@pytest.fixture(scope="module")
def unbroken(spark, requests, replies):
    warehouse = Warehouse(spark)
    assert run_load_and_transform(warehouse, requests, replies, RUN_TS)
    return warehouse


def test_quarantines_invalid_rows_and_loads_valid_rows(unbroken):
    assert collect_sorted_tuples(
        unbroken.table(*RAW_PRICES).read(), "symbol", "close"
    ) == [("A", 9.0), ("A", 10.0), ("B", 5.0)]
    rejected_df = unbroken.table(*REJECTED_ROWS).read()
    assert collect_sorted_tuples(rejected_df, "symbol", "row_no", "reason") == [
        ("A", 2, "missing"),
        ("ELEVENCHARS", 1, "symbol"),
    ]


def test_load_summary_includes_every_requested_symbol(unbroken):
    assert collect_sorted_tuples(
        unbroken.table(*LOAD_SUMMARY).read(),
        "symbol",
        "outcome",
        "rows_loaded",
        "rows_quarantined",
    ) == [
        ("A", "delivered", 2, 1),
        ("B", "delivered", 1, 0),
        ("DOWN", "failed", 0, 0),
        ("ELEVENCHARS", "delivered", 0, 1),
        ("EMPTY", "no_data", 0, 0),
        ("SILENT", "no_reply", 0, 0),
    ]


def test_empty_load_preserves_existing_table_and_skips_transform(
    spark, warehouse, requests, replies
):
    warehouse.table(*RAW_PRICES).replace(
        make_df(spark, "raw_prices", [make_bar("OLD", 0, 1.0)])
    )
    with pytest.raises(EmptyBatchError):
        run_load_and_transform(
            warehouse, requests, replies.filter("reply_id > 3"), RUN_TS
        )
    assert collect_sorted_tuples(warehouse.table(*RAW_PRICES).read(), "symbol") == [
        ("OLD",)
    ]
    assert ANALYTICS not in warehouse.layers()


def test_load_is_idempotent(unbroken, requests, replies):
    before_df = unbroken.table(*RAW_PRICES).read()
    run_daily_load(unbroken, requests, replies, RUN_TS)
    assert_same_rows(unbroken.table(*RAW_PRICES).read(), before_df)


def test_load_stays_within_spark_job_limit(spark, small_data):
    with counted_jobs(spark) as jobs:
        load_raw_prices(spark, small_data)
    assert len(jobs) <= 9


def test_run_resumed_at_each_stage_matches_uninterrupted_run(
    warehouse, unbroken, requests, replies
):
    table_by_stage = {
        "load": "raw_prices",
        "staging": "staged_prices",
        "models": "rsi_signals",
        "histories": "signal_history",
        "tests": "test_results",
    }
    for stage_index, table_name in enumerate(table_by_stage.values()):
        with stopped_at(table_name):
            run_load_and_transform(warehouse, requests, replies, RUN_TS)
        assert (
            RunLog(warehouse, RUN_TS).finished_stages()
            == list(table_by_stage)[:stage_index]
        )

    assert run_load_and_transform(
        warehouse, requests.limit(0), replies.limit(0), RUN_TS
    )
    for name in TABLES:
        assert_same_rows(warehouse.table(*name).read(), unbroken.table(*name).read())


def test_failed_stage_is_retried_once_and_rerun_adds_no_versions(unbroken):
    before_df = unbroken.table(*PRICE_HISTORY).read()
    with failing_commits("moving_averages", [1]):
        assert run_daily_transform(unbroken, RUN_TS)
    assert_same_rows(unbroken.table(*PRICE_HISTORY).read(), before_df)


def test_data_test_failure_fails_run_but_keeps_selected_tables(spark, warehouse):
    warehouse.table(*RAW_PRICES).replace(
        make_df(spark, "raw_prices", [*series("A", [1, 2]), make_bar(None, 0, 1.0)])
    )
    assert not run_daily_transform(warehouse, RUN_TS, models=["moving_averages"])
    assert RunLog(warehouse, RUN_TS).status() == "failed"
    assert (warehouse.tables(ANALYTICS), warehouse.tables(SNAPSHOTS)) == (
        ["moving_averages"],
        ["price_history"],
    )


def test_empty_raw_table_aborts_transform_before_any_write(spark, empty_data, tmp_path):
    with pytest.raises(EmptyBatchError):
        daily_transform_run(spark, empty_data, location=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_transform_rejects_unknown_model(unbroken):
    with pytest.raises(ValueError, match="unknown models"):
        run_daily_transform(unbroken, RUN_TS, models=["tea_leaves"])
