"""Tests for loading intraday bars."""

from datetime import datetime

import pytest

from candlemill.functions.text import parse_timestamp
from candlemill.functions.validity import OHLCV_COLUMNS
from candlemill.models.staging import RAW_PRICES
from candlemill.plans.intraday_load import (
    INTRADAY_SUMMARY,
    REJECTED_INTRADAY_ROWS,
    read_published_bars,
    run_intraday_load,
)
from candlemill.session import create_local_dataframe
from candlemill.sources.tables import get_schema
from candlemill.warehouse import EmptyBatchError, Warehouse
from tests.builders import FIELDS, NAN, at, make_df, collect_sorted_tuples
from tests.compare import assert_same_rows

REQUESTS = [
    (1, at(1), "A,SILENT", "2d", "5m"),
    (2, at(1), "A", "2d", "1h"),
    (3, at(1), "A", "2d", "2m"),
]


def make_intraday_reply(request_id, close_by_timestamp):
    rows = [
        (timestamp, [close] * 4 + [10.0])
        for timestamp, close in close_by_timestamp.items()
    ]
    return (
        request_id,
        request_id,
        "A",
        1,
        at(1),
        None,
        [(None, field) for field in FIELDS],
        rows,
    )


REPLIES = [
    make_intraday_reply(
        1,
        {
            "2025-01-06 10:00:00": 3.0,
            "2025-01-06 06:00:00-04:00": 4.0,
            "2025-01-06 10:05:00": 2.0,
            "2025-01-06 10:10:00": NAN,
            "2025-01-06 10:15:00": None,
            "2025-01-06": 9.0,
        },
    ),
    make_intraday_reply(
        2, {"2025-01-06 09:30:00": 7.0, "2025-01-06 22:30:00-04:00": 8.0}
    ),
    make_intraday_reply(3, {"2025-01-06 10:00:00": 1.0}),
]


def load(warehouse, requests=REQUESTS):
    spark = warehouse.spark
    run_intraday_load(
        warehouse,
        make_df(spark, "intraday_requests", requests),
        make_df(spark, "intraday_replies", REPLIES),
    )


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = Warehouse(spark)
    load(warehouse)
    return warehouse


def test_parses_only_valid_timestamps_and_utc_offsets(large_spark):
    valid_cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01 00:00:59+18:00": datetime(2024, 12, 31, 6, 0, 59),
        "2025-01-01 23:45:00-00:30": datetime(2025, 1, 2, 0, 15),
    }
    invalid_cases = [
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01",
        "NaT",
        None,
    ]
    invalid_cases += [
        f"2025-01-01 10:00:00{suffix}"
        for suffix in ("+18:01", "-04:60", "Z", ".5", " +01:00", "\n")
    ]
    input_df = create_local_dataframe(
        large_spark, zip([*valid_cases, *invalid_cases]), "text string"
    )
    assert dict(
        input_df.select("text", parse_timestamp("text")).collect()
    ) == valid_cases | dict.fromkeys(invalid_cases)


def test_aggregates_each_utc_day_from_its_finest_interval(loaded):
    assert collect_sorted_tuples(
        read_published_bars(loaded).filter("bar_interval != '1h'"),
        "bar_interval",
        "ts",
        *OHLCV_COLUMNS,
        "bars",
    ) == [
        ("1d", at(0, 0, 0), 4, 4, 2, 2, 20, 2),
        ("1d", at(1, 0, 0), 8, 8, 8, 8, 10, 1),
        ("5m", at(0, 10, 0), 4, 4, 4, 4, 10, 1),
        ("5m", at(0, 10, 5), 2, 2, 2, 2, 10, 1),
    ]
    assert loaded.table(*RAW_PRICES).read().schema == get_schema("raw_prices")


def test_quarantine_and_summary_account_for_every_row_and_symbol(loaded):
    rejected_df = loaded.table(*REJECTED_INTRADAY_ROWS).read()
    summary_df = loaded.table(*INTRADAY_SUMMARY).read()
    assert collect_sorted_tuples(rejected_df, "row_no", "reason") == [
        (1, "interval"),
        (4, "implausible"),
        (5, "missing"),
        (6, "time"),
    ]
    assert collect_sorted_tuples(summary_df, *summary_df.columns) == [
        ("A", "1h", "delivered", 2, 0),
        ("A", "2m", "delivered", 0, 1),
        ("A", "5m", "delivered", 2, 3),
        ("SILENT", "5m", "no_reply", 0, 0),
    ]


def test_empty_batch_is_rejected_and_load_is_reproducible(warehouse, loaded):
    load(warehouse)
    with pytest.raises(EmptyBatchError):
        load(warehouse, REQUESTS[2:])
    assert collect_sorted_tuples(
        warehouse.table(*INTRADAY_SUMMARY).read(), "rows_loaded", "rows_quarantined"
    ) == [(0, 1)]
    assert_same_rows(read_published_bars(warehouse), read_published_bars(loaded))
