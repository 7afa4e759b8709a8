"""Tests for data quality checks, strict validation and outlier detection."""

import math
import statistics
from itertools import count, pairwise
from random import Random

import pytest

from candlemill.models.staging import sound_bars
from candlemill.quality import quarantine
from candlemill.quality.checks import (
    FailedChecksError,
    Subject,
    raise_on_failures,
    run_checks,
)
from candlemill.quality.outliers import find_return_outliers
from candlemill.quality.price_tests import TEST_FAILURES, TEST_RESULTS, audit_prices
from candlemill.quality.standstills import find_price_flatlines
from candlemill.session import create_local_dataframe
from candlemill.sources.tables import read_table
from tests.builders import (
    NAN,
    at,
    make_bar,
    day,
    make_df,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows


def test_filtered_view_can_pass_checks_that_source_table_fails(spark):
    df = (
        spark.sql("SELECT 1 AS id")
        .union(spark.sql("SELECT NULL"))
        .union(spark.sql("SELECT NULL"))
    )
    subjects = (Subject("table"), Subject("view", "id = 1"))
    report_df, _ = run_checks(
        df,
        [
            check
            for subject in subjects
            for check in (subject.not_null("id"), subject.unique("id"))
        ],
    )
    assert collect_sorted_tuples(
        report_df, "table_name", "test_name", "rows_checked", "failures"
    ) == [
        ("table", "not_null", 3, 2),
        ("table", "unique", 3, 0),
        ("view", "not_null", 1, 0),
        ("view", "unique", 1, 0),
    ]
    raise_on_failures(report_df.filter("table_name = 'view'"))
    with pytest.raises(FailedChecksError, match=r"not_null\(table.id\): 2"):
        raise_on_failures(report_df)


def test_failing_rows_are_listed_once_per_failed_check(spark):
    df = create_local_dataframe(
        spark, [(1, 5), (1, -5), (2, 5), (3, None)], "a int, b int"
    )
    subject = Subject("pairs")
    _, failures_df = run_checks(
        df,
        [
            subject.unique("a"),
            subject.unique("b"),
            subject.holds("positive", "b > 0", "b"),
        ],
    )
    assert collect_sorted_tuples(failures_df, "test_name", "column_name", "a", "b") == [
        ("positive", "b", 1, -5),
        ("unique", "a", 1, -5),
        ("unique", "a", 1, 5),
        ("unique", "b", 1, 5),
        ("unique", "b", 2, 5),
    ]


def test_audit_keeps_one_report_per_run_and_latest_failing_rows(spark, warehouse):
    raw_df = make_df(
        spark,
        "raw_prices",
        [
            make_bar("A", 0, 1.0),
            make_bar("A", 0, -1.0),
            make_bar("B", 0, 1.0, date=None),
        ],
    )
    for run_ts in (at(0), at(1), at(1)):
        audit_prices(warehouse, raw_df, run_ts)
    assert collect_sorted_tuples(
        warehouse.table(*TEST_RESULTS).read().groupBy("run_ts").count(), "count"
    ) == [(8,), (8,)]
    assert collect_sorted_tuples(
        warehouse.table(*TEST_FAILURES).read(),
        "table_name",
        "test_name",
        "symbol",
        "close",
    ) == [
        ("raw", "not_null", "B", 1.0),
        ("raw", "unique", "A", -1.0),
        ("raw", "unique", "A", 1.0),
    ]


def test_every_row_is_either_quarantined_or_accepted(spark, warehouse, awkward_data):
    raw_df = read_table(spark, awkward_data, "raw_prices")
    quarantine.write_quarantined_and_accepted(warehouse, raw_df)
    quarantined_df = warehouse.table(*quarantine.QUARANTINED_BARS).read()
    accepted_df = warehouse.table(*quarantine.ACCEPTED_BARS).read()
    assert_same_rows(quarantined_df.select(*raw_df.columns).union(accepted_df), raw_df)


def test_flatline_ends_on_any_price_change_and_is_halt_only_with_zero_volume(spark):
    halted_bars = [
        make_bar("A", day_offset, 7.0, volume=0.0) for day_offset in (5, 6, 9)
    ]
    rows = [
        *series("A", [4, 4, 5, 5, 5]),
        *halted_bars,
        make_bar("A", 10, 7.0, high=8.0),
        make_bar("A", 11, 7.0),
    ]
    assert collect_sorted_tuples(
        find_price_flatlines(make_df(spark, "raw_prices", rows)),
        "start_date",
        "end_date",
        "price",
        "kind",
    ) == [
        (day(2), day(4), 5.0, "frozen"),
        (day(5), day(9), 7.0, "halt"),
    ]


def reference_sigma_clip(closes):
    returns = {
        day(i): math.log(close / prev_close)
        for i, (prev_close, close) in enumerate(pairwise(closes), 1)
    }
    for round_no in count(1):
        if len(returns) < 20 or len(set(returns.values())) == 1:
            return
        mean, stddev = statistics.mean(returns.values()), statistics.stdev(
            returns.values()
        )
        outlier_dates = [
            date for date, value in returns.items() if abs(value - mean) > 4 * stddev
        ]
        if not outlier_dates:
            return
        yield from (
            (date, round_no, pytest.approx((returns.pop(date) - mean) / stddev))
            for date in outlier_dates
        )


def test_outliers_match_per_symbol_sigma_clipping(large_spark):
    rng, lengths = Random(1), (200, 90, 21, 20, 1)
    closes = {
        f"S{n}": [rng.uniform(99, 101) for _ in range(length)]
        for n, length in enumerate(lengths)
    }
    closes["S0"][30], closes["S0"][90], closes["S0"][150] = 10_000.0, 200.0, 112.0
    closes["S2"][-1] = closes["S3"][-1] = 10_000.0
    closes["STEP"] = [0.1] * 30 + [0.2] * 30
    rows = [row for symbol in closes for row in series(symbol, closes[symbol])]
    dirty_rows = [rows[30], make_bar("S0", 500, NAN), make_bar(None, 0, 1.0)]

    outliers_df = find_return_outliers(
        sound_bars(make_df(large_spark, "raw_prices", rows + dirty_rows))
    )
    expected = sorted(
        (symbol, *outlier)
        for symbol in closes
        for outlier in reference_sigma_clip(closes[symbol])
    )
    assert (
        collect_sorted_tuples(outliers_df, "symbol", "date", "round_no", "z_score")
        == expected
    )
    assert {round_no for _, _, round_no, _ in expected} == {1, 2, 3}
