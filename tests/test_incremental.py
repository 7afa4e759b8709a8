"""Tests for tables that are updated incrementally with each load."""

from itertools import product

import pytest

from candlemill.models.incremental import (
    affected_indicators,
    detect_changed_bars,
    maintain_indicators,
    upsert_loads,
)
from candlemill.models.indicators import daily_indicators
from candlemill.warehouse import ANALYTICS
from candlemill.warehouse.progress import applied_runs, get_last_applied_run
from tests.builders import (
    at,
    make_bar,
    day,
    make_df,
    make_price_loads,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from tests.faults import stopped_at

RAW = [*series("A", [10 + i % 7 for i in range(500)]), *series("B", [5, 6])]
CORRECTED = make_bar("A", 250, 99.0)
ADDED = make_bar("A", 500, 12.0)
LISTED = make_bar("C", 500, 3.0)
LOADS = [
    *((at(501), *row) for row in (CORRECTED, RAW[-1])),
    *((at(502), *row) for row in (CORRECTED, make_bar("A", 499, -1.0))),
    *((at(503), *row) for row in (ADDED, LISTED)),
]
FINAL_ROWS = [*RAW[:250], CORRECTED, *RAW[251:], ADDED, LISTED]


@pytest.fixture
def raw(spark):
    return make_df(spark, "raw_prices", RAW)


@pytest.fixture
def loads(spark):
    return make_df(spark, "price_loads", LOADS)


def test_recomputes_only_rows_whose_window_contains_changed_bar(raw, loads):
    affected_df = affected_indicators(
        raw, detect_changed_bars(raw, loads, ["close", "volume"])
    )
    assert collect_sorted_tuples(affected_df, "run_ts", "symbol", "date") == [
        *((at(501), "A", day(day_offset)) for day_offset in range(250, 450)),
        (at(503), "A", day(500)),
        (at(503), "C", day(500)),
    ]


@pytest.mark.parametrize("job", [upsert_loads, maintain_indicators])
def test_interrupted_job_resumes_and_matches_full_rebuild(
    spark, warehouse, raw, loads, job
):
    table = warehouse.table(ANALYTICS, "maintained")
    with stopped_at("maintained", commit=4):
        job(table, raw, loads)
    assert get_last_applied_run(table) == at(502)
    assert table.read().count() == len(RAW)
    first_month_files = table.read(["2025-01-01"]).inputFiles()

    job(table, raw, loads)
    stored_df = table.read().drop("changed_at")
    assert_same_rows(
        stored_df,
        daily_indicators(make_df(spark, "raw_prices", FINAL_ROWS)).select(
            *stored_df.columns
        ),
    )
    assert table.read(["2025-01-01"]).inputFiles() == first_month_files

    job(table, raw, loads)
    assert table.read().inputFiles() == stored_df.inputFiles()


@pytest.mark.parametrize("job", [upsert_loads, maintain_indicators])
def test_late_arriving_load_matches_in_order_processing(spark, warehouse, job):
    # One day per combination: the raw table and four loads each report one of two closes or omit the day.
    combinations = list(product((None, 1.0, 2.0), repeat=5))
    raw_rows, *batches = (
        [
            make_bar("A", n, closes[source_index])
            for n, closes in enumerate(combinations)
            if closes[source_index]
        ]
        for source_index in range(5)
    )

    def apply_loads(table, *batch_indices):
        loads_df = make_df(
            spark,
            "price_loads",
            make_price_loads({300 + i: batches[i] for i in batch_indices}),
        )
        job(table, make_df(spark, "raw_prices", raw_rows), loads_df)

    in_order = warehouse.table(ANALYTICS, "in_order")
    out_of_order = warehouse.table(ANALYTICS, "out_of_order")
    apply_loads(in_order, 0, 1, 2, 3)
    apply_loads(out_of_order, 0, 2, 3)
    apply_loads(out_of_order, 1)
    assert applied_runs(out_of_order) == applied_runs(in_order)
    assert_same_rows(out_of_order.read(), in_order.read())
