"""Tests for the skew-handling operators against plain Python reference implementations."""

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lag, lead

from candlemill.operators.percentiles import exact_percentile
from candlemill.operators.series import Series
from candlemill.operators.skew import measure_skew
from candlemill.operators.spans import max_over_covering_spans
from candlemill.session import create_local_dataframe
from tests.builders import collect_sorted_tuples
from tests.jobs import counted_jobs

SIZES = {"hot": 400, None: 150, "cold": 9, "single": 1}
VALUES = {
    key: Random(size).choices([-3e9, -1.0, 0.0, 1e-9, *range(100, 140)], k=size)
    for key, size in SIZES.items()
}


@pytest.fixture(scope="module")
def rows(large_spark):
    records = [
        (key, step, float(value))
        for key, values in VALUES.items()
        for step, value in enumerate(values)
    ]
    return create_local_dataframe(
        large_spark,
        Random(0).sample(records, len(records)),
        "key string, step int, value double",
    )


def collect_by_key(df, column):
    sorted_rows = df.orderBy("step").collect()
    return {
        key: [row[column] for row in sorted_rows if row.key == key] for key in SIZES
    }


def test_detects_hot_keys_including_null(rows):
    assert set(
        collect_sorted_tuples(rows.filter(measure_skew(rows, ["key"]).is_hot), "key")
    ) == {("hot",), (None,)}
    assert measure_skew(rows, ["step"]).is_even


def test_long_series_is_windowed_in_small_overlapping_chunks(rows):
    def add_window_columns(chunks_df, window):
        full_window = window.rowsBetween(-1_000, 1_000)
        lag_and_lead = array(
            lag("value", 20).over(window), lead("value", 2).over(window)
        )
        return chunks_df.withColumns(
            {"neighbours": lag_and_lead, "window_rows": count("*").over(full_window)}
        )

    result_df = Series.measure(rows, ["key"], ["step"]).apply(
        rows, add_window_columns, lookback=20, lookahead=2
    )
    padded = {key: [None] * 20 + values + [None] * 2 for key, values in VALUES.items()}
    expected = {
        key: [[padded[key][n], padded[key][n + 22]] for n in range(size)]
        for key, size in SIZES.items()
    }
    assert collect_by_key(result_df, "neighbours") == expected
    assert result_df.agg(F.max("window_rows")).first()[0] < SIZES["hot"] / 10


def test_running_totals_carry_across_chunks(rows):
    totals_df = Series.measure(rows, ["key"], ["step"]).running_totals(
        rows, {"total": col("step")}
    )
    assert collect_by_key(totals_df, "total") == {
        key: list(accumulate(range(size))) for key, size in SIZES.items()
    }


def test_row_numbers_are_correct_after_task_retries(rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = rows.coalesce(2).mapInArrow(fail_first_attempt, rows.schema)
    numbered_df = Series.measure(rows, ["key"], ["step"]).number(flaky_df, "place")
    assert collect_by_key(numbered_df, "place") == {
        key: list(range(1, size + 1)) for key, size in SIZES.items()
    }


def test_skew_measurement_is_cached_until_table_changes(large_spark, tmp_path):
    def measure_and_track_jobs():
        with counted_jobs(large_spark) as jobs:
            skew = measure_skew(
                large_spark.read.schema("id long").parquet(str(tmp_path)), ["id"]
            )
        return skew.is_even, bool(jobs)

    large_spark.range(8).write.mode("append").parquet(str(tmp_path))
    assert [measure_and_track_jobs(), measure_and_track_jobs()] == [
        (True, True),
        (True, False),
    ]
    large_spark.range(100).selectExpr("0L AS id").write.mode("append").parquet(
        str(tmp_path)
    )
    assert measure_and_track_jobs() == (False, True)


@pytest.mark.parametrize("percent", [1, 50, 99])
def test_percentiles_are_exact(rows, percent):
    result_df = exact_percentile(rows.fillna("none"), ["key"], "value", percent)
    expected = []
    for key, values in VALUES.items():
        sorted_values = sorted(values)
        rank = percent * len(values) / 100
        expected.append(
            (
                key or "none",
                sorted_values[math.ceil(rank) - 1],
                sorted_values[math.floor(rank)],
            )
        )
    assert collect_sorted_tuples(result_df, "key", "lower", "upper") == sorted(expected)


def test_returns_max_value_of_spans_covering_each_point(spark):
    rng = Random(2)
    points = [(key, point) for key in "ab" for point in rng.sample(range(-40, 60), 30)]
    starts = [rng.randrange(-60, 70) for _ in range(40)]
    spans = [
        (rng.choice("ac"), start, start + rng.randrange(-2, 12), n)
        for n, start in enumerate(starts)
    ]
    spans.append(("b", 20, None, 7))

    result_df = max_over_covering_spans(
        create_local_dataframe(spark, points, "key string, point int"),
        create_local_dataframe(
            spark, spans, "key string, first int, last int, value int"
        ),
        ["key"],
        "point",
        "value",
    )
    expected = {
        (key, point): value
        for span_key, start, end, value in sorted(spans, key=lambda span: span[-1])
        for key, point in points
        if key == span_key and start <= point and (end is None or point <= end)
    }
    assert {(row.key, row.point): row.value for row in result_df.collect()} == expected
