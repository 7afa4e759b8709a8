"""Tests for live source requests, landing file ingestion and lookback periods."""

import time
from datetime import date

import pandas as pd
import pytest

from candlemill.models.queries import stage_prices
from candlemill.session import create_local_dataframe
from candlemill.sources import landing
from candlemill.sources.live import CsvEndpoint, fetch_bars, fetch_replies
from candlemill.sources.periods import period_start
from candlemill.sources.replies import parse_daily_bars
from candlemill.sources.tables import table_path
from candlemill.streaming.queries import stream_latest_quotes
from candlemill.warehouse import Warehouse
from tests.builders import FIELDS, at, make_bar, day, make_df, collect_sorted_tuples
from tests.faults import stopped_at

HEADER = "symbol,date,open,high,low,close,volume"


def test_retries_failures_with_exponential_backoff_but_not_empty_responses(
    spark, tmp_path
):
    def fake_source(symbol, period, interval):
        log_path = tmp_path / symbol
        with log_path.open("a") as log_file:
            print(time.time(), file=log_file)
        if symbol == "DOWN" or (
            symbol == "FLAKY" and len(log_path.read_text().split()) == 1
        ):
            raise ConnectionError("no answer")
        dates = (
            []
            if symbol == "EMPTY"
            else [pd.Timestamp("2025-01-06", tz="America/New_York")]
        )
        return pd.DataFrame(1.5, dates, pd.MultiIndex.from_product([[symbol], FIELDS]))

    symbols_by_request = {1: "OK,FLAKY,DOWN,EMPTY", 2: "OK"}
    requests_df = make_df(
        spark,
        "load_requests",
        [
            (request_id, at(0), symbols, "5d", "1d")
            for request_id, symbols in symbols_by_request.items()
        ],
    )
    responses_df = fetch_replies(
        requests_df, fake_source, attempts=3, first_wait=0.2, tasks=2
    )
    assert collect_sorted_tuples(
        parse_daily_bars(responses_df), "request_id", "symbol", "date", "close"
    ) == [
        (1, "FLAKY", day(0), 1.5),
        (1, "OK", day(0), 1.5),
        (2, "OK", day(0), 1.5),
    ]
    assert set(
        collect_sorted_tuples(responses_df.where("symbol = 'DOWN'"), "error_text")
    ) == {("ConnectionError: no answer",)}

    call_times = {
        path.name: [float(text) for text in path.read_text().split()]
        for path in tmp_path.iterdir()
    }
    assert {symbol: len(times) for symbol, times in call_times.items()} == {
        "OK": 1,
        "FLAKY": 2,
        "DOWN": 3,
        "EMPTY": 1,
    }
    first, second, third = call_times["DOWN"]
    assert second - first >= 0.2 and third - second >= 0.4


def test_fetches_bars_from_csv_endpoint(spark, tmp_path):
    (tmp_path / "^IX-5d-1d.csv").write_text(
        "Date,Close,High,Low,Open,Volume\n2025-01-06,2,3,1,1.5,10\n"
    )
    (tmp_path / "EMPTY-5d-1d.csv").write_text("")
    requests_df = make_df(
        spark, "load_requests", [(1, at(0), "^IX,EMPTY,UNKNOWN", "5d", "1d")]
    )
    source = CsvEndpoint(f"{tmp_path.as_uri()}/{{symbol}}-{{period}}-{{interval}}.csv")
    bars_df = fetch_bars(requests_df, source, first_wait=0, tasks=1)
    assert collect_sorted_tuples(
        bars_df, "symbol", "date", "open", "close", "volume"
    ) == [("^IX", day(0), 1.5, 2.0, 10.0)]


def test_fetches_each_run_with_source_arguments_and_keeps_rejected_rows(spark):
    def fake_source(symbol, period, interval, price):
        return pd.DataFrame(
            [[price] * 5] * 3, ["2025-01-06", "2025-01-07", "NaT"], list(FIELDS)
        )

    requests_df = make_df(
        spark,
        "load_requests",
        [(1, at(0), "A", "5d", "1d"), (2, at(1), "A,B", "5d", "1d")],
    )
    arguments_df = create_local_dataframe(
        spark, [("A", 1.5)], "symbol string, price double"
    )
    bars_df = fetch_bars(requests_df, fake_source, arguments=arguments_df, tasks=1)
    assert collect_sorted_tuples(
        bars_df.where("reason IS NULL"), "request_id", "date"
    ) == [(1, day(0)), (2, day(0)), (2, day(1))]
    assert collect_sorted_tuples(
        bars_df.where("reason != 'date'"), "symbol", "reason"
    ) == [("A", "after_run"), *[("B", "missing")] * 2]


def test_line_numbers_are_preserved_across_file_splits(large_spark, tmp_path):
    session = large_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.candlemill.minHotKeyRows", "8")
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 301))
    )
    (tmp_path / "short.csv").write_text("1\n2")
    lines = landing.read_lines(session, str(tmp_path)).collect()
    assert len(lines) == 302
    assert all(row.line == str(row.line_no) for row in lines)


def test_files_are_loaded_exactly_once_despite_interruption(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark)
    landing_dir.mkdir()

    def load():
        landing.load_lines(warehouse, landing.read_lines(spark, str(landing_dir)))

    # The malformed line is synthetic test data.
    (landing_dir / "first.csv").write_bytes(
        f"{HEADER}\r\nA,2025-01-06,1,1,1,1,1\r\nA,n/a,1,1,1,1,1\r\n".encode()
    )
    with stopped_at("rejected_lines"):
        load()
    (landing_dir / "second.csv").write_text(f"{HEADER}\nB,2025-01-06,2,2,2,2,2\n")
    load()
    load()
    assert collect_sorted_tuples(
        warehouse.table(*landing.LANDED_PRICES).read(), "symbol", "close"
    ) == [("A", 1.0), ("B", 2.0)]
    assert collect_sorted_tuples(
        warehouse.table(*landing.REJECTED_LINES).read(), "line", "reason"
    ) == [("A,n/a,1,1,1,1,1\r", "date")]


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [(stage_prices, "raw_prices", "date"), (stream_latest_quotes, "trades", "symbol")],
)
def test_reads_partitioned_input_table(spark, tmp_path, query, table, key):
    rows_by_table = {
        "raw_prices": [make_bar("A", 0, 1.0)],
        "trades": [(1, "A", at(0), 1.0, 1, at(0))],
    }
    make_df(spark, table, rows_by_table[table]).write.partitionBy(key).parquet(
        table_path(str(tmp_path), table)
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path)), "symbol") == [("A",)]


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("3d", day(3)),
        ("180d", day(0)),
        ("1wk", day(1)),
        ("1mo", date(2024, 12, 14)),
        ("2y", date(2023, 1, 14)),
        ("ytd", date(2025, 1, 1)),
        ("max", date.min),
    ],
)
def test_period_start_returns_expected_date(spark, period, start):
    calendar_df = make_df(
        spark, "trading_days", [(day(n), at(n), at(n)) for n in (0, 1, 2, 3, 4, 7, 8)]
    )
    assert period_start(period, day(7), calendar_df) == start


def test_period_start_rejects_invalid_period(spark):
    with pytest.raises(ValueError, match="not a period"):
        period_start("0d", day(0), make_df(spark, "trading_days", []))
