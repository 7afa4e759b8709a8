"""Tests for streaming jobs with restarts, varying micro-batch boundaries and incrementally arriving files."""

import shutil
from contextlib import nullcontext
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from candlemill.crosscheck import statement
from candlemill.sources.tables import table_path
from candlemill.streaming import alerts, landing, trades
from candlemill.streaming.jobs import JOBS
from candlemill.streaming.redeliveries import get_seen_trades_table
from candlemill.warehouse import Table
from tests.builders import make_arrow_table, at, make_bar, day, collect_sorted_tuples
from tests.compare import assert_same_rows, query_duckdb
from tests.faults import stopped_at

# Each job is interrupted at one output table, so its other tables already contain the batch when it is replayed.
STOPPED_TABLES = {
    "trade_bars": "late_trades",
    "sliding_vwap": "sliding_vwap",
    "latest_quotes": "latest_quotes_trade_ids",
    "landing_upsert": "live_rejected_lines",
    "bar_history": "minute_bar_sendings",
    "rsi_alerts": "recent_minute_bars",
    "feed_gaps": "feed_stretches",
}


@pytest.fixture
def feed(awkward_data, tmp_path, name):
    """Return the job's recorded feed and an empty feed directory alongside a copy of the trading calendar."""
    feed_dir = tmp_path / "data" / f"{JOBS[name].feed}.parquet"
    feed_dir.mkdir(parents=True)
    shutil.copy(table_path(awkward_data, "trading_days"), feed_dir.parent)
    return pq.read_table(table_path(awkward_data, JOBS[name].feed)), feed_dir


def assert_matches_expected_result(df, data_dir, name):
    expected = query_duckdb(data_dir, statement(f"stream_{name}"))
    assert_same_rows(df.select(*expected.column_names), expected)


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    warehouse, awkward_data, feed, name
):
    records, feed_dir = feed
    arrival_times = records["arrived_at" if name == "landing_upsert" else "received_at"]
    file_indices = (
        (pc.rank(arrival_times, tiebreaker="min").to_numpy() - 1) * 3 // len(records)
    )
    for file_index in range(3):
        pq.write_table(
            records.filter(file_indices == file_index),
            feed_dir / f"{file_index}.parquet",
        )
        with stopped_at(STOPPED_TABLES[name]) if file_index == 2 else nullcontext():
            JOBS[name].catch_up(warehouse, str(feed_dir.parent))
    assert_matches_expected_result(
        JOBS[name].catch_up(warehouse, str(feed_dir.parent)), awkward_data, name
    )


@pytest.mark.parametrize("name", JOBS)
def test_interleaved_files_with_small_batch_limit_produce_complete_result(
    warehouse, awkward_data, feed, name
):
    records, feed_dir = feed
    for file_index in range(3):
        pq.write_table(records[file_index::3], feed_dir / f"{file_index}.parquet")
    query = JOBS[name].start(warehouse, str(feed_dir.parent), max_batch_bytes=1)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == (0 if JOBS[name].needs_order else 2)
    result_df = warehouse.table(*JOBS[name].result).read()
    assert_matches_expected_result(result_df, awkward_data, name)
    if name == "trade_bars":
        aggregated_count = result_df.groupBy().sum("trade_count").first()[0]
        late_df = warehouse.table(*trades.LATE_TRADES).read()
        assert aggregated_count + late_df.count() == len(
            query_duckdb(awkward_data, statement("sound_trades"))
        )


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Provide a function that adds a file to a job's feed, runs the job to completion and returns its query."""
    data_dir = tmp_path / "feed"
    data_dir.mkdir()
    calendar = make_arrow_table("trading_days", [(day(0), at(0, 9, 30), at(0, 16, 0))])
    pq.write_table(calendar, table_path(data_dir, "trading_days"))

    def deliver_file(name, rows):
        feed_dir = data_dir / f"{JOBS[name].feed}.parquet"
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(JOBS[name].feed, rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        query = JOBS[name].start(warehouse, str(data_dir))
        query.awaitTermination()
        return query

    return deliver_file


def make_trade(trade_id, minute, price, delay=0):
    return trade_id, "A", at(0, 10, minute), price, 10, at(0, 10, minute + delay)


def test_bar_includes_delayed_trade_but_excludes_duplicate_and_late_trades(
    warehouse, deliver
):
    deliver("trade_bars", [make_trade(2, 0, 5.0)])
    assert collect_sorted_tuples(
        warehouse.table(*trades.LIVE_BARS).read(), "open", "close", "volume"
    ) == [(5.0, 5.0, 10.0)]
    deliver(
        "trade_bars",
        [
            make_trade(2, 0, 5.0),
            make_trade(1, 0, 4.0, delay=10),
            make_trade(3, 0, 9.0, delay=11),
        ],
    )
    assert collect_sorted_tuples(
        warehouse.table(*trades.LIVE_BARS).read(), "open", "close", "volume"
    ) == [(4.0, 5.0, 20.0)]
    assert collect_sorted_tuples(
        warehouse.table(*trades.LATE_TRADES).read(), "trade_id"
    ) == [(3,)]


def test_multi_day_backlog_does_not_create_many_small_files(warehouse, deliver):
    num_days = 20
    deliver(
        "trade_bars",
        [make_trade(hour, 60 * hour, 5.0) for hour in range(24 * num_days)],
    )
    bars_df = warehouse.table(*trades.LIVE_BARS).read()
    assert bars_df.count() == 24 * num_days
    assert len(bars_df.inputFiles()) < 2 * num_days


def test_sliding_vwap_keeps_one_row_per_window_when_partition_interval_changes(
    warehouse, deliver
):
    deliver("sliding_vwap", [make_trade(1, 0, 1.0)])
    table = warehouse.table(*trades.SLIDING_VWAP)
    with patch("candlemill.streaming.parts.DEFAULT_PART_ROWS", 1):
        deliver("sliding_vwap", [make_trade(1, 0, 1.0), make_trade(2, 1, 2.0)])
    assert len(table.parts()) == 2
    deliver("sliding_vwap", [make_trade(3, 2, 6.0)])
    assert len(table.parts()) == 1
    assert collect_sorted_tuples(table.read(), "span_start", "vwap") == [
        (at(0, 10, minute), 3.0) for minute in (-10, -5, 0)
    ]


def test_deduplication_uses_no_state_store_and_prunes_trade_id_partitions(
    warehouse, deliver
):
    deliver(
        "latest_quotes",
        [make_trade(day_offset, 1_440 * day_offset, 5.0) for day_offset in range(10)],
    )
    seen_trades = get_seen_trades_table(warehouse, "latest_quotes")
    with patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as mock_read:
        query = deliver(
            "latest_quotes", [make_trade(0, 0, 5.0), make_trade(9, 1_440 * 9, 5.0)]
        )
    [partitions] = [
        call.args[1]
        for call in mock_read.call_args_list
        if call.args[0].path == seen_trades.path
    ]
    assert collect_sorted_tuples(seen_trades.read(partitions), "trade_id") == [
        (0,),
        (9,),
    ]
    assert query.lastProgress["stateOperators"] == []


def test_trade_ids_expire_and_trade_older_than_retention_is_rejected(
    warehouse, deliver, monkeypatch
):
    def make_daily_trades(*day_offsets):
        return [
            make_trade(day_offset, 1_440 * day_offset, 5.0)
            for day_offset in day_offsets
        ]

    monkeypatch.setattr("candlemill.streaming.redeliveries.DEFAULT_REMEMBERED_DAYS", 3)
    seen_trades = get_seen_trades_table(warehouse, "trade_bars")
    bars_table = warehouse.table(*trades.LIVE_BARS)
    deliver("trade_bars", make_daily_trades(0, 1, 2, 3, 4, 9_000))
    with stopped_at("live_trade_bars"):
        deliver("trade_bars", make_daily_trades(1, 5))
    assert collect_sorted_tuples(seen_trades.read(), "trade_id") == [
        (trade_id,) for trade_id in (1, 2, 3, 4, 5, 9_000)
    ]
    deliver("trade_bars", make_daily_trades(5, 6))
    assert collect_sorted_tuples(seen_trades.read(), "trade_id") == [
        (trade_id,) for trade_id in (4, 5, 6, 9_000)
    ]
    with pytest.raises(Exception, match="FeedOrderError"):
        deliver("trade_bars", make_daily_trades(3))
    assert collect_sorted_tuples(bars_table.read(), "trade_count") == [(1,)] * 8


def test_redelivered_bar_becomes_new_version_when_earlier_correction_arrives(
    warehouse, deliver
):
    def make_minute_bar(close, received_minute):
        return (
            "A",
            at(0, 10, 0),
            *make_bar("A", 0, close)[2:],
            at(0, 10, received_minute),
        )

    history_table = warehouse.table(*JOBS["bar_history"].result)
    deliver("bar_history", [make_minute_bar(1.0, 1), make_minute_bar(1.0, 3)])
    assert collect_sorted_tuples(history_table.read(), "close", "valid_to") == [
        (1.0, None)
    ]
    deliver("bar_history", [make_minute_bar(2.0, 2)])
    assert collect_sorted_tuples(
        history_table.read(), "valid_from", "close", "valid_to"
    ) == [
        (at(0, 10, 1), 1.0, at(0, 10, 2)),
        (at(0, 10, 2), 2.0, at(0, 10, 3)),
        (at(0, 10, 3), 1.0, None),
    ]


def test_late_trade_updates_daily_aggregates_but_not_latest_quote(warehouse, deliver):
    deliver("latest_quotes", [make_trade(5, 30, 6.0)])
    deliver(
        "latest_quotes",
        [
            make_trade(5, 30, 6.0),
            make_trade(1, 0, 4.0, delay=3_000),
            make_trade(0, -1_440, 1.0),
        ],
    )
    quotes_df = warehouse.table(*JOBS["latest_quotes"].result).read()
    assert collect_sorted_tuples(
        quotes_df, "last_trade_id", "day_open", "day_qty", "day_return_pct"
    ) == [(5, 4.0, 20, 50.0)]


def test_out_of_order_bar_within_allowed_lateness_splits_gap(warehouse, deliver):
    def make_minute_bar(minute, received_minute):
        return (
            "A",
            at(0, 10, minute),
            *make_bar("A", 0, 1.0)[2:],
            at(0, 10, received_minute),
        )

    gaps_table = warehouse.table(*JOBS["feed_gaps"].result)
    deliver("feed_gaps", [make_minute_bar(0, 1), make_minute_bar(9, 10)])
    assert collect_sorted_tuples(gaps_table.read(), "silent_minutes") == [(9.0,)]
    deliver("feed_gaps", [make_minute_bar(2, 12), make_minute_bar(5, 16)])
    assert collect_sorted_tuples(gaps_table.read(), "last_ts", "silent_minutes") == [
        (at(0, 10, 2), 7.0)
    ]


def test_alerts_keep_bounded_state_across_batches_and_reject_out_of_order_delivery(
    warehouse, deliver
):
    def make_minute_bar(minute, close, received_minute):
        return (
            "A",
            at(0, 10, minute),
            *make_bar("A", 0, close)[2:],
            at(0, 10, received_minute),
        )

    deliver(
        "rsi_alerts",
        [make_minute_bar(minute, 50.0, minute + 1) for minute in range(40)],
    )
    deliver(
        "rsi_alerts",
        [
            make_minute_bar(39, 1.0, 41),
            make_minute_bar(41, 49.0, 42),
            make_minute_bar(40, 99.0, 43),
        ],
    )
    alerts_df = warehouse.table(*alerts.RSI_ALERTS).read()
    assert collect_sorted_tuples(alerts_df, "ts", "previous_signal", "rsi_signal") == [
        (at(0, 10, 41), "Overbought", "Oversold")
    ]
    assert warehouse.table(*alerts.RECENT_BARS).read().count() == alerts.RETAINED_BARS

    deliver("rsi_alerts", [make_minute_bar(41, 49.0, 42)])
    with pytest.raises(Exception, match="FeedOrderError"):
        deliver("rsi_alerts", [make_minute_bar(40, 99.0, 41)])
    assert warehouse.table(*alerts.RSI_ALERTS).read().count() == 1


def test_upsert_does_not_overwrite_valid_row_with_invalid_or_stale_line(
    warehouse, deliver
):
    # The invalid lines are synthetic test data.
    invalid_lines = ["A,2025-01-06,1,1,1,-1,1", "A,2025-01-06,1,1,1,n/a,1"]
    deliver("landing_upsert", [("b.csv", 2, at(2), "A,2025-01-06,1,1,1,2,1")])
    later_lines = [
        ("c.csv", line_no, at(3), line) for line_no, line in enumerate(invalid_lines, 2)
    ]
    deliver(
        "landing_upsert", [("a.csv", 2, at(1), "A,2025-01-06,1,1,1,1,1"), *later_lines]
    )
    assert collect_sorted_tuples(
        warehouse.table(*landing.LIVE_PRICES).read(), "close", "file_name"
    ) == [(2.0, "b.csv")]
    rejected_df = warehouse.table(*landing.LIVE_REJECTED_LINES).read()
    assert collect_sorted_tuples(rejected_df, "line", "reason") == list(
        zip(invalid_lines, ["implausible", "number"], strict=True)
    )
