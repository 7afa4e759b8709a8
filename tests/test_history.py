"""Tests for writing, updating, archiving and resetting SCD Type 2 history tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from candlemill.crosscheck import statement
from candlemill.functions.times import moment
from candlemill.history import reads, snapshots
from candlemill.history.known_close import with_known_close
from candlemill.history.monitoring import find_integrity_violations
from candlemill.history.repair import (
    QUARANTINED_VERSIONS,
    repair_history,
    build_repaired_history,
)
from candlemill.history.retention import PRICE_ARCHIVE, archive_versions
from candlemill.history.snapshots import (
    OPEN_PARTITION,
    PRICE_HISTORY,
    PRICE_TRACKING,
    SIGNAL_TRACKING,
    closed_partition,
)
from candlemill.sources.tables import read_table
from candlemill.warehouse import SNAPSHOTS, Warehouse
from candlemill.warehouse.progress import (
    LateLoadError,
    get_last_applied_run,
    get_run_timestamps,
)
from tests.builders import NAN, at, make_bar, make_df, collect_sorted_tuples, version
from tests.compare import assert_same_rows, query_duckdb
from tests.faults import stopped_at

RUNS = {
    at(1): [make_bar("A", 0, 195.0), make_bar("C", 0, 5.0), make_bar(None, 0, 1.0)],
    at(2): [make_bar("A", 0, 195.0, open=190.0)],
    at(3): [
        make_bar("A", 0, 195.5, open=190.0),
        make_bar("C", 0, 5.0),
        make_bar("D", 0, NAN, open=1.0),
    ],
    at(4): [
        make_bar("A", 0, 195.5, open=190.0),
        make_bar("C", 0, 5.0),
        make_bar("D", 0, NAN, open=1.0),
    ],
}


def take_snapshot(table, rows, run_ts):
    records_df = snapshots.build_price_records(
        make_df(table.spark, "raw_prices", rows), run_ts
    )
    snapshots.merge_snapshot(table, records_df, PRICE_TRACKING, run_ts)


@pytest.fixture(scope="module")
def history(spark):
    table = Warehouse(spark).table(*PRICE_HISTORY)
    for run_ts, rows in RUNS.items():
        take_snapshot(table, rows, run_ts)
    return table


def test_tracks_updates_deletes_and_reinserts_but_ignores_open_price_changes(history):
    assert collect_sorted_tuples(
        history.read(), "symbol", "valid_from", "valid_to", "open"
    ) == [
        ("A", at(1), at(3), 195.0),
        ("A", at(3), None, 190.0),
        ("C", at(1), at(2), 5.0),
        ("C", at(3), None, 5.0),
        ("D", at(3), None, 1.0),
    ]
    assert len(set(collect_sorted_tuples(history.read(), "scd_id"))) == 5
    assert find_integrity_violations(history.read()).isEmpty()


def test_prices_as_of_returns_point_in_time_state(history):
    as_of_df = reads.prices_as_of(history.read(), [at(0), at(1), at(2)])
    assert collect_sorted_tuples(as_of_df, "as_of", "symbol", "close") == [
        (at(1), "A", 195.0),
        (at(1), "C", 5.0),
        (at(2), "A", 195.0),
    ]


def test_skips_already_applied_run_and_rejects_late_run(history):
    files_before = history.read().inputFiles()
    take_snapshot(history, [make_bar("Z", 0, 1.0)], at(4))
    with pytest.raises(LateLoadError):
        take_snapshot(history, [make_bar("Z", 0, 1.0)], at(0))
    assert history.read().inputFiles() == files_before


def test_batch_replay_matches_sequential_snapshots(spark, warehouse, history):
    loads_df = make_df(
        spark,
        "price_loads",
        [(run_ts, *row) for run_ts, rows in RUNS.items() for row in rows],
    )
    table = warehouse.table(*PRICE_HISTORY)
    initial_loads_df = loads_df.filter(col("run_ts") <= moment(at(2)))
    snapshots.replay_loads(
        table, initial_loads_df, snapshots.price_records_by_load, PRICE_TRACKING
    )
    closed_partition_files = set(
        table.read(table.parts() - {OPEN_PARTITION}).inputFiles()
    )
    snapshots.replay_loads(
        table, loads_df, snapshots.price_records_by_load, PRICE_TRACKING
    )
    assert_same_rows(table.read(), history.read())
    assert (
        set()
        < closed_partition_files
        < set(table.read(table.parts() - {OPEN_PARTITION}).inputFiles())
    )


@pytest.mark.parametrize(
    ("records", "tracking"),
    [
        (snapshots.price_records_by_load, PRICE_TRACKING),
        (snapshots.signal_records_by_load, SIGNAL_TRACKING),
    ],
    ids=["prices", "signals"],
)
def test_interrupted_replay_resumes_and_rejects_late_loads(
    spark, warehouse, awkward_data, records, tracking
):
    loads_df = read_table(spark, awkward_data, "price_loads")
    baseline_table = warehouse.table(SNAPSHOTS, "unbroken")
    resumed_table = warehouse.table(SNAPSHOTS, "resumed")
    snapshots.replay_loads(baseline_table, loads_df, records, tracking)
    with stopped_at("resumed", commit=2):
        snapshots.replay_loads(
            resumed_table, loads_df, records, tracking, loads_per_commit=2
        )
    assert get_last_applied_run(resumed_table) == get_run_timestamps(loads_df)[1]
    for _ in range(2):
        snapshots.replay_loads(resumed_table, loads_df, records, tracking)
        assert_same_rows(resumed_table.read(), baseline_table.read())

    late_loads_df = loads_df.withColumn("run_ts", expr("run_ts - INTERVAL 1 HOUR"))
    with pytest.raises(LateLoadError):
        snapshots.replay_loads(
            resumed_table, loads_df.union(late_loads_df), records, tracking
        )


@pytest.mark.parametrize(
    "stop",
    [PRICE_ARCHIVE, PRICE_HISTORY],
    ids=["before the archive", "after the archive"],
)
def test_interrupted_archive_does_not_lose_or_duplicate_versions(
    spark, warehouse, stop
):
    cutoff = datetime(2023, 2, 28, 12)
    valid_from = datetime(2020, 1, 1)
    valid_to_by_id = {
        "old": datetime(2023, 2, 28, 11, 59),
        "at cutoff": cutoff,
        "open": None,
    }
    history = warehouse.table(*PRICE_HISTORY)
    archive = warehouse.table(*PRICE_ARCHIVE)
    versions = [
        version(scd_id, make_bar("A", 0, 1.0), valid_from, valid_to)
        for scd_id, valid_to in valid_to_by_id.items()
    ]
    history.replace(make_df(spark, "price_versions", versions))

    leap_day = datetime(2024, 2, 29, 12)
    with stopped_at(stop[1]):
        archive_versions(history, archive, leap_day)
    assert history.read().count() == 3
    archive_versions(history, archive, leap_day)
    assert collect_sorted_tuples(archive.read(), "scd_id") == [("old",)]
    assert collect_sorted_tuples(history.read(), "scd_id") == [
        ("at cutoff",),
        ("open",),
    ]


def test_archive_does_not_rewrite_open_or_recently_closed_partitions(warehouse):
    history = warehouse.table(*PRICE_HISTORY)
    archive = warehouse.table(*PRICE_ARCHIVE)
    for day_offset in (1, 2, 100):
        take_snapshot(history, [make_bar("A", 0, float(day_offset))], at(day_offset))
    recent_files = set(
        history.read([OPEN_PARTITION, closed_partition(at(100))]).inputFiles()
    )
    archive_versions(history, archive, at(400))
    assert (
        collect_sorted_tuples(archive.read(), "close"),
        collect_sorted_tuples(history.read(), "close"),
    ) == ([(1.0,)], [(2.0,), (100.0,)])
    assert set(history.read().inputFiles()) == recent_files


def test_resetting_existing_history_requires_drop_existing(spark, warehouse):
    table = warehouse.table(*PRICE_HISTORY)

    def reset_history(symbol, run_ts, drop_existing):
        records_df = snapshots.build_price_records(
            make_df(spark, "raw_prices", [make_bar(symbol, 0, 1.0)]), run_ts
        )
        snapshots.reset(
            table, records_df, PRICE_TRACKING, run_ts, drop_existing=drop_existing
        )

    reset_history("OLD", at(1), drop_existing=False)
    with pytest.raises(FileExistsError):
        reset_history("NEW", at(2), drop_existing=False)
    reset_history("NEW", at(2), drop_existing=True)
    assert collect_sorted_tuples(table.read(), "symbol", "valid_from", "valid_to") == [
        ("NEW", at(2), None)
    ]


def test_repair_fixes_corrupt_history_and_preserves_valid_history(
    spark, awkward_data, history
):
    assert find_integrity_violations(
        build_repaired_history(read_table(spark, awkward_data, "price_versions"))
    ).isEmpty()
    assert_same_rows(build_repaired_history(history.read()), history.read())


def test_interrupted_repair_quarantines_each_invalid_version_once_and_unmodified(
    spark, warehouse
):
    versions = [
        version("stray", make_bar("A", 0, 1.0), at(1)),
        version("twin a", make_bar("A", 0, 2.0), at(2)),
        version("twin b", make_bar("A", 0, 3.0), at(2)),
        version("reversed", make_bar("A", 0, 4.0), at(4), at(3)),
        version("nameless", make_bar(None, 0, 5.0), at(1)),
    ]
    history = warehouse.table(*PRICE_HISTORY)
    quarantine = warehouse.table(*QUARANTINED_VERSIONS)
    history.replace(make_df(spark, "price_versions", versions))
    with stopped_at("price_history"):
        repair_history(history, quarantine)
    repair_history(history, quarantine)
    assert collect_sorted_tuples(history.read(), "scd_id", "valid_to") == [
        ("stray", at(2)),
        ("twin b", None),
    ]
    assert collect_sorted_tuples(quarantine.read(), "scd_id", "reason", "valid_to") == [
        ("nameless", "no_symbol", None),
        ("reversed", "never_in_force", at(3)),
        ("stray", "cut_short", None),
        ("twin a", "superseded_at_once", None),
    ]


def test_known_close_matches_duckdb_on_days_with_many_versions(spark, awkward_data):
    trades_df, versions_df = (
        read_table(spark, awkward_data, name) for name in ("trades", "price_versions")
    )
    expected = query_duckdb(awkward_data, statement("trades_with_known_close"))
    for max_candidates in (0, 1):
        assert_same_rows(
            with_known_close(trades_df, versions_df, max_candidates), expected
        )


def test_days_valid_is_calendar_day_difference(spark):
    versions_df = make_df(
        spark,
        "price_versions",
        [version("v", make_bar("A", 0, 1.0), at(1, 23, 59), at(2, 0, 1))],
    )
    assert reads.expired_versions(versions_df).first().days_valid == 1
