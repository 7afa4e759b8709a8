"""Tests for the CLI commands and the exit codes they return to a scheduler."""

import pytest

from candlemill.cli import main
from candlemill.plans.manifest import build_run_manifest
from candlemill.plans.queries import daily_transform_run
from tests.builders import (
    at,
    make_bar,
    make_reply,
    series,
    collect_sorted_tuples,
    version,
    write_tables,
)
from tests.compare import assert_same_rows


def test_sql_archive_and_reset_commands_after_daily_run(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    source_url = f"{tmp_path.as_uri()}/{{symbol}}-{{period}}.csv"
    (tmp_path / "A-5d.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2025-01-06,9,10,9,10,1\n2025-01-07,9,9,9,9,1"
    )
    assert (
        main(
            [
                "daily",
                "--symbols",
                "A, UNKNOWN,",
                "--period",
                "5d",
                "--source",
                source_url,
                *warehouse_args,
            ]
        )
        == 0
    )

    query = """
        SELECT close, rsi_signal FROM analytics.technical_indicators
        JOIN staging.staged_prices USING (symbol, date, close)
        JOIN snapshots.price_history USING (symbol, date, close)
        WHERE valid_to IS NULL
    """
    assert (
        main(["sql", query, "--output", str(tmp_path / "result"), *warehouse_args]) == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_tuples(result_df, "close", "rsi_signal") == [
        (9.0, "Oversold"),
        (10.0, "Overbought"),
    ]

    assert main(["archive", *warehouse_args]) == 0
    assert main(["reset", *warehouse_args]) == 1
    assert main(["reset", "--drop-existing", *warehouse_args]) == 0
    assert (
        "snapshots: price_history, price_history_archive, signal_history"
        in capsys.readouterr().out
    )


def test_load_uses_latest_stored_run(spark, warehouse, tmp_path):
    requests = [(1, at(1), "A", "5d", "1d"), (2, at(2), "A", "5d", "1d")]
    replies = [make_reply(1, "A", [1.0]), make_reply(2, "A", [2.0], request_id=2)]
    data_dir = write_tables(
        tmp_path / "data", load_requests=requests, vendor_replies=replies
    )
    assert main(["load", "--data", data_dir, "--warehouse", warehouse.root]) == 0
    assert collect_sorted_tuples(
        warehouse.table("raw", "raw_prices").read(), "close"
    ) == [(2.0,)]


def test_daily_load_rejects_intraday_requests(spark, warehouse, tmp_path):
    tables = {
        "load_requests": [(1, at(1), "A", "5d", "5m")],
        "vendor_replies": [make_reply(1, "A", [1.0])],
    }
    assert (
        main(
            [
                "load",
                "--data",
                write_tables(tmp_path / "data", **tables),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )
    assert not warehouse.layers()


@pytest.mark.parametrize(("copies", "status"), [(1, 0), (2, 1), (0, 1)])
def test_check_exit_code_reflects_data_test_results(spark, tmp_path, copies, status):
    data_dir = write_tables(
        tmp_path / "data", raw_prices=[make_bar("A", 0, 1.0)] * copies
    )
    assert (
        main(["check", "--data", data_dir, "--warehouse", str(tmp_path / "warehouse")])
        == status
    )


def test_transform_fails_without_raw_table(spark, tmp_path):
    assert main(["transform", "--warehouse", str(tmp_path)]) == 1


def test_query_accepts_keyword_arguments_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_prices=[*series("A", [1, 2, 3]), *series("B", [9])]
    )
    output_path = str(tmp_path / "result")
    options = [
        "--symbol",
        "A",
        "--count",
        "2",
        "--output",
        output_path,
        "--format",
        "csv",
    ]
    assert main(["query", "newest_moving_averages", "--data", data_dir, *options]) == 0
    assert collect_sorted_tuples(
        spark.read.csv(output_path, header=True), "close", "sma_7"
    ) == [("2.0", "1.5"), ("3.0", "2.0")]


def test_intraday_run_preserves_timestamps_and_publishes_aggregated_daily_bar(
    spark, warehouse, tmp_path
):
    csv_lines = [
        f"{at(0, 9, 30 + 5 * n)},{100 + n},{101 + n},{99 + n},{100 + n},{10 if n else 1000}"
        for n in range(78)
    ]
    (tmp_path / "A-5m.csv").write_text(
        "\n".join(["Datetime,Open,High,Low,Close,Volume", *csv_lines])
    )
    options = [
        "--symbols",
        "A",
        "--interval",
        "5m",
        "--source",
        f"{tmp_path.as_uri()}/{{symbol}}-{{interval}}.csv",
    ]
    assert main(["daily", *options, "--warehouse", warehouse.root]) == 0
    assert (
        warehouse.table("raw", "intraday_prices").read().select("ts").distinct().count()
        == 78
    )

    assert (
        main(
            [
                "copy",
                "--from-layer",
                "analytics",
                "--to-layer",
                "serving",
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    output_path = str(tmp_path / "result")
    options = [
        "--warehouse",
        warehouse.root,
        "--layer",
        "serving",
        "--output",
        output_path,
    ]
    assert main(["query", "latest_signals", *options]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "close", "volume", "daily_return_pct"
    ) == [(177.0, 1770.0, 77.0)]


def test_transform_extends_history_from_data_dir_and_matches_query(
    spark, warehouse, tmp_path
):
    versions = [version("stored", make_bar("A", 0, 1.0), at(0))]
    data_dir = write_tables(
        tmp_path / "data", raw_prices=[make_bar("A", 0, 2.0)], price_versions=versions
    )
    assert (
        main(
            [
                "transform",
                "--data",
                data_dir,
                "--run-ts",
                at(1).isoformat(),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    history_df = warehouse.table("snapshots", "price_history").read()
    assert collect_sorted_tuples(history_df, "close", "valid_to") == [
        (1.0, at(1)),
        (2.0, None),
    ]
    assert_same_rows(
        build_run_manifest(warehouse, at(1)),
        daily_transform_run(spark, data_dir, run_ts=at(1)),
    )
    assert (
        main(
            [
                "transform",
                "--data",
                data_dir,
                "--run-ts",
                at(0).isoformat(),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "symbol", "status"),
    [("data_tests", "A", 0), ("data_tests", None, 1), ("daily_transform_run", None, 1)],
)
def test_query_exit_code_reflects_data_test_results(
    spark, tmp_path, name, symbol, status
):
    assert (
        main(
            [
                "query",
                name,
                "--data",
                write_tables(tmp_path, raw_prices=[make_bar(symbol, 0, 1.0)]),
            ]
        )
        == status
    )
