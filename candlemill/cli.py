"""The command line. A job that fails, or whose data tests fail, ends with status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill import defaults
from candlemill.catalog import all_queries
from candlemill.history import snapshots
from candlemill.history.retention import PRICE_ARCHIVE, archive_versions
from candlemill.models.analytics import MODELS
from candlemill.models.staging import RAW_PRICES
from candlemill.operators.candles import INTERVAL_SECONDS, INTRADAY_INTERVALS
from candlemill.plans.daily_load import (
    Source,
    WrongIntervalError,
    get_latest_run,
    reject_intraday_requests,
    run_daily_load,
)
from candlemill.plans.daily_transform import (
    register_inputs,
    reset_histories,
    run_daily_transform,
    run_load_and_transform,
)
from candlemill.plans.intraday_load import run_intraday_load
from candlemill.plans.manifest import build_run_manifest
from candlemill.plans.relocation import copy_layer
from candlemill.plans.run_log import RunLog
from candlemill.quality.checks import FailedChecksError, raise_on_failures
from candlemill.quality.price_tests import audit_prices, read_test_results
from candlemill.session import build_session
from candlemill.sources import landing
from candlemill.sources.live import named_source
from candlemill.sources.requests import create_single_request
from candlemill.sources.tables import read_table
from candlemill.streaming.jobs import JOBS
from candlemill.streaming.progress import ProgressLogger
from candlemill.warehouse import EmptyBatchError, MissingTableError, Warehouse
from candlemill.warehouse.progress import LateLoadError

log = logging.getLogger(__name__)

Options = argparse.Namespace

# Failures that their message explains without a traceback.
_EXPECTED_ERRORS = (
    EmptyBatchError,
    FailedChecksError,
    FileExistsError,
    LateLoadError,
    MissingTableError,
    WrongIntervalError,
)

_OPTIONS = {
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "warehouse": {"help": "folder of the layers and tables"},
    "run-ts": {
        "type": datetime.fromisoformat,
        "help": "time of the run in UTC; default: the newest request, or now",
    },
    "models": {
        "nargs": "+",
        "choices": list(MODELS),
        "default": list(MODELS),
        "help": "analytics tables to build",
    },
    "retry-wait": {
        "type": float,
        "default": 300.0,
        "help": "seconds before a failed stage is tried again",
    },
    "symbols": {
        "help": "comma-separated symbols to load; default: the stored requests of --data"
    },
    "period": {
        "default": defaults.LOOKBACK_PERIOD,
        "help": "look-back for --symbols; default: %(default)s",
    },
    "interval": {
        "choices": list(INTERVAL_SECONDS),
        "default": "1d",
        "help": "shorter bars also give the daily ones",
    },
    "source": {
        "type": named_source,
        "help": "a CSV address or module:function; default: the stored replies of --data",
    },
    "folder": {"help": "folder of delivered text files"},
    "drop-existing": {
        "action": "store_true",
        "help": "confirm that the stored histories are to be dropped",
    },
    "every": {
        "help": "keep running with a batch at this interval, such as '1 minute'; default: catch up and stop"
    },
    "max-batch-bytes": {
        "type": int,
        "help": "commit a backlog in steps of this size; default: all at once",
    },
    "from-layer": {"help": "layer whose tables are copied"},
    "to-layer": {"help": "layer that gets the copies; it is created if it is missing"},
    "output": {"help": "new folder for the result; default: show the first rows"},
    "format": {
        "choices": ["parquet", "csv", "json"],
        "default": "parquet",
        "help": "file format of --output",
    },
    "hours": {
        "type": float,
        "default": 24.0,
        "help": "longer than any job or reader runs; default: %(default)s",
    },
}

# How an option is read, by the type of the keyword argument that it sets.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Collection[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
}


def _resolve_run_ts(options: Options) -> datetime:
    return options.run_ts or datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.save(options.output, format=options.format, header=True)
    else:
        rows.show(truncate=False)


def _enforce_quality_checks(warehouse: Warehouse, run_ts: datetime) -> None:
    build_run_manifest(warehouse, run_ts).show(truncate=False)
    raise_on_failures(read_test_results(warehouse, run_ts))


def _resolve_load_inputs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, Source, datetime]:
    """What to ask for, whom to ask, and the time of the run."""
    if not options.data and not (options.symbols and options.source):
        raise SystemExit("give --data, or both --symbols and --source")
    is_intraday = options.interval in INTRADAY_INTERVALS
    source = options.source or read_table(
        spark, options.data, "intraday_replies" if is_intraday else "vendor_replies"
    )
    if options.symbols:
        run_ts = _resolve_run_ts(options)
        return (
            create_single_request(
                spark, run_ts, options.symbols, options.period, options.interval
            ),
            source,
            run_ts,
        )
    requests = read_table(
        spark, options.data, "intraday_requests" if is_intraday else "load_requests"
    )
    if not is_intraday:
        reject_intraday_requests(requests)
    return requests, source, options.run_ts or get_latest_run(requests).run_ts


def _select_loader(
    options: Options,
) -> Callable[[Warehouse, DataFrame, Source, datetime], None]:
    return (
        run_intraday_load if options.interval in INTRADAY_INTERVALS else run_daily_load
    )


def load(spark: SparkSession, options: Options) -> None:
    """Replace the raw table with the bars delivered for one run."""
    _select_loader(options)(
        Warehouse(spark, options.warehouse), *_resolve_load_inputs(spark, options)
    )


def transform(spark: SparkSession, options: Options) -> None:
    """Build the models, update the histories and run the tests, from the raw table or the tables of --data."""
    warehouse = Warehouse(spark, options.warehouse)
    run_ts = _resolve_run_ts(options)
    if options.data:
        register_inputs(warehouse, options.data, run_ts)
    run_daily_transform(
        warehouse,
        run_ts,
        options.models,
        RunLog(warehouse, run_ts, retry_wait=options.retry_wait),
    )
    _enforce_quality_checks(warehouse, run_ts)


def daily(spark: SparkSession, options: Options) -> None:
    """Load and transform. Started again for the same run, it resumes at the first unfinished stage."""
    warehouse = Warehouse(spark, options.warehouse)
    requests, source, run_ts = _resolve_load_inputs(spark, options)
    run_load_and_transform(
        warehouse, requests, source, run_ts, options.retry_wait, _select_loader(options)
    )
    _enforce_quality_checks(warehouse, run_ts)


def check(spark: SparkSession, options: Options) -> None:
    """Run all data tests on the raw table, or that of --data, and store the failing rows."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = (
        read_table(spark, options.data, "raw_prices")
        if options.data
        else warehouse.table(*RAW_PRICES).read()
    )
    report = audit_prices(warehouse, raw, _resolve_run_ts(options))
    report.show(truncate=False)
    raise_on_failures(report)


def land(spark: SparkSession, options: Options) -> None:
    """Load those text files of a folder that are not loaded yet."""
    landing.load_lines(
        Warehouse(spark, options.warehouse), landing.read_lines(spark, options.folder)
    )


def archive(spark: SparkSession, options: Options) -> None:
    """Move price versions closed more than a year ago to the archive."""
    warehouse = Warehouse(spark, options.warehouse)
    archive_versions(
        warehouse.table(*snapshots.PRICE_HISTORY),
        warehouse.table(*PRICE_ARCHIVE),
        _resolve_run_ts(options),
    )


def reset(spark: SparkSession, options: Options) -> None:
    """Start both histories afresh from the raw table."""
    reset_histories(
        Warehouse(spark, options.warehouse),
        _resolve_run_ts(options),
        drop_existing=options.drop_existing,
    )
    tables(spark, options)


def copy(spark: SparkSession, options: Options) -> None:
    """Copy the tables of one layer to another and verify the copies."""
    copy_layer(
        Warehouse(spark, options.warehouse), options.from_layer, options.to_layer
    ).show(truncate=False)


def tables(spark: SparkSession, options: Options) -> None:
    """List the layers and their tables."""
    for layer, names in Warehouse(spark, options.warehouse).listing().items():
        print(f"{layer}: {', '.join(names)}")


def unused(spark: SparkSession, options: Options) -> None:
    """List the data folders that no table has needed for --hours. Nothing is deleted."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(
        timedelta(hours=options.hours)
    ):
        print(folder)


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the tables, which it names as layer.table."""
    Warehouse(spark, options.warehouse).register_in_catalog()
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query. With --warehouse, it publishes its tables there, or reads those published there."""
    if not (options.data or options.location):
        raise SystemExit("give --data or --warehouse")
    parameters = inspect.signature(options.function).parameters
    arguments = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    result = options.function(spark, options.data, **arguments)
    _write_or_show(result, options)
    if {"test_name", "passed"} <= set(result.columns):
        raise_on_failures(result)
    if (
        "failed_tests" in result.columns
        and not result.filter("failed_tests > 0").isEmpty()
    ):
        raise FailedChecksError("the run has failed data tests")


def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that arrive in its input table's folder."""
    spark.streams.addListener(ProgressLogger())
    warehouse = Warehouse(spark, options.warehouse)
    JOBS[options.name].start(
        warehouse, options.data, options.every, options.max_batch_bytes
    ).awaitTermination()


def _add_options(
    parser: argparse.ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> None:
    for name in (*required, *optional):
        parser.add_argument(f"--{name}", required=name in required, **_OPTIONS[name])


def _add_query_subcommands(command: argparse.ArgumentParser) -> None:
    """Give each query a subcommand, with an option for each of its simple keyword arguments."""
    subcommands = command.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        parser = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        parser.set_defaults(function=function)
        parser.add_argument(
            "--data",
            required=function.__annotations__["data_dir"] is str,
            **_OPTIONS["data"],
        )
        _add_options(parser, [], ["output", "format"])
        for keyword, default in (function.__kwdefaults__ or {}).items():
            if keyword == "location":
                parser.add_argument(
                    "--warehouse", dest=keyword, **_OPTIONS["warehouse"]
                )
            elif reading := _ARGPARSE_KWARGS_BY_TYPE.get(
                function.__annotations__[keyword]
            ):
                flag = f"--{keyword.replace('_', '-')}"
                parser.add_argument(
                    flag, default=default, help="default: %(default)s", **reading
                )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, required: Sequence[str] = (), optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        _add_options(command, required, optional)
        return command

    loading = ["data", "symbols", "period", "interval", "source", "run-ts"]
    add(load, ["warehouse"], loading)
    add(transform, ["warehouse"], ["data", "run-ts", "models", "retry-wait"])
    add(daily, ["warehouse"], [*loading, "retry-wait"])
    add(check, ["warehouse"], ["data", "run-ts"])
    add(land, ["folder", "warehouse"])
    add(archive, ["warehouse"], ["run-ts"])
    add(reset, ["warehouse"], ["run-ts", "drop-existing"])
    add(copy, ["warehouse", "from-layer", "to-layer"])
    add(tables, ["warehouse"])
    add(unused, ["warehouse"], ["hours"])
    add(sql, ["warehouse"], ["output", "format"]).add_argument("statement")
    _add_query_subcommands(add(query))
    add(stream, ["data", "warehouse"], ["every", "max-batch-bytes"]).add_argument(
        "name", choices=list(JOBS)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
