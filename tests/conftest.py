import os
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from candlemill.operators.skew import HOT_ROWS_SETTING
from candlemill.session import build_session
from candlemill.streaming.parts import MIN_PARTITION_ROWS_SETTING
from candlemill.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables


class QueryArgs(NamedTuple):
    """The SparkSession and data folder passed to a query."""

    spark: SparkSession
    data_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tables are tiny, so limiting the JIT to the C1 compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that exercises the large-data code paths on small inputs, in a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "8")
    session.conf.set(MIN_PARTITION_ROWS_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[("spark", "medium_data"), ("large_spark", "awkward_data")],
    ids=["ordinary", "awkward"],
)
def setting(request):
    return QueryArgs(*map(request.getfixturevalue, request.param))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
