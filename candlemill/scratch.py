"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from candlemill.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_block", default=None)


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="candlemill-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_dir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the checkpoint directory. The subdirectory is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/candlemill-{label}-{uuid.uuid4().hex}"
    cleanup = HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to a scratch directory as Parquet and reading it back.

    Spark knows the actual size of a written table, so a downstream join broadcasts it only if it is under
    `spark.sql.autoBroadcastJoinThreshold` and shuffles otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse by the writes in this context. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        # Populate the cache eagerly; otherwise concurrent writes would each compute the rows.
        rows.count()
        yield rows
    finally:
        rows.unpersist()
