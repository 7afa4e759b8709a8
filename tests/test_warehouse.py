"""Tests for table publishing and the shared checkpoint directory for intermediate results."""

import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from candlemill.files import HadoopFileSystem
from candlemill.plans.relocation import CopySpec, copy_tables, count_differing_rows
from candlemill.scratch import materialize, get_checkpoint_dir, short_lived_scratch
from candlemill.warehouse import (
    RAW,
    STAGING,
    EmptyBatchError,
    MissingTableError,
    Warehouse,
    resolve_layer,
)
from candlemill.warehouse.journal import Journal
from tests.builders import NAN, make_bar, make_df
from tests.faults import stopped_at


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(RAW, "numbers")
    table.replace(spark.range(4), part=col("id") % 2, marks={"load": 1})
    return table


def test_task_failure_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('broken row'), id) AS id"
            )
        )
    assert ids(table.read()) == [0, 1, 2, 3]


def test_rows_and_progress_markers_commit_atomically(spark, table):
    with stopped_at("numbers"):
        table.append(spark.range(4, 6), marks={"load": 2})
    assert (ids(table.read()), table.mark("load")) == ([0, 1, 2, 3], 1)
    assert len(table.unused_folders(timedelta(0))) == 1
    assert not table.unused_folders(timedelta(hours=1))


def test_replace_rejects_empty_batch_when_allow_empty_is_false(spark, table):
    with pytest.raises(EmptyBatchError):
        table.replace(spark.range(0), allow_empty=False)
    assert ids(table.read()) == [0, 1, 2, 3]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2, 3], [10, 11, 12, 13])


def test_update_does_not_rewrite_other_partitions(spark, table):
    even_partition_files = table.read(["0"]).inputFiles()
    table.update(spark.range(7, 8), part=col("id") % 2, replacing=["1"])
    assert ids(table.read()) == [0, 2, 7]
    assert table.read(["0"]).inputFiles() == even_partition_files


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(spark.range(5, 6), part=col("id") % 2)
    even_partition_files = table.read(["0"]).inputFiles()
    table.compact(max_folders=1)
    assert (ids(table.read(["1"])), table.mark("load")) == ([1, 3, 5], 1)
    assert table.read(["0"]).inputFiles() == even_partition_files


def test_directory_retention_is_measured_from_replacement_time(spark, warehouse, table):
    start = time.time()
    table.replace(spark.range(1))
    assert not warehouse.unused_folders(timedelta(seconds=time.time() - start))
    assert len(warehouse.unused_folders(timedelta(0))) == 1


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="don't fit"):
        table.append(spark.range(1).selectExpr("'text' AS id"))


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer, second_writer = (
        Journal(HadoopFileSystem(spark, str(tmp_path)), str(tmp_path)) for _ in range(2)
    )
    first_writer.write(0, {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.write(0, {"writer": 2})
    assert second_writer.read() == (1, {"writer": 1})


def test_view_reflects_source_table_changes(spark, warehouse, table):
    view = warehouse.table(STAGING, "large_numbers")
    view.define_view("SELECT id FROM {source} WHERE id > 2", table)
    table.append(spark.range(9, 10))
    assert ids(view.read()) == [3, 9]


def test_dropping_external_table_preserves_data_files(spark, warehouse, tmp_path):
    path = str(tmp_path / "given")
    table = warehouse.table(None, "given")
    spark.range(2).write.parquet(path)
    table.adopt(path, spark.range(2).schema)
    assert warehouse.listing() == {RAW: ["given"]}
    table.drop()
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()
    assert ids(spark.read.parquet(path)) == [0, 1]


def test_layer_names_are_trimmed_and_default_to_raw():
    assert [resolve_layer(name) for name in (None, " snapshots ", "intraday")] == [
        "raw",
        "snapshots",
        "intraday",
    ]
    with pytest.raises(ValueError, match="not a valid name"):
        resolve_layer("../elsewhere")


def test_copy_validation_detects_missing_or_modified_rows(
    spark, warehouse, monkeypatch
):
    rows = [
        make_bar("A", 0, NAN),
        make_bar("A", 0, NAN),
        make_bar(None, 1, 2.0, open=None),
    ]
    source_df = make_df(spark, "raw_prices", rows)
    assert count_differing_rows(source_df, make_df(spark, "raw_prices", rows[1:])) == 1

    corrupted_df = make_df(
        spark, "raw_prices", [*rows[:2], make_bar(None, 1, 2.0, high=None)]
    )
    monkeypatch.setattr(Warehouse, "publish", lambda *_: corrupted_df)
    assert (
        copy_tables(warehouse, [CopySpec(source_df, "prices", None)])
        .first()
        .rows_differing
        == 2
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_removes_only_its_own_intermediate_results(spark):
    existing_df = materialize(spark.range(3))
    dirs_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with short_lived_scratch():
        assert ids(materialize(existing_df)) == [0, 1, 2]
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == dirs_before


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
