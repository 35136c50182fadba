"""Tests that table writes are atomic and scratch files go to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotemill.scratch import materialize, new_scratch_folder
from quotemill.sources.store import CommitConflictError, TableNotFoundError, Store
from tests.rows import values


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace("a", spark.range(2))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(SparkRuntimeException), store.transaction() as txn:
        txn.replace("b", spark.range(3))
        txn.replace("a", failing_df)
    assert values(store.read("a"), "id") == [0, 1]
    with pytest.raises(TableNotFoundError):
        store.read("b")


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    original_df = store.replace("a", spark.range(2))
    store.replace("a", original_df.withColumn("id", F.col("id") + 10))
    assert values(original_df, "id") == [0, 1]
    assert values(Store(spark, store.folder.location).read("a"), "id") == [10, 11]


def test_new_reader_finds_latest_commit(spark, store):
    for commit_number in range(1, 20):
        with store.transaction() as txn:
            txn.marks["number"] = commit_number
        assert Store(spark, store.folder.location).latest().marks == {
            "number": commit_number
        }


def test_first_committer_wins_on_concurrent_writes(spark, store):
    with pytest.raises(CommitConflictError), store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(5))
        Store(spark, store.folder.location).replace("a", spark.range(1))
    assert values(store.read("a"), "id") == [0]


def test_concurrent_write_during_commit_raises_conflict(spark, store, monkeypatch):
    original_rename = store.folder.rename

    def rename_after_concurrent_commit(*args):
        Store(spark, store.folder.location).replace("a", spark.range(1))
        original_rename(*args)

    monkeypatch.setattr(store.folder, "rename", rename_after_concurrent_commit)
    with pytest.raises(CommitConflictError):
        store.replace("a", spark.range(5))
    assert values(store.read("a"), "id") == [0]


def test_append_supports_incremental_reads_and_enforces_schema(spark, store):
    for start in (0, 10):
        with store.transaction() as txn:
            txn.append("a", spark.range(start, start + 1))
    assert values(store.read("a"), "id") == [0, 10]
    assert values(store.latest().read("a", since=1), "id") == [10]
    with pytest.raises(ValueError, match="holds"), store.transaction() as txn:
        txn.append("a", spark.range(1).toDF("other"))


def test_partition_overwrite_replaces_or_clears_only_selected_partitions(spark, store):
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    store.replace("a", df, "part")
    untouched_folders = store.latest().folders("a", ["2"])
    with store.transaction() as txn:
        txn.replace("a", df.filter("id = 0"), "part", only=["0", "1"])
    assert values(store.read("a")) == [(0,), (2,), (5,)]
    assert store.latest().folders("a", ["2"]) == untouched_folders
    with pytest.raises(ValueError, match="outside"), store.transaction() as txn:
        txn.replace("a", df, "part", only=["0"])


def test_unused_folders_are_reported_but_not_deleted(spark, store):
    store.replace("a", spark.range(1))
    [replaced_folder] = store.latest().folders("a")
    store.replace("a", spark.range(2).withColumn("part", F.col("id")), "part")
    store.folder.write_text("a/delivered_prices.parquet", "")
    with pytest.raises(ValueError, match="latest commit"):
        store.unused_folders(keep_commits=0)
    assert store.unused_folders(keep_commits=2) == []
    assert store.unused_folders() == [replaced_folder]
    assert Path(replaced_folder.removeprefix("file:")).exists()


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
