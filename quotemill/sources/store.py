"""Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder deletes the old data before the new data is fully
written. Each change is therefore written to a new folder, and a small numbered commit file lists the
folders that make up each table. Readers use the latest commit and never see partial writes.

This module never deletes data. ``Store.unused_folders`` lists the folders that a retention policy can expire.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.schemas import within_limits
from quotemill.scratch import read_with_small_splits
from quotemill.sources.files import Folder
from quotemill.sources.tables import empty_table

_COMMIT_LOG_FOLDER = "_commits"
_UNPARTITIONED = ""
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")
# Partitioned tables are large and get rewritten, and Snappy compresses their hashed keys and prices poorly.
_PARTITION_CODEC = "zstd"


class TableNotFoundError(LookupError):
    """The table does not exist in the commit."""


class CommitConflictError(RuntimeError):
    """A concurrent writer committed first. None of this transaction's changes are visible."""


class Commit:
    """A snapshot of a store's tables at one commit.

    ``marks`` holds small JSON metadata values, such as the last applied batch ID, committed atomically with the tables.
    A mark keyed by a table name describes that table's rows and is cleared when the whole table is replaced.
    """

    def __init__(self, store: "Store", number: int) -> None:
        self.store = store
        self.number = number
        state = (
            json.loads(store.folder.read_text(_commit_file(number))) if number else {}
        )
        self.marks: dict[str, Any] = state.get("marks", {})
        self._tables: dict[str, dict[str, Any]] = state.get("tables", {})

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._tables:
            raise TableNotFoundError(
                f"There is no table {table} in {self.store.folder.location}"
            )
        return self._tables[table]

    def partitions(self, table: str) -> list[str]:
        """Return the partition values of ``table`` as sorted strings."""
        return sorted(self._entry(table)["partitions"])

    def is_partitioned(self, table: str) -> bool:
        return any(partition != _UNPARTITIONED for partition in self.partitions(table))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of ``table``, optionally limited to the given partitions."""
        folders_by_partition = self._entry(table)["partitions"]
        selected_partitions = folders_by_partition if partitions is None else partitions
        return [
            folder
            for partition in selected_partitions
            for folder in folders_by_partition.get(partition, [])
        ]

    def only_grew(self, table: str, since: int) -> bool:
        """Return whether ``table`` has been append-only since commit ``since``."""
        return set(Commit(self.store, since).folders(table)) <= set(self.folders(table))

    def read(
        self, table: str, partitions: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read ``table``, optionally limited to ``partitions`` or to data written after commit ``since``."""
        base_commit = Commit(self.store, since)
        base_folders = (
            set(base_commit.folders(table)) if table in base_commit.tables else set()
        )
        folders = [
            folder
            for folder in self.folders(table, partitions)
            if folder not in base_folders
        ]
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not folders:
            return empty_table(self.store.spark, schema)
        return read_with_small_splits(
            self.store.spark,
            lambda spark: spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            ),
        )


class Transaction(Commit):
    """Pending changes on top of a commit, visible only within this transaction until it commits."""

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, codec: str = "snappy"
    ) -> dict[str, list[str]]:
        relative_path = f"{quote(table, safe='=')}/{uuid.uuid4().hex}"
        location = f"{self.store.folder.location}/{relative_path}"
        within_limits(df, table).write.parquet(
            location, partitionBy=partition_by, compression=codec
        )
        if partition_by is None:
            return {_UNPARTITIONED: [location]}
        prefix = f"{partition_by}="
        partition_folders = [
            entry
            for entry in self.store.folder.names(relative_path)
            if entry.startswith(prefix)
        ]
        return {
            entry.removeprefix(prefix): [f"{location}/{entry}"]
            for entry in partition_folders
        }

    def _define(
        self, table: str, schema: StructType, partitions: dict[str, list[str]]
    ) -> None:
        self._tables[table] = {"schema": schema.jsonValue(), "partitions": partitions}

    def _extend(self, table: str, folders: list[str]) -> None:
        self._entry(table)["partitions"].setdefault(_UNPARTITIONED, []).extend(folders)

    def create(
        self, table: str, schema: StructType, existing: Sequence[str] = ()
    ) -> None:
        """Create or replace ``table``, either empty or referencing ``existing`` Parquet data without copying it."""
        folders = [Folder(self.store.spark, location).location for location in existing]
        self._define(table, schema, {_UNPARTITIONED: folders} if folders else {})

    def forget(self, table: str) -> None:
        """Drop ``table`` from the commit. Its files are retained for readers of earlier commits."""
        self._tables.pop(table, None)
        self.marks.pop(table, None)

    def create_if_absent(self, table: str, schema: StructType) -> None:
        if table not in self._tables:
            self.create(table, schema)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unpartitioned table and return the new rows, read back from storage."""
        self.create_if_absent(table, df.schema)
        schema = StructType.fromJson(self._entry(table)["schema"])
        if df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        new_folders = self._write(table, df, None)[_UNPARTITIONED]
        self._extend(table, new_folders)
        return self.store.spark.read.schema(schema).parquet(*new_folders)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        only: Collection[str] | None = None,
    ) -> None:
        """Overwrite ``table`` with ``df``. If ``only`` is given, overwrite just those partitions.

        The ``partition_by`` column is used only for folder names and is excluded from the table schema.
        """
        partitions = self._write(
            table, df, partition_by, _PARTITION_CODEC if partition_by else "snappy"
        )
        if only is None:
            self.marks.pop(table, None)
        else:
            if unexpected := partitions.keys() - set(only):
                raise ValueError(
                    f"Rows for {table} lie outside the replaced partitions: {sorted(unexpected)}"
                )
            unchanged = {
                key: value
                for key, value in self._entry(table)["partitions"].items()
                if key not in only
            }
            partitions = {**unchanged, **partitions}
        self._define(
            table,
            StructType([f for f in df.schema if f.name != partition_by]),
            partitions,
        )

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> list[str]:
        """Overwrite the partitions of an existing ``table`` that appear in ``df`` and return their values."""
        new_partitions = self._write(table, df, partition_by, _PARTITION_CODEC)
        self._entry(table)["partitions"].update(new_partitions)
        return sorted(new_partitions)

    def distribute(self, df: DataFrame, by: str, tables: Sequence[str]) -> None:
        """Append each row to the table named in column ``by``, in one pass. Each table exposes only its own columns."""
        df = reduce(within_limits, tables, df)
        for table, folders in self._write("-".join(tables), df, by).items():
            self._extend(table, folders)

    def as_json(self, **extra: Any) -> str:
        return json.dumps(
            {**extra, "marks": self.marks, "tables": self._tables}, default=str
        )


class Store:
    """A folder of tables that share a commit log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._known = 0

    def _latest_number(self) -> int:
        # Commit numbers are contiguous, so an exponential search finds the latest without a directory listing.
        step = 1
        while step:
            if self.folder.exists(_commit_file(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def latest(self) -> Commit:
        return Commit(self, self._latest_number())

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of ``table``. Later commits do not affect the result."""
        return self.latest().read(table)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return it, read back from storage."""
        with self.transaction() as txn:
            txn.replace(table, df, partition_by)
        return txn.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its changes if the block exits without an exception."""
        txn = Transaction(self, self._latest_number())
        initial_state = txn.as_json()
        yield txn
        if txn.as_json() != initial_state:
            self._commit(txn)

    def _commit(self, txn: Transaction) -> None:
        # A rename never overwrites a non-empty folder, so only the first writer can claim a commit number.
        writer_id = uuid.uuid4().hex
        commit_json = txn.as_json(writer=writer_id)
        number = txn.number + 1
        if not self.folder.exists(_commit_file(number)):
            self.folder.write_text(
                f"{_COMMIT_LOG_FOLDER}/pending-{writer_id}/commit.json", commit_json
            )
            self.folder.rename(
                f"{_COMMIT_LOG_FOLDER}/pending-{writer_id}", _commit_folder(number)
            )
        if self.folder.read_text(_commit_file(number)) != commit_json:
            raise CommitConflictError(
                f"Another writer made commit {number} in {self.folder.location}"
            )

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List the data folders not referenced by any of the last ``keep_commits`` commits.

        Call this only when no job is running, since an open transaction's folders are still unreferenced.
        Files written by other tools, for example in a shared landing area, are never listed.
        """
        if keep_commits < 1:
            raise ValueError("The latest commit must be kept.")
        latest = self._latest_number()
        commits = [
            Commit(self, number)
            for number in range(max(latest - keep_commits, 0) + 1, latest + 1)
        ]
        referenced = {
            folder
            for commit in commits
            for table in commit.tables
            for folder in commit.folders(table)
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        tables = [name for name in self.folder.names() if not name.startswith("_")]
        data_folders = [
            f"{self.folder.location}/{table}/{name}"
            for table in tables
            for name in self.folder.names(table)
            if _WRITE_ID_PATTERN.fullmatch(name)
        ]
        return [folder for folder in data_folders if folder not in referenced]


def _commit_folder(number: int) -> str:
    return f"{_COMMIT_LOG_FOLDER}/{number:010d}"


def _commit_file(number: int) -> str:
    return f"{_commit_folder(number)}/commit.json"
