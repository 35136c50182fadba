"""Store runs as plain landing files that any Parquet reader can open without a transaction log or catalog.

Each run is a flat folder of Parquet files at ``raw/stock_prices/date=RUN/prices.parquet``. New data is written
outside that prefix and published with a single rename, after the previous version is moved to a backup folder.
The prefix therefore never contains a partially written or duplicate run.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.schemas import LANDING_FILE
from quotemill.sources.files import Folder
from quotemill.sources.landing import (
    PRICE_PREFIX,
    PRICE_SUFFIX,
    read_price_files,
    run_folder_name,
)

_DRAFTS, _REPLACED = "_drafts", "_replaced"


def run_path(run: str) -> str:
    """Return the path of a run's files, relative to the root."""
    return f"{PRICE_PREFIX}/{run_folder_name(run)}/{PRICE_SUFFIX}"


class RunFolders:
    """Manages the runs under one root. Its methods accept and return run and draft paths relative to that root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def holds(self, run: str) -> bool:
        return self.folder.exists(run_path(run))

    def runs(self) -> list[str]:
        run_names = [
            name.removeprefix(run_folder_name(""))
            for name in self.folder.names(PRICE_PREFIX)
        ]
        return [run for run in run_names if self.holds(run)]

    def _pattern(self, path: str) -> str:
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", f"{self.folder.location}/{path}")

    def read(self, path: str, schema: StructType = LANDING_FILE) -> DataFrame:
        """Read the Parquet files of a run or a draft."""
        return self.spark.read.schema(schema).parquet(self._pattern(path))

    def landing_rows(
        self, run: str | None = None, skip: DataFrame | None = None
    ) -> DataFrame:
        """Read one run, or all runs, with the lineage columns needed for loading; see ``read_price_files``."""
        runs = self.runs() if run is None else [run]
        return read_price_files(
            self.spark, [self._pattern(run_path(name)) for name in runs], skip=skip
        )

    def draft(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write ``rows`` to a draft folder that is hidden from readers of published runs, and return its path."""
        path = f"{_DRAFTS}/{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.folder.location}/{path}",
            partitionBy=partition_by,
            compression="snappy",
        )
        return path

    def install(self, draft_path: str, run: str) -> None:
        """Publish ``draft_path`` as the content of ``run``, restoring the previous version on failure."""
        backup_path = f"{_REPLACED}/{uuid.uuid4().hex}"
        self.folder.create(run_path(run).rpartition("/")[0])
        if self.holds(run):
            self.folder.create(_REPLACED)
            self.folder.rename(run_path(run), backup_path)
        try:
            self.folder.rename(draft_path, run_path(run))
        finally:
            if self.folder.exists(backup_path) and not self.holds(run):
                self.folder.rename(backup_path, run_path(run))

    def unused_folders(self) -> list[str]:
        """List the URIs of backups and abandoned drafts, for a retention policy to delete while no job is running."""
        paths = [
            f"{parent}/{name}"
            for parent in (_DRAFTS, _REPLACED)
            for name in self.folder.names(parent)
        ]
        return [f"{self.folder.location}/{path}" for path in paths]
