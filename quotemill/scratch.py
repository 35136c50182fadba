"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Price data expands to about 15x its on-disk size when a task sorts it in memory.
SPLIT_BYTES = 16 << 20


@cache
def _local_scratch_root() -> str:
    """Return a temporary folder to use as the scratch root in local mode."""
    folder = tempfile.mkdtemp(prefix="quotemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_root()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under a per-application folder that can be deleted once the application ends."""
    return f"{_scratch_root(spark)}/quotemill-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def write_scratch(
    rows: DataFrame, purpose: str, **options: str | int
) -> Callable[[SparkSession], DataFrame]:
    """Write ``rows`` to scratch storage with the Parquet writer ``options`` and return a function to read them back."""
    folder = new_scratch_folder(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(folder)
    return lambda spark: spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str, **options: str | int) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage and reading them back.

    The copy survives executor loss. Unlike a cache or a checkpoint, it also allows downstream column pruning
    and gives the optimizer accurate size statistics, so a join broadcasts it only if it is actually small.
    """
    return write_scratch(rows, purpose, **options)(rows.sparkSession)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``: the file size for a table, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read``, limiting each input split to ``SPLIT_BYTES`` or one row group.

    Spark takes the split size from the session that opened the files, so a large table is opened in a
    cloned session to leave the caller's configuration unchanged.
    """
    rows = read(spark)
    bytes_per_core = estimate_size_bytes(rows) // spark.sparkContext.defaultParallelism
    if (
        min(
            bytes_per_core,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        <= SPLIT_BYTES
    ):
        return rows
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    # A union inherits the session of its left side (the caller's). The optimizer then prunes that empty side.
    return rows.limit(0).union(read(scan_session))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the materialized ``rows`` fit within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
