"""Partition sizing and skew-resistant joins that do not rely on the session's skew settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.scratch import estimate_size_bytes, fits_broadcast

_SERIES_BYTES = 4 << 20
_MAX_SERIES_TASKS = 1 << 18


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    rows: DataFrame, bytes_per_partition: int, max_partitions: int
) -> int:
    """Estimate the partition count needed to use every core and hold about ``bytes_per_partition`` of stored data each.

    Spark reports a huge estimate when the size is unknown, so a count above ``max_partitions`` falls back to the
    session's shuffle partition count. The result is capped at ``max_partitions``.
    """
    size_based_count = -(-estimate_size_bytes(rows) // bytes_per_partition)
    target_count = (
        get_shuffle_partitions(rows)
        if size_based_count > max_partitions
        else size_based_count
    )
    return min(
        max(target_count, rows.sparkSession.sparkContext.defaultParallelism),
        max_partitions,
    )


def repartition_by_ticker(prices: DataFrame) -> DataFrame:
    """Repartition by ticker so that the partition count, rather than the partition size, grows with ``prices``.

    Every sort in a chain of windows buffers its whole partition. By default, Spark would size partitions by their
    compressed shuffle size, which is a small fraction of their size in memory.
    """
    return prices.repartition(
        estimate_partition_count(prices, _SERIES_BYTES, _MAX_SERIES_TASKS), "ticker"
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a materialized ``table`` with about one row per key.

    Supports inner joins and all left join types. The table is broadcast if it is small enough. Otherwise ``rows`` is
    salted by ``spread_by``, and each table row is replicated to the salt buckets (``lane``) that contain its key.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(join_keys), how)
    salted_rows = rows.withColumn(
        "lane", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    replicated_table = (
        salted_rows.select(*join_keys, "lane").distinct().join(table, list(join_keys))
    )
    return salted_rows.join(replicated_table, [*join_keys, "lane"], how).drop("lane")


def join_files(
    prices: DataFrame, files: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join landing or raw rows to a materialized file list with ``skew_join``, since one file may hold most rows."""
    return skew_join(prices, files, join_keys, F.struct("ticker", "date"), how)
