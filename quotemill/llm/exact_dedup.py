"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition sorts its digests into a run. Each round merges runs whose indices differ only in the last
base-``fan_in`` digit, as in a binomial tree, and collapses adjacent duplicates into one entry with the ID to keep.
A merged run is split into ``fan_in`` times as many digest ranges as its inputs, so the root is as parallel as
the leaves. A merge receives at most ``fan_in`` entries per text, regardless of how many duplicates it has.
"""

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    select_kept_rows,
    left_join_lookup,
    row_key,
    text_or_empty,
)
from quotemill.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

# To guard against digest collisions, the byte length and a second, independent hash must also match.
_DEDUP_KEY_COLUMNS = ["digest", "n_bytes", "text_hash"]
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _digest_range(n_ranges: int) -> Column:
    """Assign each digest to one of ``n_ranges`` equal-width ranges based on its first four bytes."""
    prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    return F.shiftright(prefix * n_ranges, 32)


def _merge(entries: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Sort each partition and aggregate it to one entry per distinct text."""
    group_keys = ["partition", *_DEDUP_KEY_COLUMNS]
    # Aggregating a struct makes Spark use a single-pass sort aggregate, which keeps the entries sorted.
    keep_id = _KEEP_AGGREGATES[keep](
        F.when(F.col("keep_id").isNotNull(), F.struct("keep_id"))
    )["keep_id"]
    grouped = entries.sortWithinPartitions(*group_keys).groupBy(*group_keys)
    return grouped.agg(
        keep_id.alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _merge_digest_runs(digests: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    """Tree-merge the sorted runs. At every level, each range of a run is in partition ``run * n_ranges + range``."""
    n_leaves = (digests.agg(F.max("partition")).first()[0] or 0) + 1
    entries = _merge(
        digests.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)}), keep
    )
    n_ranges = 1
    while n_ranges < n_leaves:
        n_ranges *= fan_in
        target_partition = F.floor(
            F.col("partition") / n_ranges
        ) * n_ranges + _digest_range(n_ranges)
        reassigned = entries.withColumn("partition", target_partition.cast("int"))
        entries = _merge(
            reassigned.repartitionById(
                math.ceil(n_leaves / n_ranges) * n_ranges, "partition"
            ),
            keep,
        )
    return entries


def duplicate_groups(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 4,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows with identical text. Null and empty texts form one group.

    Returns each row's ``doc_id``, ``keep_id`` (the smallest or largest ID in its group), ``group_size`` (the group's
    row count), ``kept`` flag, binary ``digest`` and ``row_key``. A null ID is kept only if its group has no non-null
    ID. Identical rows all count towards the group size and share the same ``kept`` flag.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    hashed_docs = docs.select(
        row_key().alias("key"),
        digest(text_or_empty()).alias("digest"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
        F.spark_partition_id().alias("partition"),
    )
    digests = materialize(
        hashed_docs.select("key.*", "digest", "n_bytes", "partition"), "digests"
    )
    groups = (
        _merge_digest_runs(digests, keep, fan_in)
        .filter(F.col("group_size") > 1)
        .drop("partition")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return left_join_lookup(
        digests, groups, _DEDUP_KEY_COLUMNS, spread_by=F.struct("partition", "doc_id")
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        F.struct("doc_id", "text_hash").alias("row_key"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, preserving all columns."""
    return select_kept_rows(docs, duplicate_groups(docs, keep))
