"""Maintain a table of the latest record for each bar, so staging does not have to reread every extract.

Each merge reads only the affected partitions and rewrites only those with changed rows. The data and the merge
watermark are committed atomically.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import unbounded_frame
from quotemill.operators.layout import (
    PERIOD,
    SERIES_ORDER,
    repartition_by_series,
    get_affected_periods,
)
from quotemill.operators.ranking import first_row_per_group
from quotemill.operators.staging import (
    STAGED_COLUMNS,
    clean_prices,
    highest_precedence_first,
    deduplicate_hot_tickers,
)
from quotemill.plans.warehouse import (
    MERGED_PRICES,
    Warehouse,
    read_active_raw_rows,
    get_merge_watermark,
)
from quotemill.sources.store import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertResult:
    """The partitions rewritten by an upsert, and its inserted and updated row counts."""

    periods: list[str]
    inserted: int
    updated: int


def _deduplicate_partitioned_bars(bars: DataFrame, *tie_breakers: str) -> DataFrame:
    """Like ``deduplicate_bars``, for ``repartition_by_series`` output. One sort both ranks rows and orders files."""
    return first_row_per_group(
        bars, SERIES_ORDER, [*highest_precedence_first(), *tie_breakers]
    )


def _merge_changed_periods(
    incoming: DataFrame, existing: DataFrame, commit_no: int
) -> DataFrame:
    """Return all deduplicated rows of the partitions with an insert or an update (flagged by ``is_update``).

    Both branches need the same columns of ``bars``, so they share one shuffle, which also clusters the result.
    """
    bars = repartition_by_series(existing.unionByName(incoming))
    tie_breakers = ["commit_no", "is_update"]
    bar_window = unbounded_frame(
        Window.partitionBy(*SERIES_ORDER).orderBy(
            *highest_precedence_first(), *tie_breakers
        )
    )
    is_incoming = F.col("commit_no") == commit_no
    changed_periods = (
        _deduplicate_partitioned_bars(bars, *tie_breakers)
        .filter(is_incoming)
        .select(F.col(PERIOD).alias("changed"))
        .distinct()
    )
    return (
        _deduplicate_partitioned_bars(
            bars.withColumn("was_stored", F.bool_or(~is_incoming).over(bar_window)),
            *tie_breakers,
        )
        .withColumn(
            "is_update",
            F.when(is_incoming, F.col("was_stored")).otherwise(F.col("is_update")),
        )
        .join(
            F.broadcast(changed_periods),
            F.col(PERIOD).eqNullSafe(F.col("changed")),
            "left_semi",
        )
        .select(*bars.columns)
    )


def upsert_prices(changes: Transaction, raw_rows: DataFrame) -> UpsertResult:
    """Upsert raw rows into the merged prices table.

    A row replaces an existing one only if it has higher precedence, so the upsert is idempotent and independent of
    arrival order. ``commit_no`` records the commit that added each row, and ``is_update`` whether it replaced another.
    """
    cleaned = clean_prices(raw_rows)
    commit_no = changes.number + 1
    incoming = deduplicate_hot_tickers(cleaned).withColumns(
        {"commit_no": F.lit(commit_no), "is_update": F.lit(False)}
    )
    if MERGED_PRICES not in changes.tables:
        changes.replace(
            MERGED_PRICES,
            _deduplicate_partitioned_bars(
                repartition_by_series(incoming)
            ).sortWithinPartitions(*SERIES_ORDER),
            PERIOD,
        )
        return UpsertResult(
            changes.partitions(MERGED_PRICES), changes.read(MERGED_PRICES).count(), 0
        )
    if not (affected_periods := get_affected_periods(cleaned)):
        return UpsertResult([], 0, 0)

    merged = _merge_changed_periods(
        incoming, changes.read(MERGED_PRICES, affected_periods), commit_no
    )
    periods = changes.overwrite_partitions(
        MERGED_PRICES, merged.sortWithinPartitions(*SERIES_ORDER), PERIOD
    )
    upserted = changes.read(MERGED_PRICES, periods).filter(
        F.col("commit_no") == commit_no
    )
    return UpsertResult(
        periods,
        *upserted.agg(F.count_if(~F.col("is_update")), F.count_if("is_update")).first(),
    )


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``rows`` is the full table, with a ``merge_action`` for each row."""

    inserted: int
    updated: int
    rows: DataFrame


def merge_new_loads(warehouse: Warehouse) -> MergeResult:
    """Upsert the raw rows added since the last merge into the merged prices table.

    If raw rows have been rewritten or withdrawn since then, the table is fully rebuilt.
    """
    raw_commit = warehouse.raw.latest()
    with warehouse.staging.transaction() as txn:
        watermark = get_merge_watermark(raw_commit, txn)
        if not watermark:
            txn.forget(MERGED_PRICES)
        result = upsert_prices(txn, read_active_raw_rows(raw_commit, since=watermark))
        txn.marks[MERGED_PRICES] = raw_commit.number
    log.info("Merged prices: %d inserted, %d updated", result.inserted, result.updated)

    is_unchanged = F.col("commit_no") <= txn.number
    action = (
        F.when(is_unchanged, "kept")
        .when(F.col("is_update"), "updated")
        .otherwise("inserted")
    )
    merged = txn.read(MERGED_PRICES).select(
        *STAGED_COLUMNS, action.alias("merge_action")
    )
    return MergeResult(result.inserted, result.updated, merged)
