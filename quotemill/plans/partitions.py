"""Update a partitioned table by rewriting only the partitions that change."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from quotemill.operators.layout import PERIOD, get_affected_periods
from quotemill.scratch import materialize
from quotemill.sources.store import Transaction


def _write(
    txn: Transaction,
    table: str,
    df: DataFrame,
    period: Column,
    partitions: list[str] | None,
) -> None:
    txn.replace(
        table,
        df.withColumn(PERIOD, period).hint("rebalance", PERIOD),
        PERIOD,
        partitions,
    )


def rewrite_changed_partitions(
    txn: Transaction,
    table: str,
    df: DataFrame,
    period: Column,
    among: Collection[str] | None = None,
) -> None:
    """Overwrite ``table``, or only the partitions in ``among``, with ``df``, whose rows must be distinct.

    ``period`` is the partition expression. Unchanged partitions keep their existing files.
    """
    if table not in txn.tables:
        return _write(txn, table, df, period, None)
    df = materialize(df, table)
    symmetric_diff = (
        df.union(txn.read(table, among))
        .groupBy(*df.columns)
        .count()
        .filter("count = 1")
    )
    if changed_periods := get_affected_periods(symmetric_diff, period):
        _write(
            txn,
            table,
            df.filter(period.cast("string").isin(changed_periods)),
            period,
            changed_periods,
        )


def upsert_rows(
    txn: Transaction,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    period: Column,
) -> None:
    """Upsert ``updates`` into ``table``, matching on ``keys``. The keys must determine ``period``."""
    if table not in txn.tables:
        return _write(txn, table, updates, period, None)
    updates = materialize(updates, table)
    changed_rows = updates.subtract(
        txn.read(table, get_affected_periods(updates, period))
    )
    if changed_periods := get_affected_periods(changed_rows, period):
        existing, updates = txn.read(table, changed_periods), updates.filter(
            period.cast("string").isin(changed_periods)
        )
        unmatched = existing.join(
            updates,
            [existing[key].eqNullSafe(updates[key]) for key in keys],
            "left_anti",
        )
        _write(txn, table, unmatched.union(updates), period, changed_periods)
