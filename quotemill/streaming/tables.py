"""Streaming jobs that maintain the warehouse tables.

Corrections arrive months late, so these jobs have no watermark. The stored table itself serves as their state.
They share logic with the batch jobs and produce the same results regardless of micro-batch boundaries.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.analytics.sectors import sector_day_totals
from quotemill.functions.times import wall_time_literal
from quotemill.operators.facts import prices_with_sector
from quotemill.operators.history import (
    continue_version_numbers,
    rebuild_history,
    repair_history,
)
from quotemill.operators.layout import period_start
from quotemill.operators.validation import usable_prices
from quotemill.plans.load import OnError, append_files, get_attempted_files
from quotemill.plans.merge import upsert_prices
from quotemill.plans.partitions import rewrite_changed_partitions
from quotemill.plans.warehouse import MERGED_PRICES, SECTOR_HISTORY
from quotemill.sources.landing import FileFormat, price_files, read_landing
from quotemill.sources.store import Store, Transaction
from quotemill.streaming.sink import commit_batches

SECTOR_FEED_TABLE = "sector_feed"
SECTOR_TOTALS = "sector_day_totals"

# Partition for current versions (null valid_to). Its name sorts after every date.
_OPEN_PARTITION = "open"


def _load_files(changes: Transaction, files: DataFrame) -> None:
    now = wall_time_literal(datetime.now(UTC))
    load_date = F.col("modified_at").cast("date")
    append_files(changes, files, now, load_date, on_error=OnError.QUARANTINE_FILE)


def load_raw(landing: DataFrame, raw: Store) -> DataStreamWriter:
    """Append each price file in the landing stream to the raw table once, quarantining files with invalid rows.

    A file must not span multiple batches. Its ``load_date`` is its modification date.
    """
    return commit_batches(price_files(landing), raw, "load_raw", _load_files)


def stream_landing_to_raw(
    landing_dir: str, raw: Store, file_format: FileFormat = FileFormat()
) -> DataStreamWriter:
    """Load files under ``landing_dir`` like ``load_raw``, ingesting each file version once, regardless of age.

    Spark's file source tracks files by path only and would miss one overwritten by a rerun. Each trigger therefore
    compares paths and modification times with the load history, which is committed atomically with the rows.
    """

    def load_new_files(_trigger_df: DataFrame, _batch_id: int) -> None:
        with raw.transaction() as changes:
            files = read_landing(
                raw.spark, landing_dir, file_format, skip=get_attempted_files(changes)
            )
            if not files.isEmpty():
                _load_files(changes, files)

    trigger_stream = raw.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    checkpoint = f"{raw.folder.location}/_streams/follow_landing"
    return trigger_stream.writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(load_new_files)


def maintain_prices(raw_rows: DataFrame, staging: Store) -> DataStreamWriter:
    """Upsert the latest prices so the stored table matches ``stage_prices`` over all rows received."""
    return commit_batches(raw_rows, staging, MERGED_PRICES, upsert_prices)


def maintain_history(feed: DataFrame, analytics: Store) -> DataStreamWriter:
    """Incrementally update the sector history to match ``rebuild_history`` over all rows received.

    Each batch recomputes the history from its earliest extract onward, so cost depends on data lateness rather than
    history length. Versions are partitioned by ``valid_to`` month, and only changed partitions are rewritten.
    """
    end_month = F.coalesce(
        F.trunc("valid_to", "month").cast("string"), F.lit(_OPEN_PARTITION)
    )

    def update_history(changes: Transaction, batch_df: DataFrame) -> None:
        appended_df = changes.append(SECTOR_FEED_TABLE, batch_df)
        full_feed_df = changes.read(SECTOR_FEED_TABLE)
        if SECTOR_HISTORY not in changes.tables:
            rewrite_changed_partitions(
                changes, SECTOR_HISTORY, rebuild_history(full_feed_df), end_month
            )
        elif (
            min_snapshot_at := appended_df.agg(F.min("snapshot_at")).first()[0]
        ) is not None:
            months = set(changes.partitions(SECTOR_HISTORY))
            affected_months = {
                month
                for month in months
                if month >= min_snapshot_at.date().replace(day=1).isoformat()
            }
            repaired_df = repair_history(
                changes.read(SECTOR_HISTORY, affected_months),
                full_feed_df,
                min_snapshot_at,
            )
            versioned_df = continue_version_numbers(
                repaired_df, changes.read(SECTOR_HISTORY, months - affected_months)
            )
            rewrite_changed_partitions(
                changes, SECTOR_HISTORY, versioned_df, end_month, among=affected_months
            )

    return commit_batches(feed, analytics, SECTOR_HISTORY, update_history)


def maintain_sector_totals(
    raw_rows: DataFrame, companies_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain daily totals per sector, along with the latest prices they are derived from.

    Totals for each affected period are recomputed from its latest prices. Subtracting superseded bars instead
    would accumulate rounding errors.
    """

    def update_totals(changes: Transaction, batch_df: DataFrame) -> None:
        periods = upsert_prices(changes, batch_df).periods
        is_initial_load = SECTOR_TOTALS not in changes.tables
        if not (periods or is_initial_load):
            return
        latest_prices_df = changes.read(
            MERGED_PRICES, None if is_initial_load else periods
        )
        totals_df = sector_day_totals(
            prices_with_sector(usable_prices(latest_prices_df), companies_df)
        )
        if not is_initial_load:
            totals_df = (
                changes.read(SECTOR_TOTALS)
                .filter(~period_start().cast("string").isin(periods))
                .union(totals_df)
            )
        changes.replace(SECTOR_TOTALS, totals_df.hint("rebalance"))

    return commit_batches(raw_rows, store, SECTOR_TOTALS, update_totals)
