"""Table maintenance: quarantine invalid bars, archive and compact files, repair dates and track cardinality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.raw_audit import file_tiers
from quotemill.analytics.sketches import cardinality_sketches
from quotemill.functions.times import epoch_to_date
from quotemill.operators.conversion import (
    convert_dates_to_milliseconds,
    detect_epoch_units,
)
from quotemill.operators.skew import join_files
from quotemill.operators.validation import USABLE_COLUMNS, failed_checks, is_usable
from quotemill.plans.warehouse import (
    QUARANTINE,
    RAW_ARCHIVE,
    RAW_TABLE,
    USABLE_PRICES,
    read_active_raw_rows,
)
from quotemill.scratch import materialize
from quotemill.sources.landing import FILE_KEY
from quotemill.sources.store import Store

REPAIRED_FILES = "repaired_landing"
RAW_SKETCHES = "raw_sketches"

_LAST_SKETCHED = "last_sketched_batch"


class RowCountMismatchError(RuntimeError):
    """The tiers' total row count differs from the raw table's, so the transaction was not committed."""


def validate_prices(staging: Store, staged: DataFrame) -> DataFrame:
    """Write usable bars and quarantine the rest with their failed checks, in one pass. Return the usable bars."""
    routed = staged.withColumn(
        "table", F.when(is_usable(), USABLE_PRICES).otherwise(QUARANTINE)
    )
    routed = routed.withColumn(
        "failed_checks", F.when(F.col("table") == QUARANTINE, failed_checks())
    )
    columns_by_table = {
        USABLE_PRICES: USABLE_COLUMNS,
        QUARANTINE: [*staged.columns, "failed_checks"],
    }
    with staging.transaction() as txn:
        for table, columns in columns_by_table.items():
            txn.create(table, routed.select(*columns).schema)
        txn.distribute(routed, by="table", tables=list(columns_by_table))
    return txn.read(USABLE_PRICES)


def archive_superseded(raw: Store, loaded_before: date) -> DataFrame:
    """Move old, fully superseded files from the raw table to the archive and return each file's tier.

    Both tiers are written as new copies. The raw table's existing data files are not modified.
    """
    with raw.transaction() as txn:
        raw_df = txn.read(RAW_TABLE)
        tiers = materialize(
            file_tiers(read_active_raw_rows(txn), loaded_before), "file-tiers"
        )
        archived_files = tiers.filter(F.col("tier") == "archive").select(
            "source_file", F.lit(RAW_ARCHIVE).alias("table")
        )
        routed = join_files(raw_df, archived_files, ["source_file"], "left").fillna(
            {"table": RAW_TABLE}
        )
        txn.create(RAW_TABLE, raw_df.schema)
        txn.create_if_absent(RAW_ARCHIVE, raw_df.schema)
        txn.distribute(routed, by="table", tables=[RAW_TABLE, RAW_ARCHIVE])

        written_count = (
            txn.read(RAW_TABLE).union(txn.read(RAW_ARCHIVE, since=txn.number)).count()
        )
        if written_count != (expected_count := raw_df.count()):
            raise RowCountMismatchError(
                f"The tiers hold {written_count} rows, but the raw table has {expected_count}."
            )
    return tiers


def compact_table(store: Store, table: str, order: Sequence[str] = ()) -> None:
    """Compact a table built from many small appends into evenly sized files, each sorted by ``order``."""
    with store.transaction() as txn:
        if txn.is_partitioned(table):
            raise ValueError(
                f"{table} is partitioned, and each update already rewrites its partitions whole."
            )
        if len(txn.folders(table)) > 1:
            df = txn.read(table).hint("rebalance")
            txn.replace(table, df.sortWithinPartitions(*order) if order else df)


def repair_epochs(landing: DataFrame, target: Store) -> DataFrame:
    """Write ready-to-load copies of files with microsecond or nanosecond dates, converted to milliseconds.

    Return every file's epoch unit and its row counts by trading day.
    """
    units = materialize(detect_epoch_units(landing), "epoch-units")
    repaired = convert_dates_to_milliseconds(
        landing, units.filter(F.col("epoch_unit") != "ms")
    )
    target.replace(REPAIRED_FILES, repaired.select(*landing.columns))
    return (
        convert_dates_to_milliseconds(landing, units)
        .groupBy(
            *FILE_KEY, epoch_to_date(F.col("date")).alias("trading_date"), "epoch_unit"
        )
        .agg(F.count("*").alias("row_count"))
    )


def add_to_sketches(store: Store, new_raw_rows: DataFrame, batch_no: int) -> DataFrame:
    """Append cardinality sketches for a batch of raw rows and return all stored sketches.

    Batch numbers must increase. Already processed batches are skipped to avoid double counting.
    """
    with store.transaction() as txn:
        if batch_no > txn.marks.get(_LAST_SKETCHED, -1):
            txn.append(RAW_SKETCHES, cardinality_sketches(new_raw_rows))
            txn.marks[_LAST_SKETCHED] = batch_no
    return txn.read(RAW_SKETCHES)
