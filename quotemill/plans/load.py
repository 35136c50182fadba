"""Load each landing file exactly once into the append-only raw table.

Rows and their load history entries are committed atomically. A file is therefore never appended without being
recorded, and an interrupted load can safely be rerun.
"""

import logging
from dataclasses import dataclass, field, replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics.loads import verify_raw
from quotemill.functions.times import wall_time_literal
from quotemill.functions.windows import cumulative_frame
from quotemill.operators.conversion import check_files, to_raw
from quotemill.operators.skew import join_files
from quotemill.plans.warehouse import LOAD_LOG, RAW_TABLE, REJECTED_ROWS, Warehouse
from quotemill.schemas import LOAD_FAILED, LOADED
from quotemill.scratch import materialize
from quotemill.sources.landing import FILE_KEY, is_price_file, price_files
from quotemill.sources.store import Commit, Store, Transaction
from quotemill.sources.tables import empty_table

log = logging.getLogger(__name__)

# Statuses for files that are not processed: already loaded (SKIPPED) or not a price file (IGNORED).
SKIPPED, IGNORED = "SKIPPED", "IGNORED"


class OnError(StrEnum):
    """How to handle an invalid row: reject its file, reject and quarantine its file, or abort the load."""

    SKIP_FILE = "skip_file"
    QUARANTINE_FILE = "quarantine_file"
    ABORT = "abort"


class LoadAbortedError(RuntimeError):
    """Raised when an invalid row aborts an all-or-nothing load. The message identifies the file and column."""


@dataclass(frozen=True)
class LoadSummary:
    """Totals for a load. ``files`` has one row per input file, with its ``status``, counts and errors."""

    files_processed: int
    rows_loaded_this_run: int
    errors: int
    total_rows_in_table: int
    files: DataFrame | None = field(default=None, repr=False, compare=False)


def _history(commit: Commit) -> DataFrame:
    return (
        commit.read(LOAD_LOG)
        if LOAD_LOG in commit.tables
        else empty_table(commit.store.spark, schemas.LOAD_HISTORY)
    )


def get_loaded_files(commit: Commit) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for every successful load."""
    return _filter_by_status(_history(commit), LOADED).select(*FILE_KEY)


def get_attempted_files(commit: Commit) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for every load attempt, successful or not."""
    return _history(commit).select("source_file", "modified_at").toDF(*FILE_KEY)


def _filter_by_status(attempts: DataFrame, status: str) -> DataFrame:
    return attempts.filter(F.col("status") == status).withColumnRenamed(
        "source_file", "file_path"
    )


def _build_log_entries(
    checked_files: DataFrame, loaded_at: Column, is_loaded: Column
) -> DataFrame:
    return checked_files.select(
        F.col("file_path").alias("source_file"),
        "modified_at",
        loaded_at.alias("loaded_at"),
        F.when(is_loaded, LOADED).otherwise(LOAD_FAILED).alias("status"),
        F.when(is_loaded, F.col("row_count")).otherwise(0).alias("rows_loaded"),
        F.col("bad_rows").alias("errors_seen"),
        "first_error",
    )


def _append_accepted(
    txn: Transaction, files: DataFrame, attempts: DataFrame, load_date: Column
) -> None:
    accepted_rows = join_files(
        files, _filter_by_status(attempts, LOADED), FILE_KEY, "left_semi"
    )
    txn.append(RAW_TABLE, to_raw(accepted_rows, load_date))


def append_files(
    txn: Transaction,
    files: DataFrame,
    loaded_at: Column,
    load_date: Column,
    force: bool = False,
    on_error: OnError = OnError.SKIP_FILE,
) -> tuple[Row, DataFrame]:
    """Validate and append files within the caller's transaction. See ``load_files``.

    Returns the ``files``, ``rows`` and ``errors`` totals, and the per-file results.
    """
    files = schemas.conform_to_schema(files, "landing_prices")
    checked_files = check_files(files)
    if not force:
        checked_files = checked_files.join(get_loaded_files(txn), FILE_KEY, "left_anti")
    checked_files = materialize(checked_files, "checked-files")
    attempts = txn.append(
        LOAD_LOG, _build_log_entries(checked_files, loaded_at, F.col("bad_rows") == 0)
    )
    totals = attempts.agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("errors_seen"), F.lit(0)).alias("errors"),
    ).first()

    rejected_files = _filter_by_status(attempts, LOAD_FAILED).select(
        *FILE_KEY, F.col("first_error").alias("reason")
    )
    if totals.errors and on_error == OnError.ABORT:
        failure = rejected_files.orderBy(*FILE_KEY).first()
        raise LoadAbortedError(
            f"Nothing was loaded because of {failure.file_path}, column {failure.reason}"
        )
    if totals.errors and on_error == OnError.QUARANTINE_FILE:
        txn.append(REJECTED_ROWS, join_files(files, rejected_files, FILE_KEY))
    txn.create_if_absent(RAW_TABLE, schemas.RAW_PRICES)
    if totals.rows:
        _append_accepted(txn, files, attempts, load_date)
    skipped_files = (
        files.select(*FILE_KEY).distinct().join(checked_files, FILE_KEY, "left_anti")
    )
    return totals, _build_file_results(checked_files).union(
        _build_skipped_results(skipped_files, SKIPPED)
    )


def _build_file_results(checked_files: DataFrame) -> DataFrame:
    is_loaded = F.col("bad_rows") == 0
    return checked_files.select(
        *FILE_KEY,
        F.when(is_loaded, LOADED).otherwise(LOAD_FAILED).alias("status"),
        F.col("row_count").alias("rows_parsed"),
        F.when(is_loaded, F.col("row_count")).otherwise(0).alias("rows_loaded"),
        F.col("bad_rows").alias("errors_seen"),
        "bad_columns",
        "first_error",
    )


def _build_skipped_results(files: DataFrame, status: str) -> DataFrame:
    """Build results with zero counts and null errors, in the column order of ``_build_file_results``."""
    zero = F.lit(0).cast("long")
    null_string = F.lit(None).cast("string")
    return files.select(
        *FILE_KEY, F.lit(status), zero, zero, zero, null_string, null_string
    )


def _count_raw(txn: Transaction) -> int:
    """Count the raw table's rows. The count is saved in the commit, so the next call need only count new rows."""
    since, row_count = txn.marks.get(RAW_TABLE, (0, 0))
    if since and not txn.only_grew(RAW_TABLE, since):
        since = row_count = 0
    row_count += txn.read(RAW_TABLE, since=since).count()
    txn.marks[RAW_TABLE] = (txn.number + 1, row_count)
    return row_count


def load_files(
    raw: Store,
    files: DataFrame,
    loaded_at: datetime,
    force: bool = False,
    on_error: OnError = OnError.SKIP_FILE,
) -> LoadSummary:
    """Append the files that have not been loaded yet, or all files if ``force`` is set.

    ``files`` holds landing rows from ``read_landing``, ``price_files`` or ``read_published``. An overwritten
    path counts as a new file. Rejected files are not recorded as loaded, so the next load retries them.
    """
    load_timestamp = wall_time_literal(loaded_at)
    with raw.transaction() as txn:
        totals, results = append_files(
            txn, files, load_timestamp, load_timestamp.cast("date"), force, on_error
        )
        summary = LoadSummary(*totals, _count_raw(txn), results)
    log.info("%s", summary)
    return summary


def load_landing(raw: Store, landing: DataFrame, loaded_at: datetime) -> LoadSummary:
    """Run ``load_files`` on the price files in ``landing`` and report all other files as ignored."""
    summary = load_files(raw, price_files(landing), loaded_at)
    ignored_files = landing.filter(~is_price_file()).select(*FILE_KEY).distinct()
    return replace(
        summary,
        files=summary.files.union(_build_skipped_results(ignored_files, IGNORED)),
    )


def bootstrap(warehouse: Warehouse, files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Create the layers, rebuild the raw table and load history from ``files``, and return a table summary."""
    for layer in warehouse.layers:
        layer.folder.create()
    load_timestamp = wall_time_literal(loaded_at)
    with warehouse.raw.transaction() as txn:
        txn.create(RAW_TABLE, schemas.RAW_PRICES)
        txn.create(LOAD_LOG, schemas.LOAD_HISTORY)
        append_files(txn, files, load_timestamp, load_timestamp.cast("date"))
    return verify_raw(txn.read(RAW_TABLE))


def catch_up_daily_loads(raw: Store, files: DataFrame) -> DataFrame:
    """Backfill an all-or-nothing end-of-day load for each day a file arrived, and return the daily outcomes.

    An invalid file aborts that day's load and, because it stays pending, all later loads. The first invalid
    file therefore determines every outcome, so two passes over the data cover any number of days. The load
    history gets one entry per file per attempt.
    """
    files = schemas.conform_to_schema(files, "landing_prices")
    load_day = F.col("modified_at").cast("date")
    with raw.transaction() as txn:
        txn.create_if_absent(RAW_TABLE, schemas.RAW_PRICES)
        initial_row_count = txn.read(RAW_TABLE).count()
        pending = check_files(files).join(get_loaded_files(txn), FILE_KEY, "left_anti")
        checked = materialize(pending.withColumn("load_day", load_day), "checked-files")

        is_loaded, attempt_days = F.lit(True), F.array("load_day")
        first_failure = (
            checked.filter(F.col("bad_rows") > 0)
            .orderBy("modified_at", "file_path")
            .first()
        )
        if first_failure is not None:
            reason = f"Aborted because of {first_failure.file_path}, column {first_failure.first_error}"
            log.warning("Loads from %s on: %s", first_failure.load_day, reason)
            is_loaded = F.col("load_day") < first_failure.load_day
            checked = checked.withColumn(
                "first_error", F.coalesce("first_error", F.when(~is_loaded, reason))
            )
            checked = checked.withColumn(
                "all_days", checked.agg(F.collect_set("load_day")).scalar()
            )
            attempt_days = F.when(is_loaded, attempt_days).otherwise(
                F.filter("all_days", lambda day: day >= F.col("load_day"))
            )

        end_of_day = F.timestamp_add(
            "SECOND", F.lit(-1), F.date_add("tried_on", 1).cast("timestamp_ntz")
        )
        daily_attempts = checked.withColumn("days", attempt_days).withColumn(
            "tried_on", F.explode("days")
        )
        attempts = txn.append(
            LOAD_LOG, _build_log_entries(daily_attempts, end_of_day, is_loaded)
        )
        _append_accepted(txn, files, attempts, load_day)
    return _compute_daily_outcomes(
        checked.withColumn("is_loaded", is_loaded), initial_row_count
    )


def _compute_daily_outcomes(
    checked_files: DataFrame, initial_row_count: int
) -> DataFrame:
    is_loaded = F.col("is_loaded")
    daily_totals = checked_files.groupBy("load_day", "is_loaded").agg(
        F.count("*").alias("files_taken"),
        F.sum("bad_rows").alias("bad_rows"),
        F.when(is_loaded, F.sum("row_count")).otherwise(0).alias("rows_loaded"),
    )
    # Files from an aborted load are retried by every later load.
    backlog_window = cumulative_frame(
        Window.partitionBy("is_loaded").orderBy("load_day")
    )
    count_columns = [
        F.when(is_loaded, F.col(name))
        .otherwise(F.sum(name).over(backlog_window))
        .alias(name)
        for name in ("files_taken", "bad_rows")
    ]
    total_rows = initial_row_count + F.sum("rows_loaded").over(
        cumulative_frame(Window.orderBy("load_day"))
    )
    status = F.when(is_loaded, LOADED).otherwise("ABORTED")
    return daily_totals.select(
        "load_day",
        status.alias("status"),
        *count_columns,
        "rows_loaded",
        total_rows.alias("total_rows_in_table"),
    )
