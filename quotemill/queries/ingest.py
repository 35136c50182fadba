"""Ingestion queries that move data from the vendor and the landing area into the raw table."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.analytics import feed_health, loads, membership
from quotemill.functions.names import run_name
from quotemill.functions.times import wall_time_literal
from quotemill.operators import extraction
from quotemill.plans import extract, load, publish, upkeep
from quotemill.plans.daily import DailyIngest
from quotemill.plans.runs import extract_metrics
from quotemill.plans.top_up import Backfill
from quotemill.plans.warehouse import LOAD_LOG, RAW_TABLE, Warehouse
from quotemill.queries.inputs import IMMEDIATE_RETRY_POLICY, RUN_DATE, RUN_TIME, Inputs
from quotemill.schemas import LANDING_FILE
from quotemill.scratch import materialize, new_scratch_folder
from quotemill.sources import landing, listing_pages

log = logging.getLogger(__name__)

FIRST_SYNC_TIME = datetime(2025, 6, 20, 23)


def universe_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tickers from the first table of each saved listing page."""
    pages = materialize(
        listing_pages.parse_first_tables(
            Inputs(spark, data_dir).table("listing_pages")
        ),
        "tables",
    )
    failed_pages = listing_pages.get_table_statuses(pages).filter(
        F.col("status") != "ok"
    )
    for status, count, first_page in (
        failed_pages.groupBy("status").agg(F.count("*"), F.min("page_id")).collect()
    ):
        log.warning(
            "%d pages gave no tickers (%s), the first being page %d",
            count,
            status,
            first_page,
        )
    return listing_pages.extract_table_tickers(pages)


def listing_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved listing page's status and failure reason, so unusable pages can be refetched."""
    return listing_pages.get_page_statuses(
        Inputs(spark, data_dir).table("listing_pages")
    )


def page_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that joined or left an index between two fetches of its listing page."""
    return membership.membership_changes(Inputs(spark, data_dir).table("listing_pages"))


def extract_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    run_time: datetime = RUN_TIME,
    look_back_days: int = extraction.LOOK_BACK_DAYS,
) -> DataFrame:
    """Unpivot the vendor's wide batches for the current universe into a timestamped partition and read it back."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().extracts
    universe = inputs.table("universe_symbols")
    quotes = inputs.table("vendor_quotes")
    summary = extract.run_extract(
        universe, quotes, store, run_date, run_time, look_back_days
    )
    return extract.read_extract(store, summary.run_name)


def extract_smoke_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    run_time: datetime = RUN_TIME,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Smoke-test the extract on the last month for the universe or given tickers, in an unpublished partition."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().extracts
    universe = (
        extract.universe_from_symbols(spark, tickers, run_date)
        if tickers
        else inputs.table("universe_symbols")
    )
    quotes = inputs.table("vendor_quotes")
    summary = extract.run_extract(
        universe,
        quotes,
        store,
        run_date,
        run_time,
        extract.SMOKE_TEST_DAYS,
        test_run=True,
    )
    return extract.read_extract(store, summary.run_name).withColumn(
        "run_name", F.lit(summary.run_name)
    )


def _get_cells_and_universe(
    inputs: Inputs, run_date: date
) -> tuple[DataFrame, DataFrame]:
    return (
        extraction.get_quote_cells(inputs.table("vendor_quotes"), run_date),
        extraction.get_current_universe(inputs.table("universe_symbols"), run_date),
    )


def extract_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report which universe tickers the extract includes and which it skips."""
    return extraction.compute_extract_coverage(
        *_get_cells_and_universe(Inputs(spark, data_dir), run_date)
    )


def extract_vs_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare a fresh extract with the stored prices to show what loading it would add, re-adjust or restate."""
    inputs = Inputs(spark, data_dir)
    return loads.compare_extract(
        extraction.extract_bars(*_get_cells_and_universe(inputs, run_date)),
        inputs.staged,
    )


def publish_latest_partition(
    spark: SparkSession,
    data_dir: str,
    target_root: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the given run, or the latest non-test run, and return its file row counts as read from the target."""
    target = Warehouse(
        spark, new_scratch_folder(spark, "warehouse"), target_root
    ).published
    publication = publish.publish_run(Inputs(spark, data_dir).price_files, target, run)
    return publish.summarize_published_sources(target, publication)


def landing_store_sync(
    spark: SparkSession, data_dir: str, first_sync_at: datetime = FIRST_SYNC_TIME
) -> DataFrame:
    """Sync the landing area to a store as of ``first_sync_at``, then as of now, and read the files directly."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().published
    publish.sync_runs(
        inputs.price_files.filter(
            F.col("modified_at") < wall_time_literal(first_sync_at)
        ),
        store,
    )
    actions = {
        run.run_name: str(run.action)
        for run in publish.sync_runs(inputs.price_files, store)
    }
    action_by_run = F.map_from_arrays(
        F.lit(list(actions)), F.lit(list(actions.values()))
    ).cast("map<string, string>")
    run = run_name(F.col("file_path"))
    synced_df = landing.read_landing(spark, store.folder.location)
    return synced_df.select(
        run.alias("run_name"),
        action_by_run[run].alias("sync_action"),
        *LANDING_FILE.names
    )


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing data as run folders, then scan them and summarize each run."""
    root = new_scratch_folder(spark, "landing")
    landing.write_landing(Inputs(spark, data_dir).table("landing_prices"), root)
    return loads.landing_runs(landing.read_landing(spark, root))


def landing_epoch_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair landing files with microsecond or nanosecond dates, and count each file's rows by trading day."""
    inputs = Inputs(spark, data_dir)
    return upkeep.repair_epochs(
        inputs.table("landing_prices"), inputs.new_warehouse().staging
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from only the landing files and describe its raw table."""
    inputs = Inputs(spark, data_dir)
    return load.bootstrap(inputs.new_warehouse(), inputs.price_files, RUN_TIME)


def load_raw_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files that are not in the raw table yet, and return the appended rows."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.new_warehouse(RAW_TABLE, LOAD_LOG).raw
    start_commit = raw.latest().number
    load.load_files(raw, inputs.price_files, RUN_TIME)
    return raw.latest().read(RAW_TABLE, since=start_commit)


def load_file_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing area and report whether each file was loaded, skipped or rejected, and why."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.new_warehouse(RAW_TABLE, LOAD_LOG).raw
    return load.load_landing(raw, inputs.table("landing_prices"), RUN_TIME).files


def load_raw_abort_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an atomic load at the end of each delivery day, starting from an empty table, and return the outcomes."""
    inputs = Inputs(spark, data_dir)
    return load.catch_up_daily_loads(inputs.new_warehouse().raw, inputs.price_files)


def load_raw_rerun_and_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries of an initial load, an idempotent rerun and a forced reload of every file."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.new_warehouse(RAW_TABLE, LOAD_LOG).raw
    summary_dfs = []
    for attempt, force in enumerate((False, False, True), start=1):
        summary = load.load_files(raw, inputs.price_files, RUN_TIME, force)
        counts = [
            F.lit(count).cast("long").alias(name)
            for name, count in extract_metrics(summary).items()
        ]
        summary_dfs.append(
            spark.range(0, 1, numPartitions=1).select(
                F.lit(attempt).alias("attempt"), *counts
            )
        )
    return reduce(DataFrame.union, summary_dfs)


def _run_and_get_added_rows(
    job: DailyIngest | Backfill, warehouse: Warehouse
) -> DataFrame:
    """Run a job through the publish stage, resume it and return the appended rows (empty if the load aborts)."""
    start_commit = warehouse.raw.latest().number
    job.run(IMMEDIATE_RETRY_POLICY, stop_after="publish").raise_on_failure()
    report = job.run(IMMEDIATE_RETRY_POLICY)
    if not isinstance(report.error, load.LoadAbortedError):
        report.raise_on_failure()
    return warehouse.raw.latest().read(RAW_TABLE, since=start_commit)


def daily_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and publish, stop, then resume and load. Return the appended rows (empty if the load aborts)."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(RAW_TABLE)
    return _run_and_get_added_rows(inputs.daily_ingest(warehouse), warehouse)


def incremental_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only missing or suspect dates and re-adjusted price histories, and return the appended rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(RAW_TABLE)
    backfill = Backfill(inputs.daily_ingest(warehouse))
    return backfill.with_reasons(_run_and_get_added_rows(backfill, warehouse))


def load_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files, rows, errors and delays for each day's loads."""
    return loads.load_summary_by_day(Inputs(spark, data_dir).table("load_history"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table against the load history for each file."""
    inputs = Inputs(spark, data_dir)
    return loads.load_reconciliation(inputs.raw, inputs.table("load_history"))


def unresolved_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with unresolved load failures and their latest error."""
    return feed_health.unresolved_failures(
        Inputs(spark, data_dir).table("load_history")
    )


def raw_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, ticker count and date range as a post-load sanity check."""
    return loads.verify_raw(Inputs(spark, data_dir).raw)
