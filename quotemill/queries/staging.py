"""Queries that deduplicate and validate raw prices and report on feed quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import feed_health, raw_audit, sketches
from quotemill.operators.price_versions import build_price_versions, get_prices_as_of
from quotemill.operators.staging import register_staging_view
from quotemill.plans import load, merge, upkeep
from quotemill.plans.warehouse import LOAD_LOG, PRICE_VERSIONS, RAW_TABLE
from quotemill.queries.inputs import RUN_DATE, RUN_TIME, Inputs

QUARTER_ENDS = (date(2024, 9, 30), date(2024, 12, 31), date(2025, 3, 31))


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extract per ticker and trading day, and register the result as the ``stage_prices`` view."""
    return register_staging_view(Inputs(spark, data_dir).staged)


def usable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars that pass validation and write the rest to a quarantine table."""
    inputs = Inputs(spark, data_dir)
    return upkeep.validate_prices(inputs.new_warehouse().staging, inputs.staged)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined bars by failed check and load month."""
    return feed_health.quarantine_summary(Inputs(spark, data_dir).staged)


def merge_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged prices, then load and upsert the new landing files without a full rebuild."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(RAW_TABLE, LOAD_LOG)
    merge.merge_new_loads(warehouse)
    load.load_files(warehouse.raw, inputs.price_files, RUN_TIME)
    return merge.merge_new_loads(warehouse).rows


def stage_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's raw rows into rejected, superseded and kept counts."""
    return raw_audit.row_reconciliation(Inputs(spark, data_dir).raw)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure per load month to detect feed quality problems."""
    return raw_audit.column_profile(Inputs(spark, data_dir).raw)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report whether each weekday's load arrived and whether it contained a newer trading day."""
    return feed_health.source_freshness(Inputs(spark, data_dir).cleaned, as_of)


def correction_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how old bars are when the vendor corrects them, to help size the extract's lookback window."""
    return feed_health.correction_ages(Inputs(spark, data_dir).cleaned)


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the successive distinct versions of each bar."""
    inputs = Inputs(spark, data_dir)
    return inputs.new_warehouse().staging.replace(
        PRICE_VERSIONS, build_price_versions(inputs.cleaned)
    )


def prices_as_known_at(
    spark: SparkSession, data_dir: str, days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return point-in-time prices as of each date in ``days``, flagging those restated since."""
    return get_prices_as_of(Inputs(spark, data_dir).cleaned, days)


def raw_archive_superseded(
    spark: SparkSession, data_dir: str, loaded_before: date = date(2025, 6, 1)
) -> DataFrame:
    """Archive the raw files fully superseded by later extracts, and return each file's storage tier."""
    return upkeep.archive_superseded(
        Inputs(spark, data_dir).new_warehouse(RAW_TABLE).raw, loaded_before
    )


def approx_raw_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts from stored sketches, per load month and cumulatively."""
    inputs = Inputs(spark, data_dir)
    sketches_df = upkeep.add_to_sketches(
        inputs.new_warehouse().analytics, inputs.raw, batch_no=0
    )
    return sketches.cardinality_estimates(sketches_df)


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that account for at least 1% of a load month's raw rows."""
    return sketches.heavy_hitter_tickers(Inputs(spark, data_dir).raw)
