"""Queries that build, test and read the star schema."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.analytics.loads import load_reconciliation
from quotemill.functions.names import TEST_RUN_MARKER
from quotemill.operators import dimensions, quality
from quotemill.operators.facts import FACT_COLUMNS, to_fact_rows, join_company_versions
from quotemill.operators.staging import BAR_KEY
from quotemill.plans.fact import LoadBatch, read_fact_slice, refresh_fact, store_fact
from quotemill.plans.marts import MartBuild, check_models
from quotemill.plans.warehouse import (
    CALENDAR,
    COMPANIES,
    COMPANY_HISTORY,
    FACT,
    LOAD_LOG,
    RAW_TABLE,
    TEST_RESULTS,
)
from quotemill.plans.withdraw import withdraw_files
from quotemill.queries.inputs import IMMEDIATE_RETRY_POLICY, SNAPSHOT_TIME, Inputs
from quotemill.scratch import materialize
from quotemill.sources.landing import run_folder_name

LOAD_BATCHES = (
    LoadBatch(0, end=date(2025, 6, 1)),
    LoadBatch(1, start=date(2025, 6, 1), end=date(2025, 6, 18)),
    LoadBatch(2, start=date(2025, 6, 18)),
)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the company dimension from the stored history."""
    inputs = Inputs(spark, data_dir)
    companies_df = dimensions.dim_company(
        inputs.table(COMPANY_HISTORY), datetime.now(UTC)
    )
    return inputs.new_warehouse().analytics.replace(COMPANIES, companies_df)


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the daily price fact table, linking each row to the company version valid on its date."""
    inputs = Inputs(spark, data_dir)
    return store_fact(inputs.new_warehouse().analytics, inputs.keyed)


def fact_first_version_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's company keys, backfilling earlier prices with each company's first version."""
    inputs = Inputs(spark, data_dir)
    fact_df = to_fact_rows(
        join_company_versions(
            inputs.staged, inputs.companies, extend_first_version=True
        ),
        "sector",
        "backfilled",
    )
    return fact_df.select(
        "price_key", "ticker", "price_date", "company_key", "sector", "backfilled"
    )


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the first load batch, then refresh it incrementally from each later batch."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    refresh_fact(store, inputs.raw, inputs.companies, LOAD_BATCHES)
    return store.read(FACT).select(*FACT_COLUMNS, "batch_no")


def withdraw_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, roll back smoke test files and files with row count mismatches, and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(RAW_TABLE)
    warehouse.analytics.replace(COMPANIES, inputs.companies)
    store_fact(warehouse.analytics, inputs.staged, inputs.companies)
    should_withdraw = F.col("source_file").contains(
        run_folder_name(TEST_RUN_MARKER)
    ) | (F.col("verdict") == "count_differs")
    withdrawal = withdraw_files(
        warehouse,
        load_reconciliation(inputs.raw, inputs.table(LOAD_LOG)).filter(should_withdraw),
    )
    repaired_df = warehouse.analytics.read(FACT).join(
        withdrawal.prices, BAR_KEY, "left"
    )
    return repaired_df.select(*FACT_COLUMNS, "fell_back").fillna({"fell_back": False})


def fact_slice_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and read two slices: all tickers for March 2025 and energy tickers for H1 2025."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    store_fact(store, inputs.keyed)
    energy_tickers_df = inputs.table("sector_map").filter(F.col("sector") == "Energy")
    march_df = read_fact_slice(store, date(2025, 3, 1), date(2025, 3, 31))
    half_year_df = read_fact_slice(
        store, date(2025, 1, 1), date(2025, 6, 30), energy_tickers_df
    )
    columns = [
        "ticker",
        "price_date",
        "company_key",
        "close_price",
        "daily_pct_change",
        "dollar_volume",
    ]
    return march_df.select(F.lit("all_march").alias("slice_name"), *columns).union(
        half_year_df.select(F.lit("energy_half_year"), *columns)
    )


def prices_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable price enriched with the single sector in effect on its date."""
    return Inputs(spark, data_dir).with_sector


def _prepare_test_models(
    spark: SparkSession, inputs: Inputs, tests: Sequence[quality.DataTest]
) -> quality.Models:
    """Return the models to test, materializing the tested fact columns because the tests scan them several times."""
    columns = {test.column for test in tests if FACT in (test.model, test.parent)}
    fact_df = materialize(inputs.fact.select(*sorted(columns)), "tested-fact")
    return {
        RAW_TABLE: inputs.raw,
        COMPANIES: inputs.companies,
        CALENDAR: dimensions.dim_date(spark),
        FACT: fact_df,
    }


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen declared data tests and return their stored results."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    check_models(store, _prepare_test_models(spark, inputs, quality.DECLARED_TESTS))
    return store.read(TEST_RESULTS)


def history_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stricter integrity tests on the company history and the fact table that references it."""
    models = _prepare_test_models(spark, Inputs(spark, data_dir), quality.HISTORY_TESTS)
    return quality.run_tests(models, quality.HISTORY_TESTS)


def failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that caused data tests to fail."""
    return quality.list_violations(
        _prepare_test_models(spark, Inputs(spark, data_dir), quality.DECLARED_TESTS)
    )


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all marts in order, and return each model's counts."""
    inputs = Inputs(spark, data_dir)
    mart_build = MartBuild(
        inputs.new_warehouse(RAW_TABLE, COMPANY_HISTORY),
        inputs.table("sector_map"),
        SNAPSHOT_TIME,
    )
    mart_build.run(IMMEDIATE_RETRY_POLICY).raise_on_failure()
    return mart_build.summary()


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and load all pending data, stop, then resume to build the marts. Return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(RAW_TABLE, LOAD_LOG, COMPANY_HISTORY)
    ingest = inputs.daily_ingest(warehouse)
    mart_build = MartBuild(warehouse, inputs.table("sector_map"), SNAPSHOT_TIME)
    ingest.refresh(
        inputs.price_files,
        mart_build,
        IMMEDIATE_RETRY_POLICY,
        stop_after="load_landing",
    ).raise_on_failure()
    ingest.refresh(
        inputs.price_files, mart_build, IMMEDIATE_RETRY_POLICY
    ).raise_on_failure()
    return warehouse.analytics.read(FACT)
