"""Build and test the marts: staging, company history, dimensions and the fact table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators.dimensions import dim_company, dim_date
from quotemill.operators.history import apply_snapshot
from quotemill.operators.quality import DECLARED_TESTS, DataTest, Models, run_tests
from quotemill.operators.sectors import assign_sectors
from quotemill.operators.staging import BAR_KEY, STAGING_VIEW, register_staging_view
from quotemill.plans.fact import FactOptions, store_fact, update_fact
from quotemill.plans.merge import merge_new_loads
from quotemill.plans.runs import RunPolicy, RunReport, Stages, run_stages
from quotemill.plans.warehouse import (
    CALENDAR,
    COMPANIES,
    COMPANY_HISTORY,
    FACT,
    RAW_TABLE,
    TEST_RESULTS,
    Warehouse,
)
from quotemill.scratch import materialize
from quotemill.sources.store import Store

log = logging.getLogger(__name__)

TEST_STAGE = "data_tests"

MODEL_KEYS = {
    STAGING_VIEW: BAR_KEY,
    COMPANY_HISTORY: ["ticker", "dbt_valid_from"],
    COMPANIES: ["company_key"],
    CALENDAR: ["date_key"],
    FACT: ["price_key"],
}


@dataclass(frozen=True)
class MartOptions:
    """Options for building the marts.

    An ``incremental`` build upserts new loads into the merged prices table and rewrites only the affected
    fact partitions. It produces the same tables as a full build.
    """

    fact: FactOptions = FactOptions()
    tests: Sequence[DataTest] = DECLARED_TESTS
    incremental: bool = False


@dataclass(frozen=True)
class DataTestSummary:
    passed: bool
    tests_run: int
    failed_tests: list[str]


def update_history(
    analytics: Store, tickers: DataFrame, sector_map: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Assign sectors to the current tickers and merge them into the history table, creating it if needed."""
    # Materialize because the merge reads its source twice and the tickers come from a full scan of the prices.
    source = materialize(assign_sectors(tickers, sector_map), "classified-tickers")
    with analytics.transaction() as txn:
        txn.create_if_absent(COMPANY_HISTORY, schemas.COMPANY_SNAPSHOT)
        txn.replace(
            COMPANY_HISTORY,
            apply_snapshot(txn.read(COMPANY_HISTORY), source, snapshot_at),
        )
    return txn.read(COMPANY_HISTORY)


def check_models(
    analytics: Store, models: Models, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataTestSummary:
    """Run the data tests, store one result per test, and return a pass/fail summary."""
    results = analytics.replace(TEST_RESULTS, run_tests(models, tests)).collect()
    failed_tests = [
        f"{row.test_name}({row.model_name}.{row.column_name})"
        for row in results
        if not row.passed
    ]
    summary = DataTestSummary(not failed_tests, len(results), sorted(failed_tests))
    log.log(logging.INFO if summary.passed else logging.WARNING, "%s", summary)
    return summary


@dataclass(frozen=True)
class MartBuild:
    """A single build of the marts from the raw table, with the company snapshot taken at ``snapshot_at``."""

    warehouse: Warehouse
    sector_map: DataFrame
    snapshot_at: datetime
    options: MartOptions = MartOptions()
    _staged_at: dict[int, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def stages(self) -> Stages:
        """Return the stages in dependency order. Each reads the stored output of upstream stages."""
        return {
            STAGING_VIEW: self._staging,
            COMPANY_HISTORY: self._history,
            COMPANIES: self._companies,
            CALENDAR: self._calendar,
            FACT: self._fact,
            TEST_STAGE: self._tests,
        }

    def run(
        self, policy: RunPolicy = RunPolicy(), stop_after: str | None = None
    ) -> RunReport:
        """Build and test the marts. A failed model stops the run; a failed data test is only reported."""
        run_id = f"marts at {self.snapshot_at} from raw commit {self.warehouse.raw.latest().number}"
        return run_stages(
            self.warehouse.journal, run_id, self.stages(), policy, stop_after
        )

    def summary(self) -> DataFrame:
        """Return counts of rows, distinct keys, tests run and tests failed for each stored model."""
        commit = self.warehouse.analytics.latest()
        model_counts = [
            (self._staged() if model == STAGING_VIEW else commit.read(model)).agg(
                F.lit(model).alias("model_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(*key_columns).alias("distinct_keys"),
            )
            for model, key_columns in MODEL_KEYS.items()
        ]
        test_counts = (
            commit.read(TEST_RESULTS)
            .groupBy("model_name")
            .agg(
                F.count("*").cast("int").alias("tests_run"),
                F.count_if(~F.col("passed")).cast("int").alias("tests_failed"),
            )
        )
        return (
            reduce(DataFrame.unionByName, model_counts)
            .join(test_counts, "model_name", "left")
            .fillna(0)
        )

    def _staged(self) -> DataFrame:
        """Return the staged prices, computed once per raw table commit and reused across models."""
        commit_no = self.warehouse.raw.latest().number
        if commit_no not in self._staged_at:
            staged = self.options.fact.accepted(self.warehouse.staged_prices())
            is_persisted = self.warehouse.is_merged()
            self._staged_at[commit_no] = (
                staged
                if is_persisted
                else materialize(staged, "staged", compression="zstd")
            )
        return self._staged_at[commit_no]

    def _staging(self) -> None:
        if self.options.incremental:
            merge_new_loads(self.warehouse)
        register_staging_view(self._staged())

    def _history(self) -> None:
        tickers = self._staged().select("ticker").distinct()
        update_history(
            self.warehouse.analytics, tickers, self.sector_map, self.snapshot_at
        )

    def _companies(self) -> None:
        analytics = self.warehouse.analytics
        analytics.replace(
            COMPANIES, dim_company(analytics.read(COMPANY_HISTORY), self.snapshot_at)
        )

    def _calendar(self) -> None:
        self.warehouse.analytics.replace(CALENDAR, dim_date(self.warehouse.spark))

    def _fact(self) -> None:
        analytics = self.warehouse.analytics
        options = self.options.fact
        # When resuming a non-incremental run, the prices have not been merged.
        if self.options.incremental and self.warehouse.is_merged():
            update_fact(analytics, self.warehouse.staging, options)
        else:
            store_fact(analytics, self._staged(), analytics.read(COMPANIES), options)

    def _tests(self) -> DataTestSummary:
        return check_warehouse(self.warehouse, self.options.tests)


def check_warehouse(
    warehouse: Warehouse, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataTestSummary:
    """Run ``check_models`` on the stored raw table and marts."""
    commit = warehouse.analytics.latest()
    marts = {model: commit.read(model) for model in (COMPANIES, CALENDAR, FACT)}
    return check_models(
        warehouse.analytics, {RAW_TABLE: warehouse.raw.read(RAW_TABLE), **marts}, tests
    )
