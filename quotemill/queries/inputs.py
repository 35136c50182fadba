"""Input tables and default run settings shared by the queries."""

from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics.returns import daily_returns
from quotemill.operators.dimensions import dim_company
from quotemill.operators.facts import (
    to_fact_rows,
    prices_with_sector,
    join_company_versions,
)
from quotemill.operators.staging import clean_prices, stage_prices
from quotemill.operators.validation import usable_prices
from quotemill.plans.daily import DailyIngest
from quotemill.plans.runs import RunPolicy
from quotemill.plans.warehouse import Warehouse, register_external_table
from quotemill.scratch import new_scratch_folder
from quotemill.sources.landing import price_files
from quotemill.sources.store import Commit
from quotemill.sources.tables import read_table, table_path

# Default run date and timestamps for the queries.
RUN_DATE = date(2025, 7, 1)
RUN_TIME = datetime(2025, 7, 1, 22)
SNAPSHOT_TIME = datetime(2025, 7, 1, 23)

# Queries are interactive, so they retry without the delay used for scheduled runs.
IMMEDIATE_RETRY_POLICY = RunPolicy(retry_delay=timedelta(0))


class Inputs:
    """The input tables in ``data_dir`` and the lazily evaluated models derived from them.

    Each table is a Parquet file or folder named ``NAME.parquet``. If ``data_dir`` is a warehouse root, the
    warehouse's tables take precedence.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = Warehouse.find(spark, data_dir)

    def _commit_with(self, name: str) -> Commit | None:
        commit = self._warehouse and self._warehouse.layer_of(name).latest()
        return commit if commit and name in commit.tables else None

    def table(self, name: str) -> DataFrame:
        commit = self._commit_with(name)
        return (
            commit.read(name)
            if commit
            else read_table(self._spark, self._data_dir, name)
        )

    def locations(self, name: str) -> list[str]:
        """Return the storage paths of a table."""
        commit = self._commit_with(name)
        return commit.folders(name) if commit else [table_path(self._data_dir, name)]

    def new_warehouse(self, *external_tables: str) -> Warehouse:
        """Create a warehouse in the shared scratch folder, registering the given inputs as external tables."""
        warehouse = Warehouse(self._spark, new_scratch_folder(self._spark, "warehouse"))
        for table in external_tables:
            register_external_table(warehouse, table, *self.locations(table))
        return warehouse

    def daily_ingest(self, warehouse: Warehouse) -> DailyIngest:
        universe = self.table("universe_symbols")
        quotes = self.table("vendor_quotes")
        return DailyIngest(warehouse, universe, quotes, RUN_DATE, RUN_TIME)

    @cached_property
    def price_files(self) -> DataFrame:
        return price_files(self.table("landing_prices"))

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_prices")

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_prices(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return (
            self._warehouse.staged_prices()
            if self._commit_with("raw_prices")
            else stage_prices(self.raw)
        )

    @cached_property
    def usable(self) -> DataFrame:
        return usable_prices(self.staged)

    @cached_property
    def returns(self) -> DataFrame:
        return daily_returns(self.usable)

    @cached_property
    def companies(self) -> DataFrame:
        return dim_company(self.table("company_snapshot"), SNAPSHOT_TIME)

    @cached_property
    def keyed(self) -> DataFrame:
        return join_company_versions(self.staged, self.companies)

    @cached_property
    def fact(self) -> DataFrame:
        return to_fact_rows(self.keyed)

    @cached_property
    def with_sector(self) -> DataFrame:
        return prices_with_sector(self.usable, self.companies)
