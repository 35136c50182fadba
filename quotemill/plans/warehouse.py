"""Warehouse storage layout and table names."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.skew import join_files
from quotemill.operators.staging import (
    STAGED_COLUMNS,
    clean_prices,
    deduplicate_bars,
    register_staging_view,
)
from quotemill.schemas import INPUT_TABLES, conform_to_schema
from quotemill.sources.files import Folder
from quotemill.sources.run_folders import RunFolders
from quotemill.sources.store import Commit, Store

# The raw layer.
RAW_TABLE = "raw_prices"
LOAD_LOG = "load_history"
REJECTED_ROWS = "refused_rows"
RAW_ARCHIVE = "raw_archive"
WITHDRAWN_FILES = "withdrawn_files"

# The staging layer.
MERGED_PRICES = "merged_prices"
USABLE_PRICES = "usable_prices"
QUARANTINE = "quarantined_prices"
PRICE_VERSIONS = "price_versions"
FETCH_PLAN = "fetch_plan"
FETCH_RESULTS = "fetch_results"

# The analytics layer.
COMPANY_HISTORY = "company_snapshot"
SECTOR_HISTORY = "sector_history"
COMPANIES = "dim_company"
CALENDAR = "dim_date"
FACT = "fct_daily_prices"
TEST_RESULTS = "test_results"


def read_active_raw_rows(raw_commit: Commit, since: int = 0) -> DataFrame:
    """Read all raw rows, or those added after commit ``since``, excluding rows from withdrawn files."""
    raw_df = raw_commit.read(RAW_TABLE, since=since)
    if WITHDRAWN_FILES not in raw_commit.tables:
        return raw_df
    return join_files(
        raw_df, raw_commit.read(WITHDRAWN_FILES), ["source_file"], "left_anti"
    ).select(*raw_df.columns)


def get_merge_watermark(raw: Commit, staging: Commit) -> int:
    """Return the last merged raw commit number, or 0 if there is none or rows were rewritten or withdrawn since."""
    watermark = staging.marks.get(MERGED_PRICES, 0)
    is_valid = (
        watermark
        and watermark >= raw.marks.get(WITHDRAWN_FILES, 0)
        and raw.only_grew(RAW_TABLE, watermark)
    )
    return watermark if is_valid else 0


class Warehouse:
    """A set of stores under one root directory. Extracts are published under ``shared_root`` if provided."""

    def __init__(
        self, spark: SparkSession, root: str, shared_root: str | None = None
    ) -> None:
        self.spark = spark
        self.extracts = RunFolders(spark, f"{root}/extracts")
        self.published = RunFolders(spark, shared_root or f"{root}/shared")
        self.raw = Store(spark, f"{root}/raw")
        self.staging = Store(spark, f"{root}/staging")
        self.analytics = Store(spark, f"{root}/analytics")
        self.journal = Store(spark, f"{root}/journal")
        self._streams = f"{root}/streams"

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Return the warehouse under ``root``, or None if it has not been initialized."""
        return cls(spark, root) if Store(spark, f"{root}/raw").latest().tables else None

    @property
    def layers(self) -> list[Store]:
        return [self.raw, self.staging, self.analytics]

    def layer_of(self, input_table: str) -> Store:
        """Return the layer that stores a declared input table."""
        return self.analytics if input_table == COMPANY_HISTORY else self.raw

    def stream_store(self, stream: str) -> Store:
        """Return a stream's dedicated store, so its frequent commits do not conflict with other writers."""
        return Store(self.spark, f"{self._streams}/{stream}")

    def price_copies(self) -> DataFrame:
        """Return the cleaned price rows before deduplication.

        Every extract repeats years of bars, so the raw table soon holds hundreds of duplicates of each. If
        ``merge_new_loads`` has run, its deduplicated output is used instead of rescanning loads up to the watermark.
        """
        staging_commit = self.staging.latest()
        raw_commit = self.raw.latest()
        watermark = get_merge_watermark(raw_commit, staging_commit)
        cleaned = clean_prices(read_active_raw_rows(raw_commit, watermark))
        return (
            cleaned.union(staging_commit.read(MERGED_PRICES).select(*STAGED_COLUMNS))
            if watermark
            else cleaned
        )

    def is_merged(self) -> bool:
        """Return whether the merged prices include every load so far."""
        return (
            self.staging.latest().marks.get(MERGED_PRICES) == self.raw.latest().number
        )

    def staged_prices(self) -> DataFrame:
        """Return the ``stage_prices`` result for the current raw table. Right after a merge, this is a plain scan."""
        if self.is_merged():
            return self.staging.read(MERGED_PRICES).select(*STAGED_COLUMNS)
        return deduplicate_bars(self.price_copies())

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List folders a retention policy may expire: replaced runs and data no recent commit references."""
        stores = [*self.layers, *self._stream_stores()]
        table_folders = [
            folder for store in stores for folder in store.unused_folders(keep_commits)
        ]
        return [
            *self.extracts.unused_folders(),
            *self.published.unused_folders(),
            *table_folders,
        ]

    def register_views(self) -> None:
        """Register current snapshots of the staged prices and every stored table as temp views for ``spark.sql``.

        Views are named after their tables, with a ``live_`` prefix for streaming tables.
        """
        for prefix, stores in (("", self.layers), ("live_", self._stream_stores())):
            for commit in (store.latest() for store in stores):
                for table in commit.tables:
                    commit.read(table).createOrReplaceTempView(prefix + table)
        if RAW_TABLE in self.raw.latest().tables:
            register_staging_view(self.staged_prices())

    def _stream_stores(self) -> list[Store]:
        return [
            self.stream_store(stream)
            for stream in Folder(self.spark, self._streams).names()
        ]


def register_external_table(warehouse: Warehouse, table: str, *locations: str) -> None:
    """Register existing Parquet data as a declared input table without copying or modifying it.

    The files must contain every column: partition values in folder names are not read.
    """
    if locations:
        conform_to_schema(
            warehouse.spark.read.parquet(*locations, recursiveFileLookup=True), table
        )
    with warehouse.layer_of(table).transaction() as txn:
        txn.create(table, INPUT_TABLES[table], existing=locations)
