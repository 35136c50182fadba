"""Build, incrementally update and read the daily price fact table.

An incremental update rewrites only the affected partitions and commits them with a checkpoint that records the
inputs used. A full build clears the checkpoint, so the next update rebuilds the whole table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.facts import (
    to_fact_rows,
    build_clustered_fact,
    join_versions_and_cluster,
    join_latest_version,
    join_company_versions,
)
from quotemill.operators.layout import (
    PERIOD,
    cluster_prices,
    periods_between,
    get_affected_periods,
)
from quotemill.operators.point_in_time import (
    find_first_changes,
    look_up_as_of,
    build_version_spans,
)
from quotemill.operators.staging import (
    BAR_KEY,
    clean_prices,
    deduplicate_bars,
    deduplicate_hot_tickers,
)
from quotemill.plans.warehouse import COMPANIES, FACT, MERGED_PRICES
from quotemill.scratch import materialize
from quotemill.sources.store import Commit, Store, Transaction

# Snapshot of the dimension at the last fact update. A separate table keeps its files from expiring before the next one.
_APPLIED_COMPANIES = "dim_company_applied"


@dataclass(frozen=True)
class FactOptions:
    """See ``join_company_versions`` for ``extend_first_version`` and ``clean_prices`` for ``drop_blank_tickers``."""

    extend_first_version: bool = False
    drop_blank_tickers: bool = False

    def accepted(self, prices: DataFrame) -> DataFrame:
        """Filter cleaned or staged ``prices`` to the rows that belong in the marts."""
        return (
            prices.filter(F.col("ticker") != "") if self.drop_blank_tickers else prices
        )

    def keyed(self, staged: DataFrame, companies: DataFrame) -> DataFrame:
        """Join the accepted prices to their company versions."""
        return join_company_versions(
            self.accepted(staged), companies, self.extend_first_version
        )


def store_fact(
    analytics: Store,
    prices: DataFrame,
    companies: DataFrame | None = None,
    options: FactOptions = FactOptions(),
) -> DataFrame:
    """Rebuild the fact table from staged ``prices``, clustered by date and ticker.

    If ``companies`` is given, ``company_key`` is looked up using ``options``. Otherwise ``prices`` must contain it.
    """
    if companies is None:
        return analytics.replace(
            FACT, build_clustered_fact(prices), partition_by=PERIOD
        )
    keyed_prices = join_versions_and_cluster(
        options.accepted(prices), companies, options.extend_first_version
    )
    return analytics.replace(
        FACT, to_fact_rows(keyed_prices, PERIOD), partition_by=PERIOD
    )


def read_fact_slice(
    analytics: Store,
    start_date: date,
    end_date: date,
    tickers: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Read fact rows in an inclusive date range, optionally filtered by ticker. Other partitions are pruned."""
    commit = analytics.latest()
    periods = periods_between(commit.partitions(FACT), start_date, end_date)
    fact = commit.read(FACT, periods).filter(
        F.col("price_date").between(start_date, end_date)
    )
    if isinstance(tickers, DataFrame):
        return fact.join(
            tickers.select("ticker").distinct(), "ticker", "left_semi"
        ).select(*fact.columns)
    return fact if tickers is None else fact.filter(F.col("ticker").isin(list(tickers)))


def update_fact(
    analytics: Store, staging: Store, options: FactOptions = FactOptions()
) -> None:
    """Incrementally update the fact table from the merged prices and the stored company dimension.

    The result matches a full build, but a partition is rewritten only if its merged prices have changed or one of
    its rows may now join to a different company version.
    """
    staging_commit = staging.latest()
    with analytics.transaction() as txn:
        checkpoint = txn.marks.get(FACT, {})
        periods = None
        if checkpoint.get("options") == asdict(options):
            periods = _find_remerged_periods(
                Commit(staging, checkpoint["prices"]), staging_commit
            )
            periods |= _find_rekeyed_periods(txn, options)
        companies = txn.read(COMPANIES)
        if periods is None or periods:
            keyed_prices = options.keyed(
                staging_commit.read(MERGED_PRICES, periods), companies
            )
            txn.replace(FACT, build_clustered_fact(keyed_prices), PERIOD, only=periods)
        txn.create(
            _APPLIED_COMPANIES, companies.schema, existing=txn.folders(COMPANIES)
        )
        txn.marks[FACT] = {"prices": staging_commit.number, "options": asdict(options)}


def _find_remerged_periods(old: Commit, new: Commit) -> set[str]:
    periods = {*old.partitions(MERGED_PRICES), *new.partitions(MERGED_PRICES)}
    return {
        name
        for name in periods
        if old.folders(MERGED_PRICES, [name]) != new.folders(MERGED_PRICES, [name])
    }


def _find_rekeyed_periods(commit: Commit, options: FactOptions) -> set[str]:
    old_spans, new_spans = (
        build_version_spans(
            commit.read(table), extend_first=options.extend_first_version
        )
        for table in (_APPLIED_COMPANIES, COMPANIES)
    )
    changed = materialize(find_first_changes(old_spans, new_spans), "changed-companies")
    return set(
        get_affected_periods(
            commit.read(FACT)
            .join(changed, "ticker")
            .filter("price_date >= changed_from")
        )
    )


@dataclass(frozen=True)
class LoadBatch:
    """A batch of raw rows with ``load_date`` in ``[start, end)``. A bound of ``None`` is unbounded."""

    number: int
    start: date | None = None
    end: date | None = None

    def select(self, raw: DataFrame) -> DataFrame:
        if self.start is not None:
            raw = raw.filter(F.col("load_date") >= self.start)
        return raw if self.end is None else raw.filter(F.col("load_date") < self.end)


def refresh_fact(
    analytics: Store, raw: DataFrame, companies: DataFrame, batches: Sequence[LoadBatch]
) -> None:
    """Upsert each pending batch directly into the fact table, with one commit per batch.

    Unlike ``update_fact``, this does not need the merged prices. Instead, the fact table has two extra columns:
    ``source_file_path``, needed to rank duplicates in later batches, and the ``batch_no`` of the retained row.
    """
    for batch in batches:
        with analytics.transaction() as txn:
            applied_batches = txn.marks.get(FACT, {}).get("batches", [])
            if batch.number not in applied_batches:
                cleaned = clean_prices(batch.select(raw)).withColumn(
                    "batch_no", F.lit(batch.number)
                )
                _apply_to_fact(txn, cleaned, companies, is_first=not applied_batches)
                txn.marks[FACT] = {"batches": [*applied_batches, batch.number]}


def _apply_to_fact(
    txn: Transaction, cleaned: DataFrame, companies: DataFrame, is_first: bool
) -> None:
    periods = None if is_first else get_affected_periods(cleaned)
    if not (is_first or periods):
        return
    prices = deduplicate_hot_tickers(cleaned)
    if periods:
        prices = txn.read(FACT, periods).select(*prices.columns).union(prices)
    keyed_prices = join_versions_and_cluster(
        prices, companies, choose=lambda bars: deduplicate_bars(bars, "batch_no")
    )
    txn.replace(
        FACT,
        to_fact_rows(keyed_prices, "source_file_path", "batch_no", PERIOD),
        PERIOD,
        only=periods,
    )


def rekey_fact(analytics: Store, companies: DataFrame) -> DataFrame:
    """Correct the keys of a fact table built with ``join_latest_version`` after retroactive history changes.

    Returns the bars whose key changed, with ``old_company_key`` and ``new_company_key``.
    """
    with analytics.transaction() as txn:
        keys = txn.read(FACT).select(
            *BAR_KEY, F.col("company_key").alias("old_company_key")
        )
        keys = look_up_as_of(keys, companies, "company_key", "new_company_key")
        key_changed = ~F.col("old_company_key").eqNullSafe(F.col("new_company_key"))
        corrections = materialize(keys.filter(key_changed), "key-corrections")
        if periods := get_affected_periods(corrections):
            existing = txn.read(FACT, periods)
            rekeyed = join_latest_version(existing.drop("company_key"), companies)
            txn.replace(
                FACT,
                cluster_prices(rekeyed.select(*existing.columns)),
                PERIOD,
                only=periods,
            )
    return corrections
