"""Roll back bad loads without modifying the append-only raw table.

A withdrawal is first recorded in the raw layer, so all later builds exclude the files. The fact table is then
repaired in a transaction that also records which withdrawals were applied. If a job stops between the two steps,
the next run completes the repair.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.facts import to_fact_rows
from quotemill.operators.layout import (
    PERIOD,
    sort_for_write,
    repartition_by_date,
    get_affected_periods,
)
from quotemill.operators.staging import BAR_KEY, clean_prices, deduplicate_bars
from quotemill.plans.fact import FactOptions
from quotemill.plans.warehouse import (
    COMPANIES,
    FACT,
    RAW_TABLE,
    WITHDRAWN_FILES,
    Warehouse,
)
from quotemill.scratch import fits_broadcast, materialize
from quotemill.sources.store import Commit, Store

log = logging.getLogger(__name__)

_APPLIED_WITHDRAWALS = "withdrawn_files_applied"


@dataclass(frozen=True)
class WithdrawalResult:
    """Counts of prices that fell back to another extract or were removed. ``prices`` lists them with ``fell_back``."""

    fell_back: int
    disappeared: int
    prices: DataFrame = field(repr=False)


def _record_withdrawal(raw: Store, files: DataFrame) -> Commit:
    with raw.transaction() as txn:
        files = files.select("source_file").dropna()
        txn.create_if_absent(WITHDRAWN_FILES, files.schema)
        new_files = materialize(
            files.subtract(txn.read(WITHDRAWN_FILES)), "withdrawals"
        )
        if not new_files.isEmpty():
            txn.append(WITHDRAWN_FILES, new_files)
            txn.marks[WITHDRAWN_FILES] = txn.number + 1
    return txn


def _join_on_source_file(prices: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return prices.join(files, F.col("source_file_path") == F.col("source_file"), how)


def _get_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``bars``, used to filter out other tickers before a shuffle.

    The tickers can be broadcast even when the bars are far too large to be.
    """
    return materialize(bars.select("ticker").distinct(), "touched-tickers")


def _find_fallback_records(prices: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Return each bar whose current record is in a withdrawn file, with the next-best record if ``fell_back``."""
    affected_keys = materialize(
        _join_on_source_file(prices, withdrawn, "left_semi")
        .select(*BAR_KEY)
        .distinct(),
        "touched-bars",
    )
    prefiltered = prices.join(_get_tickers(affected_keys), "ticker", "left_semi")
    candidates = materialize(
        prefiltered.join(affected_keys, BAR_KEY, "left_semi"), "contenders"
    )
    withdrawn_keys = _join_on_source_file(
        deduplicate_bars(candidates), withdrawn, "left_semi"
    ).select(*BAR_KEY)
    fallbacks = withdrawn_keys.join(
        deduplicate_bars(_join_on_source_file(candidates, withdrawn, "left_anti")),
        BAR_KEY,
        "left",
    )
    return materialize(
        fallbacks.withColumn("fell_back", F.col("close_price").isNotNull()),
        "successors",
    )


def withdraw_files(
    warehouse: Warehouse, files: DataFrame, options: FactOptions = FactOptions()
) -> WithdrawalResult:
    """Soft-delete the rows of each ``source_file`` in ``files`` and repair the fact table built with ``options``.

    Only partitions with a changed price are rewritten, and within them only the affected tickers are shuffled.
    Withdrawing the same file again is a no-op.
    """
    raw_commit = _record_withdrawal(warehouse.raw, files)
    withdrawn = raw_commit.read(WITHDRAWN_FILES)
    with warehouse.analytics.transaction() as txn:
        txn.create_if_absent(_APPLIED_WITHDRAWALS, withdrawn.schema)
        prices = _join_on_source_file(
            options.accepted(clean_prices(raw_commit.read(RAW_TABLE))),
            txn.read(_APPLIED_WITHDRAWALS),
            "left_anti",
        )
        pending = materialize(
            withdrawn.subtract(txn.read(_APPLIED_WITHDRAWALS)), "withdrawals"
        )
        fallbacks = _find_fallback_records(prices, pending)
        if periods := get_affected_periods(fallbacks):
            replacements = to_fact_rows(
                options.keyed(fallbacks.filter("fell_back"), txn.read(COMPANIES))
            )
            existing_facts = txn.read(FACT, periods)
            affected_tickers = _get_tickers(fallbacks)
            unchanged = existing_facts.join(
                affected_tickers, "ticker", "left_semi"
            ).join(fallbacks, BAR_KEY, "left_anti")
            repaired = repartition_by_date(replacements.unionByName(unchanged))
            other_facts = existing_facts.join(affected_tickers, "ticker", "left_anti")
            other_facts = (
                other_facts
                if fits_broadcast(affected_tickers)
                else repartition_by_date(other_facts)
            )
            txn.replace(
                FACT,
                sort_for_write(repaired.unionByName(other_facts)),
                PERIOD,
                only=periods,
            )
        if not pending.isEmpty():
            txn.append(_APPLIED_WITHDRAWALS, pending)
    counts = fallbacks.agg(
        F.count_if("fell_back"), F.count_if(~F.col("fell_back"))
    ).first()
    result = WithdrawalResult(*counts, fallbacks.select(*BAR_KEY, "fell_back"))
    log.info("%s", result)
    return result
