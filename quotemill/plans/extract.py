"""The daily extract job, which writes one partition of timestamped prices per run."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import TEST_RUN_MARKER
from quotemill.functions.times import date_to_epoch, epoch_to_date, timestamp_literal
from quotemill.operators.extraction import (
    LOOK_BACK_DAYS,
    get_current_universe,
    extract_bars,
    has_close,
    get_quote_cells,
)
from quotemill.schemas import UNIVERSE_SYMBOLS
from quotemill.scratch import fits_broadcast, materialize
from quotemill.sources.run_folders import RunFolders, run_path

log = logging.getLogger(__name__)

# A look-back window long enough to verify that the vendor returns data.
SMOKE_TEST_DAYS = 30

_MAX_TICKERS_IN_WARNING = 20


class EmptyExtractError(RuntimeError):
    """The vendor returned no close price for any ticker in the universe."""


@dataclass(frozen=True)
class ExtractSummary:
    run_name: str
    rows: int
    tickers: int
    skipped_tickers: int


def extract_universe_bars(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """Extract bars for a materialized ``universe``, filtering cells before the shuffle if it can be broadcast."""
    if fits_broadcast(universe):
        cells = cells.join(F.broadcast(universe), "ticker", "left_semi")
    return extract_bars(cells, universe)


def write_extract(
    bars: DataFrame, target: RunFolders, run_name: str, extracted_at: datetime
) -> None:
    """Add ``extracted_at`` to ``bars`` and write them as landing files, overwriting only this run's partition."""
    time_columns = {
        "date": date_to_epoch(F.col("date")),
        "extracted_at": timestamp_literal(extracted_at),
    }
    target.install(target.draft(bars.withColumns(time_columns)), run_name)


def _summarize(
    run_name: str, written_bars: DataFrame, universe: DataFrame
) -> ExtractSummary:
    skipped_ticker = F.when(F.col("count").isNull(), F.col("ticker"))
    # Aggregate into a few hash buckets, taking one skipped ticker from each, to get totals and examples in one pass.
    bucket_stats = (
        universe.join(written_bars.groupBy("ticker").count(), "ticker", "left")
        .groupBy(F.pmod(F.hash("ticker"), F.lit(_MAX_TICKERS_IN_WARNING)))
        .agg(
            F.sum(F.zeroifnull("count")),
            F.count("count"),
            F.count(skipped_ticker),
            F.min(skipped_ticker),
        )
    )
    _, *counts, examples = zip(*bucket_stats.collect(), strict=True)
    summary = ExtractSummary(run_name, *map(sum, counts))
    if summary.skipped_tickers:
        ticker_names = ", ".join(sorted(filter(None, examples)))
        log.warning(
            "No prices for %d tickers of the universe, among them %s",
            summary.skipped_tickers,
            ticker_names,
        )
    log.info("%s", summary)
    return summary


def run_extract(
    universe_symbols: DataFrame,
    vendor_quotes: DataFrame,
    target: RunFolders,
    run_date: date,
    extracted_at: datetime,
    look_back_days: int = LOOK_BACK_DAYS,
    test_run: bool = False,
) -> ExtractSummary:
    """Write the universe's bars as landing files under ``date=RUN``, overwriting only that partition.

    A ``test_run`` is named so that publishing skips it. Raises ``EmptyExtractError`` before writing any output if
    no ticker in the universe has a close price.
    """
    cells = get_quote_cells(vendor_quotes, run_date, look_back_days)
    universe = materialize(get_current_universe(universe_symbols, run_date), "universe")
    if cells.filter(has_close()).join(universe, "ticker", "left_semi").isEmpty():
        raise EmptyExtractError(
            f"No prices for any ticker in the {look_back_days} days before {run_date}."
        )

    run_name = f"{TEST_RUN_MARKER}_{run_date}" if test_run else str(run_date)
    write_extract(
        extract_universe_bars(cells, universe), target, run_name, extracted_at
    )
    return _summarize(run_name, read_extract(target, run_name), universe)


def universe_from_symbols(
    spark: SparkSession, symbols: Sequence[str], list_date: date
) -> DataFrame:
    """Build a ``UNIVERSE_SYMBOLS`` table from a short list of ``symbols``, to extract only those."""
    members = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(symbols))).alias("symbol")
    )
    return members.select(F.lit(list_date), "symbol", F.lit(None).cast("string")).toDF(
        *UNIVERSE_SYMBOLS.names
    )


def read_extract(extracts: RunFolders, run_name: str) -> DataFrame:
    """Read a run's partition, converting ``date`` from epoch time to the trading day."""
    return extracts.read(run_path(run_name)).withColumn(
        "date", epoch_to_date(F.col("date"))
    )
