"""Reshape the vendor's wide batches into long-format price rows for the current universe."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.measures import nan_to_null
from quotemill.functions.names import field_to_column, symbol_to_ticker
from quotemill.operators.ranking import first_row_per_group
from quotemill.schemas import QUOTE_FIELDS, conform_to_schema

# Five years of 365 days.
LOOK_BACK_DAYS = 1825


def get_current_universe(universe_symbols: DataFrame, run_date: date) -> DataFrame:
    """Return the distinct tickers in the latest membership snapshot on or before ``run_date``."""
    snapshots = conform_to_schema(universe_symbols, "universe_symbols")
    latest_date = (
        snapshots.filter(F.col("list_date") <= run_date)
        .agg(F.max("list_date"))
        .scalar()
    )
    members = snapshots.filter(
        (F.col("list_date") == latest_date) & F.col("symbol").isNotNull()
    )
    return members.select(symbol_to_ticker(F.col("symbol")).alias("ticker")).distinct()


def get_quote_cells(
    vendor_quotes: DataFrame, run_date: date, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Explode vendor quotes into one row per cell within the look-back window, which excludes ``run_date``."""
    quote_date = F.col("quote_date")
    return (
        conform_to_schema(vendor_quotes, "vendor_quotes")
        .filter(
            (quote_date >= run_date - timedelta(days=look_back_days))
            & (quote_date < run_date)
        )
        .select("batch_id", quote_date.alias("date"), F.inline("cells"))
        .withColumn("field_name", field_to_column(F.col("field_name")))
        .withColumn("amount", nan_to_null(F.col("amount")))
    )


def has_close() -> Column:
    """Check whether a cell holds a non-null close price, which every bar requires."""
    return (F.col("field_name") == "close") & F.col("amount").isNotNull()


def extract_bars(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one bar per universe ticker and day, taking all fields from the latest batch that has its close."""
    fields = [
        F.max(F.when(F.col("field_name") == name, F.col("amount"))).alias(name)
        for name in QUOTE_FIELDS
    ]
    batch_bars = (
        cells.groupBy("ticker", "date", "batch_id")
        .agg(*fields)
        .filter(F.col("close").isNotNull())
    )
    # The benchmark appears in every batch, so deduplicate before joining on ticker to avoid skew.
    latest_bars = first_row_per_group(
        batch_bars, ["ticker", "date"], [F.desc("batch_id")]
    )
    return latest_bars.join(universe, "ticker", "left_semi").select(
        "date", *QUOTE_FIELDS, "ticker"
    )


def request_join_condition(bars: DataFrame, requests: DataFrame) -> list[Column]:
    """Return the condition joining ``bars`` to ``requests`` on ``ticker`` and a date in ``[start_date, end_date)``."""
    return [
        bars.ticker == requests.ticker,
        requests.start_date <= bars.date,
        bars.date < requests.end_date,
    ]


def compute_extract_coverage(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """Report each universe ticker's coverage and status: ``extracted``, ``no_close`` or ``not_returned``."""
    ticker_stats = (
        cells.select("ticker", F.when(has_close(), F.col("date")).alias("day"))
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("day").alias("bars"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    num_bars = F.col("bars")
    return universe.join(ticker_stats, "ticker", "left").select(
        "ticker",
        F.when(num_bars > 0, "extracted")
        .when(num_bars == 0, "no_close")
        .otherwise("not_returned")
        .alias("status"),
        F.coalesce(num_bars, F.lit(0)).alias("row_count"),
        "first_date",
        "last_date",
    )
