"""Clean and deduplicate the append-only raw table to one bar per ticker and trading day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.names import normalize_ticker
from quotemill.operators.ranking import first_row_per_group
from quotemill.schemas import PRICE_FIELDS, conform_to_schema
from quotemill.scratch import materialize

STAGING_VIEW = "stage_prices"

BAR_KEY = ["ticker", "price_date"]
PRICE_COLUMNS = [f"{field}_price" for field in PRICE_FIELDS]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]
LINEAGE = ["source_extracted_at", "warehouse_loaded_date", "source_file_path"]
STAGED_COLUMNS = ["price_date", "ticker", *BAR_VALUES, *LINEAGE]

# Deduplication keeps the record that sorts highest by these columns, with nulls sorting highest. The latest
# extract and load take precedence; the other columns are only tie-breakers that make the result deterministic.
PRECEDENCE = [
    *LINEAGE,
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "adj_close_price",
    "volume",
]


def highest_precedence_first() -> list[Column]:
    return [F.desc_nulls_first(column) for column in PRECEDENCE]


def lowest_precedence_first() -> list[Column]:
    return [F.asc_nulls_last(column) for column in PRECEDENCE]


def precedence_struct() -> Column:
    """Pack a record's columns into a struct that sorts by precedence, for use with ``max``."""
    return F.struct(
        *[
            field
            for column in PRECEDENCE
            for field in (F.isnull(column).alias(f"no_{column}"), column)
        ]
    )


def _rejection_conditions() -> dict[str, Column]:
    return {
        "null_close": F.col("close").isNull(),
        "null_ticker": F.col("ticker").isNull(),
        "empty_ticker": F.col("ticker") == "",
        "null_date": F.col("date").isNull(),
    }


def rejection_reason() -> Column:
    """Return the first reason staging rejects a raw row, or null if the row is accepted."""
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in _rejection_conditions().items()
        ]
    )


def clean_prices(raw: DataFrame, drop_blank_tickers: bool = False) -> DataFrame:
    """Drop rejected raw rows, normalize tickers and rename columns. Duplicates are kept.

    The empty-ticker check runs before trimming, so a ticker containing only spaces is kept as ``''`` unless
    ``drop_blank_tickers`` is set.
    """
    accepted = conform_to_schema(raw, "raw_prices")
    for condition in _rejection_conditions().values():
        accepted = accepted.filter(~condition)
    cleaned = accepted.select(
        F.col("date").alias("price_date"),
        normalize_ticker(F.col("ticker")).alias("ticker"),
        *[F.col(field).alias(f"{field}_price") for field in PRICE_FIELDS],
        "volume",
        F.col("extracted_at").alias("source_extracted_at"),
        F.col("load_date").alias("warehouse_loaded_date"),
        F.col("source_file").alias("source_file_path"),
    )
    return cleaned.filter(F.col("ticker") != "") if drop_blank_tickers else cleaned


def deduplicate_bars(cleaned: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the highest-precedence record for each bar, breaking ties by ``tie_breakers`` in ascending order."""
    return first_row_per_group(
        cleaned, BAR_KEY, [*highest_precedence_first(), *tie_breakers]
    )


def deduplicate_hot_tickers(cleaned: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Apply ``deduplicate_bars`` only to tickers with more than ``max_rows`` rows, such as a benchmark.

    This removes skew on the bar key, so the remaining deduplication can reuse another step's shuffle.
    """
    counts = cleaned.groupBy("ticker").count()
    hot_tickers = materialize(
        counts.filter(F.col("count") > max_rows).select("ticker"), "crowded-tickers"
    )
    if hot_tickers.isEmpty():
        return cleaned
    deduplicated = deduplicate_bars(cleaned.join(hot_tickers, "ticker", "left_semi"))
    return (
        cleaned.join(hot_tickers, "ticker", "left_anti")
        .union(deduplicated)
        .select(*cleaned.columns)
    )


def stage_prices(raw: DataFrame, drop_blank_tickers: bool = False) -> DataFrame:
    """Clean raw prices and keep the latest record for each ticker and trading day."""
    return deduplicate_bars(clean_prices(raw, drop_blank_tickers))


def get_staged_bar_keys(raw: DataFrame) -> DataFrame:
    """Return the bar keys of ``stage_prices`` without the cost of ranking duplicates."""
    return clean_prices(raw).select(*BAR_KEY).distinct()


def get_staged_tickers(raw: DataFrame) -> DataFrame:
    """Return the distinct tickers of ``stage_prices`` without the cost of ranking duplicates."""
    return clean_prices(raw).select("ticker").distinct()


def register_staging_view(staged: DataFrame) -> DataFrame:
    """Register staged prices as a temporary view for downstream models and ``spark.sql``, and return them."""
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged
