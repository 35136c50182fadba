"""Streaming monitors for the raw price feed.

Both are streaming aggregations without a watermark: late rows are never dropped, and Spark's state store
persists the aggregates across restarts. Each batch rewrites only the partitions that contain changed rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.measures import is_finite
from quotemill.functions.times import round_down_to_minutes
from quotemill.operators.layout import period_start
from quotemill.operators.staging import BAR_KEY, clean_prices, rejection_reason
from quotemill.plans.partitions import upsert_rows
from quotemill.sources.store import Store, Transaction
from quotemill.streaming.sink import commit_batches

INGEST_WINDOWS = "ingest_windows"
RESTATEMENT_ALERTS = "restatement_alerts"


def ingest_windows(raw_rows: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Count total, rejected and late rows per ``extracted_at`` window. Null timestamps share a null window."""
    extracted_at = F.col("extracted_at")
    return raw_rows.groupBy(
        round_down_to_minutes(extracted_at, window_minutes).alias("window_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count(rejection_reason()).alias("rejected_rows"),
        F.count_if(F.col("load_date") > extracted_at.cast("date")).alias("late_rows"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    )


def detect_restatements(raw_rows: DataFrame, max_ratio: float = 1.005) -> DataFrame:
    """Return the bars whose highest close across all extracts exceeds ``max_ratio`` times their lowest."""
    close = F.col("close_price")
    ratio = F.col("high_close") / F.col("low_close")
    return (
        clean_prices(raw_rows, drop_blank_tickers=True)
        .filter((close > 0) & is_finite(close))
        .groupBy(*BAR_KEY)
        .agg(F.min(close).alias("low_close"), F.max(close).alias("high_close"))
        .filter(ratio > max_ratio)
        .withColumn("spread", ratio - 1)
    )


def _upsert_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataStreamWriter:
    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        upsert_rows(txn, table, updates_df, keys, partition_expr)

    return commit_batches(
        aggregate_df, store, table, upsert_batch, output_mode="update"
    )


def monitor_ingest(raw_rows: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the running results of ``ingest_windows`` into a stored table."""
    year = F.coalesce(F.year("window_start"), F.lit(0))
    return _upsert_aggregate(
        ingest_windows(raw_rows), store, INGEST_WINDOWS, ["window_start"], year
    )


def alert_on_restatements(raw_rows: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert one alert per restated bar once it exceeds the threshold. A bar's spread never decreases."""
    return _upsert_aggregate(
        detect_restatements(raw_rows),
        store,
        RESTATEMENT_ALERTS,
        BAR_KEY,
        period_start(),
    )
