"""The daily price fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import measures
from quotemill.functions.keys import price_key
from quotemill.operators.layout import (
    PERIOD,
    cluster_prices,
    sort_for_write,
    repartition_by_date,
)
from quotemill.operators.point_in_time import (
    join_overlapping_spans,
    join_spans,
    look_up_as_of,
    build_version_spans,
    with_sector,
)
from quotemill.operators.staging import BAR_VALUES
from quotemill.scratch import fits_broadcast

FACT_COLUMNS = [
    "price_key",
    "company_key",
    "price_date",
    "ticker",
    *BAR_VALUES,
    "daily_change",
    "daily_pct_change",
    "daily_range",
    "dollar_volume",
    "source_extracted_at",
    "warehouse_loaded_date",
]


def join_company_versions(
    staged: DataFrame, companies: DataFrame, extend_first_version: bool = False
) -> DataFrame:
    """Join each staged price to every company version valid on its date, adding ``company_key`` and ``sector``.

    Unmatched prices get nulls in both columns. Overlapping versions duplicate the price, which the uniqueness
    test on ``price_key`` then reports. History starts at the first snapshot, so older prices have no version
    unless ``extend_first_version`` is set; ``backfilled`` flags the rows matched only through that extension.
    """
    spans = build_version_spans(companies, extend_first=extend_first_version)
    spans = spans.select(
        "ticker", "first_day", "end_day", "company_key", "sector", "valid_from"
    )
    is_backfilled = F.coalesce(
        F.col("price_date") < F.col("valid_from").cast("date"), F.lit(False)
    )
    return (
        join_overlapping_spans(staged, spans)
        .withColumn("backfilled", is_backfilled)
        .drop("valid_from")
    )


def join_versions_and_cluster(
    prices: DataFrame,
    companies: DataFrame,
    extend_first_version: bool = False,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``company_key`` as in ``join_company_versions`` and cluster the result with minimal shuffling.

    If the versions are small enough to broadcast, they are joined after the only shuffle, keeping company keys out
    of it. If ``prices`` has duplicate bars, ``choose`` can deduplicate them once they are in the same partition.
    """
    spans = build_version_spans(companies, extend_first=extend_first_version)
    spans = spans.select("ticker", "first_day", "end_day", "company_key")
    if fits_broadcast(spans):
        return sort_for_write(
            join_spans(choose(repartition_by_date(prices)), F.broadcast(spans))
        )
    return cluster_prices(
        join_overlapping_spans(choose(prices.repartition("ticker")), spans)
    )


def join_latest_version(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_key`` without duplicating prices. If versions overlap, use the one with the latest start."""
    return look_up_as_of(staged, companies, "company_key", "company_key")


def to_fact_rows(keyed_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert staged prices with a ``company_key`` column to fact rows, adding ``price_key`` and derived measures."""
    derived_columns = {
        "price_key": price_key(F.col("ticker"), F.col("price_date")),
        "daily_change": measures.daily_change(),
        "daily_pct_change": measures.daily_pct_change(),
        "daily_range": measures.daily_range(),
        "dollar_volume": measures.dollar_volume(),
    }
    return keyed_prices.withColumns(derived_columns).select(
        *FACT_COLUMNS, *extra_columns
    )


def build_clustered_fact(keyed_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Build fact rows clustered for a write partitioned by ``PERIOD``.

    Clustering comes first: it reads its input twice, and the derived columns would double its shuffle size.
    """
    return to_fact_rows(cluster_prices(keyed_prices), *extra_columns, PERIOD)


def build_daily_fact(
    staged: DataFrame, companies: DataFrame, extend_first_version: bool = False
) -> DataFrame:
    """Build the daily price fact table from staged prices joined to their company versions."""
    return to_fact_rows(join_company_versions(staged, companies, extend_first_version))


def prices_with_sector(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per usable price, with its point-in-time sector and the measures used by sector reports."""
    return with_sector(prices, companies).select(
        "ticker",
        "price_date",
        "sector",
        "close_price",
        measures.daily_pct_change().alias("daily_pct_change"),
        measures.dollar_volume().alias("dollar_volume"),
    )
