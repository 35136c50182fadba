"""Storage layout of the price tables: partitioned by period, clustered by date and then ticker.

Updates rewrite only the affected periods. Reads prune partitions, then skip files and row groups using Parquet
statistics. A period is a quarter: one dividend restates years of adjusted closes, so finer partitions would
mostly be rewritten together and only produce smaller files.

The merged prices are read only in whole periods, and are clustered by ticker and then date instead. A ticker's
consecutive bars have similar prices and mostly the same lineage, so they compress far better stored together.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = "period"
CLUSTER_ORDER = [PERIOD, "price_date", "ticker"]
SERIES_ORDER = [PERIOD, "ticker", "price_date"]


def period_start() -> Column:
    """Return the first day of the period (quarter) that contains ``price_date``."""
    return F.trunc("price_date", "quarter")


def repartition_by_date(prices: DataFrame) -> DataFrame:
    """Range-partition by date and ticker. A skewed date is split across several tasks."""
    return prices.repartitionByRange("price_date", "ticker")


def repartition_by_series(prices: DataFrame) -> DataFrame:
    """Add ``PERIOD`` and range-partition by ``SERIES_ORDER``. A skewed ticker is split across several tasks."""
    return prices.withColumn(PERIOD, period_start()).repartitionByRange(*SERIES_ORDER)


def sort_for_write(prices: DataFrame) -> DataFrame:
    """Add ``PERIOD`` and sort already range-partitioned prices for a partitioned write, without another shuffle."""
    return prices.withColumn(PERIOD, period_start()).sortWithinPartitions(
        *CLUSTER_ORDER
    )


def cluster_prices(prices: DataFrame) -> DataFrame:
    """Range-partition and sort ``prices`` for a write partitioned by ``PERIOD``."""
    return sort_for_write(repartition_by_date(prices))


def get_affected_periods(df: DataFrame, period_col: Column | None = None) -> list[str]:
    """Collect the distinct period names, derived from ``price_date`` by default. There are only a few per year."""
    periods = df.select(
        (period_start() if period_col is None else period_col).alias(PERIOD)
    ).distinct()
    return sorted(
        row[PERIOD] for row in periods.select(F.col(PERIOD).cast("string")).collect()
    )


def periods_between(
    periods: Iterable[str], first_date: date, last_date: date
) -> list[str]:
    """Return the ``periods`` that overlap the inclusive range from ``first_date`` to ``last_date``."""
    first_period = date(
        first_date.year, first_date.month - (first_date.month - 1) % 3, 1
    )
    return [
        period
        for period in periods
        if first_period.isoformat() <= period <= last_date.isoformat()
    ]
