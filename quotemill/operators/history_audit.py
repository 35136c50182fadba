"""Audit each company's version history for gaps and overlaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import prior_rows_frame


def _with_max_prior_valid_to(versions: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum ``valid_to`` over the ticker's preceding versions.

    It is computed within each start day and then across days, so no window partition holds all of a ticker's versions.
    """
    across_days = prior_rows_frame(Window.partitionBy("ticker").orderBy("start_day"))
    within_day = prior_rows_frame(
        Window.partitionBy("ticker", "start_day").orderBy("valid_from", "valid_to")
    )
    versions = versions.withColumn("start_day", F.col("valid_from").cast("date"))
    prior_days_max = (
        versions.groupBy("ticker", "start_day")
        .agg(F.max("valid_to").alias("day_reach"))
        .select(
            "ticker",
            "start_day",
            F.max("day_reach").over(across_days).alias("earlier_reach"),
        )
    )
    max_prior_end = F.greatest("earlier_reach", F.max("valid_to").over(within_day))
    return versions.join(prior_days_max, ["ticker", "start_day"]).withColumn(
        "reach", max_prior_end
    )


def _count_copies(count_first: Column, count_duplicates: Column) -> Column:
    return F.sum(
        F.when(count_first, 1).otherwise(0)
        + F.when(count_duplicates, F.col("copies") - 1).otherwise(0)
    )


def audit_history(companies: DataFrame) -> DataFrame:
    """Count each ticker's versions, current versions, overlaps, gaps and versions with an empty date range.

    A ticker has ``passed`` if it has exactly one current version and no overlap.
    """
    versions = companies.groupBy("ticker", "valid_from", "valid_to").agg(
        F.count("*").alias("copies"), F.count_if("is_current").alias("current_copies")
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    max_prior_end = F.col("reach")
    # For a duplicate, the preceding versions include its own first occurrence.
    max_end = F.greatest(max_prior_end, end)
    covers_no_days = end.cast("date") <= start.cast("date")
    return (
        _with_max_prior_valid_to(versions)
        .groupBy("ticker")
        .agg(
            F.sum("copies").alias("version_count"),
            F.sum("current_copies").alias("current_count"),
            _count_copies(start < max_prior_end, start < max_end).alias(
                "overlap_count"
            ),
            _count_copies(start > max_prior_end, start > max_end).alias("gap_count"),
            _count_copies(covers_no_days, covers_no_days).alias("dayless_count"),
        )
        .withColumn(
            "passed", (F.col("current_count") == 1) & (F.col("overlap_count") == 0)
        )
    )
