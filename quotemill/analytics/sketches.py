"""Approximate reports from mergeable sketches. Each task shuffles a few kilobytes per group instead of its rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import cumulative_frame
from quotemill.operators.staging import BAR_KEY, clean_prices

# 2 ** 15 registers give a standard error of about 0.6 percent.
_REGISTER_BITS = 15
# The relative rank error of an approximate quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _clean_with_load_month(raw: DataFrame) -> DataFrame:
    return clean_prices(raw).withColumn(
        "load_month", F.trunc("warehouse_loaded_date", "month")
    )


def cardinality_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of tickers and bars for each load month."""
    # Hash the ticker because the sketch ignores empty strings.
    return (
        _clean_with_load_month(raw)
        .groupBy("load_month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _REGISTER_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _REGISTER_BITS).alias("bars"),
        )
    )


def cardinality_estimates(sketches: DataFrame) -> DataFrame:
    """Merge each month's sketches to estimate distinct tickers and bars per month, and cumulative distinct bars."""
    monthly_sketches = sketches.groupBy("load_month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("tickers").alias("tickers"),
        F.hll_union_agg("bars").alias("bars"),
    )
    cumulative_bars = F.hll_union_agg("bars").over(
        cumulative_frame(Window.orderBy("load_month"))
    )
    return monthly_sketches.select(
        "load_month",
        "row_count",
        F.hll_sketch_estimate("tickers").alias("ticker_estimate"),
        F.hll_sketch_estimate("bars").alias("bar_estimate"),
        F.hll_sketch_estimate(cumulative_bars).alias("bars_so_far_estimate"),
    )


def change_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of daily percentage change per sector and year from ``prices_with_sector`` output."""
    estimates = F.percentile_approx(
        "daily_pct_change", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        prices.groupBy("sector", F.year("price_date").alias("year"))
        .agg(F.count("*").alias("price_rows"), estimates.alias("estimates"))
        .select(
            "sector",
            "year",
            "price_rows",
            F.explode(percentile_map).alias("percentile_no", "estimate"),
        )
        .select("sector", "year", "percentile_no", "price_rows", "estimate")
    )


def heavy_hitter_tickers(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least ``min_share`` of a load month's rows. May include some just below the threshold."""
    # Tracking this many items keeps the count error under 4 percent of min_share, which the cutoff allows for.
    max_items_tracked = math.ceil(100 / min_share)
    cutoff = 0.95 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("ticker"),
        F.lit(math.ceil(2 / cutoff)),
        F.lit(max_items_tracked),
    )
    return (
        _clean_with_load_month(raw)
        .groupBy("load_month")
        .agg(F.count("*").alias("month_rows"), top_k.alias("top"))
        .select(
            "load_month", "month_rows", F.inline("top").alias("ticker", "row_estimate")
        )
        .filter(F.col("row_estimate") >= cutoff * F.col("month_rows"))
        .select("load_month", "ticker", "month_rows", "row_estimate")
    )
