"""Sector reports based on point-in-time sector assignments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import is_finite
from quotemill.functions.windows import cumulative_frame
from quotemill.operators.point_in_time import (
    ValidityRule,
    count_versions_by_span,
    join_spans,
    with_sector,
)
from quotemill.operators.ranking import first_row_per_group, top_n_per_group


def most_volatile(
    fact: DataFrame,
    companies: DataFrame,
    since: date,
    top_n: int = 10,
    rule: ValidityRule = ValidityRule.INSTANT,
) -> DataFrame:
    """Return the ``top_n`` (sector, ticker) pairs by volatility of daily percentage change on or after ``since``.

    A fact row counts once per matching company version. Match counts are used as weights, so overlapping versions
    do not fan out the join. A pair with a single observation has null volatility and sorts first, followed by NaN.
    """
    change = F.col("daily_pct_change")
    daily_counts = (
        fact.filter(F.col("price_date") >= since)
        .groupBy("ticker", "price_date", change)
        .count()
    )
    matched = join_spans(
        daily_counts, count_versions_by_span(companies, rule, per=["sector"]), "inner"
    ).withColumns(
        {
            "weight": F.col("count") * F.col("matches"),
            # Shift by the group minimum to avoid catastrophic cancellation in the sums of squares.
            "excess": change
            - F.min(change).over(Window.partitionBy("sector", "ticker")),
        }
    )
    weight, excess = F.col("weight"), F.col("excess")
    sample_size = F.sum(F.when(change.isNotNull(), weight))
    sum_of_squares = (
        F.sum(weight * excess * excess) - F.sum(weight * excess) ** 2 / sample_size
    )
    return (
        matched.groupBy("sector", "ticker")
        .agg(
            (F.sum(weight * change) / sample_size).alias("avg_daily_return"),
            F.sqrt(F.try_divide(F.abs(sum_of_squares), sample_size - 1)).alias(
                "volatility"
            ),
            F.sum(weight).alias("trading_days"),
        )
        .orderBy(F.desc_nulls_first("volatility"), "ticker", "sector")
        .limit(top_n)
    )


def calendar_rollup(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up ``prices_with_sector`` output by sector, year, quarter and month.

    ``depth`` is the number of grouping levels used for a row.
    """
    levels = ["sector", "year", "quarter", "month"]
    dates = calendar.select(F.col("date_key").alias("price_date"), *levels[1:])
    totals = (
        prices.join(dates, "price_date")
        # Partitioning by ticker lets partial aggregation reduce the exact distinct counts before the shuffle.
        .repartition("ticker")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("price_rows"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.avg("daily_pct_change").alias("avg_pct_change"),
            F.stddev_samp("daily_pct_change").alias("volatility"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
    )
    return totals.select("depth", *totals.drop("depth").columns)


def top_movers(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per day and sector from ``prices_with_sector`` output."""
    change = F.col("daily_pct_change")
    group_cols = ["price_date", "sector", "side"]
    movers = prices.withColumn(
        "side", F.when(change > 0, "gainer").when(change < 0, "loser")
    )
    ranked = top_n_per_group(
        movers, group_cols, [F.abs(change).desc(), "ticker"], top_n
    )
    return ranked.filter(change != 0).select(*group_cols, "place", "ticker", change)


def sector_index(
    returns: DataFrame, companies: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted total return index per sector from each day's constituents."""
    cumulative_window = cumulative_frame(
        Window.partitionBy("sector").orderBy("price_date")
    )
    return (
        with_sector(returns, companies)
        .groupBy("sector", "price_date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("simple_return").alias("index_return"),
        )
        .withColumn(
            "index_level",
            base_level * F.product(1 + F.col("index_return")).over(cumulative_window),
        )
    )


def sector_day_totals(prices: DataFrame) -> DataFrame:
    """Aggregate ticker count, advancers, mean change and dollar volume per sector and day.

    ``prices`` is the output of ``prices_with_sector``.
    """
    return prices.groupBy("sector", "price_date").agg(
        F.count("*").alias("ticker_count"),
        F.count_if(F.col("daily_pct_change") > 0).alias("advancers"),
        F.avg("daily_pct_change").alias("avg_pct_change"),
        F.sum("dollar_volume").alias("dollar_volume"),
    )


def weekday_patterns(
    fact: DataFrame, companies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate change and range by sector and weekday, joining the fact table to the company and date dimensions.

    Excludes rows with no matching company, a weekend date, or a non-finite change or range.
    If company versions overlap, each price is deduplicated to the version with the latest ``valid_from``.
    """
    sectors = companies.groupBy("company_key", "valid_from").agg(
        F.max("sector").alias("sector")
    )
    change = F.col("daily_pct_change")
    pct_range = F.try_divide("daily_range", "close_price") * 100
    joined = fact.filter(is_finite(change) & is_finite(pct_range)).join(
        sectors, "company_key"
    )
    return (
        first_row_per_group(joined, ["ticker", "price_date"], [F.desc("valid_from")])
        .join(calendar.filter("is_weekday"), F.col("price_date") == F.col("date_key"))
        .groupBy("sector", "day_of_week", "day_name")
        .agg(
            F.count("*").alias("price_rows"),
            F.avg(change).alias("avg_pct_change"),
            F.avg((change > 0).cast("int")).alias("share_rising"),
            F.avg(pct_range).alias("avg_pct_range"),
        )
    )
