"""Market-wide reports. Each day or month contains every ticker, so its ranking is distributed across tasks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import dollar_volume
from quotemill.functions.windows import cumulative_frame, unbounded_frame
from quotemill.operators.history import membership_spells
from quotemill.operators.point_in_time import join_spans
from quotemill.operators.ranking import number_rows, quantile_bucket


def _price_month() -> Column:
    return F.trunc("price_date", "month").alias("price_month")


def _median_of_ranked_rows(column: str) -> Column:
    """Build an exact median aggregate. Rows must have ``place`` (row number by ``column``) and ``group_size``."""
    return F.avg(
        F.when(F.abs(2 * F.col("place") - F.col("group_size") - 1) <= 1, F.col(column))
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, unchanged tickers, exact median return and the advance-decline line."""
    return_col = F.col("simple_return")
    ranked = number_rows(
        returns.select("price_date", return_col, "ticker"),
        ["price_date"],
        [return_col, "ticker"],
    )
    net_advances = F.sum(F.col("advancers") - F.col("decliners"))
    return (
        ranked.groupBy("price_date")
        .agg(
            F.count_if(return_col > 0).alias("advancers"),
            F.count_if(return_col < 0).alias("decliners"),
            F.count_if(return_col == 0).alias("unchanged"),
            _median_of_ranked_rows("simple_return").alias("median_return"),
        )
        .withColumn(
            "advance_decline_line",
            net_advances.over(cumulative_frame(Window.orderBy("price_date"))),
        )
    )


def liquidity_ranks(usable_prices: DataFrame) -> DataFrame:
    """Rank tickers per month by median dollar volume, with their decile and share of the monthly total."""
    # Window partitions are small: a ticker has at most 23 prices in a month.
    window = Window.partitionBy("price_month", "ticker").orderBy("value")
    monthly_liquidity = (
        usable_prices.filter(F.col("volume").isNotNull())
        .select(_price_month(), "ticker", dollar_volume().alias("value"))
        .withColumns(
            {
                "place": F.row_number().over(window),
                "group_size": F.count("*").over(unbounded_frame(window)),
            }
        )
        .groupBy("price_month", "ticker")
        .agg(
            _median_of_ranked_rows("value").alias("median_value"),
            F.sum("value").alias("value"),
        )
    )
    ranked = number_rows(
        monthly_liquidity, ["price_month"], [F.desc("median_value"), "ticker"]
    )
    # At most one row per calendar month, so it is safe to broadcast.
    totals = ranked.groupBy("price_month").agg(F.sum("value").alias("month_value"))
    return ranked.join(F.broadcast(totals), "price_month").select(
        "price_month",
        "ticker",
        "median_value",
        "place",
        quantile_bucket(10).alias("decile"),
        F.try_divide("value", "month_value").alias("value_share"),
    )


def momentum_quintiles(usable_prices: DataFrame) -> DataFrame:
    """Compute mean monthly returns by momentum quintile, where momentum is the return from month end t-7 to t-2."""
    ticker_window = Window.partitionBy("ticker").orderBy("month_no")

    def lag_price(months_back: int) -> Column:
        return F.max("price").over(
            ticker_window.rangeBetween(-months_back, -months_back)
        )

    momentum_scores = (
        usable_prices.repartition("ticker")
        .groupBy("ticker", _price_month())
        .agg(F.max_by("adj_close_price", "price_date").alias("price"))
        .withColumn("month_no", F.year("price_month") * 12 + F.month("price_month"))
        .select(
            "price_month",
            "ticker",
            (lag_price(2) / lag_price(7) - 1).alias("score"),
            (F.col("price") / lag_price(1) - 1).alias("outcome"),
        )
        .filter(F.col("score").isNotNull() & F.col("outcome").isNotNull())
    )
    return (
        number_rows(momentum_scores, ["price_month"], ["score", "ticker"])
        .groupBy("price_month", quantile_bucket(5).alias("quintile"))
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("score").alias("mean_score"),
            F.avg("outcome").alias("mean_outcome"),
        )
    )


def survivorship_bias(returns: DataFrame, universe_symbols: DataFrame) -> DataFrame:
    """Compare the mean return of point-in-time constituents with that of current constituents, per month."""
    membership_spans = membership_spells(universe_symbols)
    historical_members = membership_spans.select(
        "ticker",
        F.col("joined_on").alias("first_day"),
        F.coalesce("left_on", F.lit(date.max)).alias("end_day"),
        F.lit(True).alias("then"),
    )
    current_members = membership_spans.filter(F.col("left_on").isNull()).select(
        "ticker", F.lit(True).alias("now")
    )
    returns_in_range = returns.filter(
        F.col("price_date") >= universe_symbols.agg(F.min("list_date")).scalar()
    )
    was_member = F.col("then")
    is_current_member = F.col("now")
    return_col = F.col("simple_return")
    return (
        join_spans(returns_in_range, historical_members)
        .join(current_members, "ticker", "left")
        .groupBy(_price_month())
        .agg(
            F.count(was_member).alias("then_rows"),
            F.count(is_current_member).alias("now_rows"),
            F.avg(F.when(was_member, return_col)).alias("then_return"),
            F.avg(F.when(is_current_member, return_col)).alias("now_return"),
            F.count_distinct(
                F.when(was_member & is_current_member.isNull(), F.col("ticker"))
            ).alias("lost_tickers"),
        )
    )
