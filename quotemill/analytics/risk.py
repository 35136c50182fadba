"""Risk metrics per ticker: volatility, drawdown, tail losses and market exposure."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.returns import MIN_RETURNS
from quotemill.functions.measures import TRADING_DAYS_PER_YEAR, correlation
from quotemill.functions.windows import (
    by_ticker,
    cumulative_frame,
    trailing_stddev,
    unbounded_frame,
)


def rolling_volatility(
    returns: DataFrame, window_sizes: tuple[int, ...] = (21, 63)
) -> DataFrame:
    """Compute the annualised standard deviation of log returns for each trailing window size, in rows."""
    annual_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    columns = [
        (trailing_stddev("log_return", n) * annual_factor).alias(f"volatility_{n}")
        for n in window_sizes
    ]
    return returns.select("ticker", "price_date", *columns)


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown of the adjusted close, with its peak, trough and recovery dates."""
    day, price, peak, trough = (
        F.col(name) for name in ("price_date", "adj_close_price", "peak", "worst")
    )
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown = F.struct((price / peak - 1).alias("change"), day.alias("day"), peak)
    has_drawdown = trough["change"] < 0
    return (
        prices.withColumn("peak", F.max(price).over(cumulative_frame(by_ticker())))
        .withColumn("worst", F.min(drawdown).over(unbounded_frame(by_ticker())))
        .groupBy("ticker")
        .agg(
            F.abs(F.min(trough["change"])).alias("max_drawdown"),
            F.max(
                F.when(
                    has_drawdown & (day < trough["day"]) & (price == trough["peak"]),
                    day,
                )
            ).alias("peak_date"),
            F.min(F.when(has_drawdown, trough["day"])).alias("trough_date"),
            F.min(
                F.when(
                    has_drawdown & (day > trough["day"]) & (price >= trough["peak"]),
                    day,
                )
            ).alias("recovery_date"),
        )
    )


def value_at_risk(returns: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute historical VaR and expected shortfall per ticker and year from the worst ``1 / tail_divisor`` of days."""
    rank_window = Window.partitionBy("ticker", "year").orderBy("simple_return")
    min_tail_loss = -F.max("simple_return")
    return (
        returns.withColumn("year", F.year("price_date"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("return_count", F.count("*").over(unbounded_frame(rank_window)))
        .filter(F.col("return_count") >= MIN_RETURNS)
        .filter(F.col("place") <= F.ceil(F.col("return_count") / tail_divisor))
        .groupBy("ticker", "year", "return_count")
        .agg(
            min_tail_loss.alias("value_at_risk"),
            # Floating-point rounding can put the mean of identical losses just below the VaR.
            F.greatest(-F.avg("simple_return"), min_tail_loss).alias(
                "expected_shortfall"
            ),
        )
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def market_beta(returns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each ticker's daily return on the equal-weighted market return."""
    # At most one row per calendar day, so it is safe to broadcast.
    market_returns = returns.groupBy("price_date").agg(
        F.avg("simple_return").alias("market")
    )
    market_varies = _varies("market")
    r_squared = F.least(correlation("simple_return", "market") ** 2, F.lit(1.0))
    return (
        returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_count"),
            F.when(market_varies, F.regr_slope("simple_return", "market")).alias(
                "beta"
            ),
            F.when(market_varies, F.regr_intercept("simple_return", "market")).alias(
                "alpha"
            ),
            F.when(market_varies & _varies("simple_return"), r_squared).alias(
                "r_squared"
            ),
        )
        .filter(F.col("return_count") >= MIN_RETURNS)
    )
