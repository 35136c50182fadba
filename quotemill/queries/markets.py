"""Sector-level and market-wide reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import backtest, continuity, market, sectors, sketches
from quotemill.analytics.returns import with_returns
from quotemill.operators.dimensions import dim_date
from quotemill.queries.inputs import Inputs


def sector_volatility_top_ten(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the ten most volatile (sector, ticker) pairs, using point-in-time sectors."""
    inputs = Inputs(spark, data_dir)
    return sectors.most_volatile(inputs.fact, inputs.companies, since)


def sector_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity and volatility by sector, year, quarter and month, with subtotals."""
    return sectors.calendar_rollup(Inputs(spark, data_dir).with_sector, dim_date(spark))


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price change and range by sector and weekday, joining the fact table to its dimensions by key."""
    inputs = Inputs(spark, data_dir)
    return sectors.weekday_patterns(inputs.fact, inputs.companies, dim_date(spark))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per sector and day."""
    return sectors.top_movers(Inputs(spark, data_dir).with_sector)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted total return index per sector."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_index(inputs.returns, inputs.companies)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily percentage changes per sector and year."""
    return sketches.change_quantiles(Inputs(spark, data_dir).with_sector)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per day and compute the advance-decline line."""
    return market.market_breadth(Inputs(spark, data_dir).returns)


def liquidity_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers each month by their typical traded value."""
    return market.liquidity_ranks(Inputs(spark, data_dir).usable)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum by computing monthly returns per quintile of past performance."""
    return market.momentum_quintiles(Inputs(spark, data_dir).usable)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in historical returns from using only the current constituents."""
    inputs = Inputs(spark, data_dir)
    return market.survivorship_bias(inputs.returns, inputs.table("universe_symbols"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of priced tickers, flagging holidays and outages."""
    return continuity.trading_calendar(Inputs(spark, data_dir).usable, dim_date(spark))


def member_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an equal-weighted portfolio of point-in-time constituents, returning daily value and turnover."""
    inputs = Inputs(spark, data_dir)
    return backtest.equal_weight_portfolio(
        with_returns(inputs.usable), inputs.table("universe_symbols")
    )
