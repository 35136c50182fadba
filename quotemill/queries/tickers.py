"""Per-ticker time series queries: continuity, returns, trends and risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import continuity, repairs, returns, risk, trends
from quotemill.operators.extraction import get_current_universe
from quotemill.queries.inputs import RUN_DATE, Inputs


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each ticker's history as date ranges to refetch."""
    return continuity.missing_days(Inputs(spark, data_dir).usable)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale prices: five or more consecutive rows in which a ticker's close is unchanged."""
    return continuity.stale_runs(Inputs(spark, data_dir).usable)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price and how far it lags the market's latest trading day."""
    return continuity.latest_prices(Inputs(spark, data_dir).usable)


def prices_forward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete weekday series per ticker, forward-filling the close over holidays and trading halts."""
    return continuity.forward_fill(Inputs(spark, data_dir).usable)


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits, dividends and inconsistent adjustments from the adjusted closes."""
    return continuity.adjustment_events(Inputs(spark, data_dir).usable)


def refetch_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Plan the vendor requests needed to fill gaps, replace stale prices and update every ticker in the universe."""
    inputs = Inputs(spark, data_dir)
    return repairs.refetch_plan(
        inputs.usable,
        get_current_universe(inputs.table("universe_symbols"), run_date),
        run_date,
    )


def unit_error_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars quoted 10x or 100x too high, with their corrected prices."""
    return repairs.unit_error_repairs(Inputs(spark, data_dir).usable)


def rebased_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust full bars for splits and dividends, removing discontinuities between older and newer extracts."""
    inputs = Inputs(spark, data_dir)
    return repairs.rebased_bars(inputs.usable, inputs.cleaned)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns, adjusted for splits and dividends."""
    return Inputs(spark, data_dir).returns


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into weekly, monthly and quarterly bars."""
    return returns.period_bars(Inputs(spark, data_dir).usable)


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-day and 200-day moving averages and their crossovers."""
    return trends.moving_averages(Inputs(spark, data_dir).usable)


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 52-week highs and lows, and flag the days that set new ones."""
    return trends.highs_and_lows(Inputs(spark, data_dir).usable)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker traded at least three times its baseline volume."""
    return trends.volume_spikes(Inputs(spark, data_dir).usable)


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and their convergence/divergence (MACD) signal."""
    return trends.exponential_trend(Inputs(spark, data_dir).usable)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI)."""
    return trends.relative_strength(Inputs(spark, data_dir).usable)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility over rolling one-month and three-month windows."""
    return risk.rolling_volatility(Inputs(spark, data_dir).returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery."""
    return risk.max_drawdown(Inputs(spark, data_dir).usable)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall at 95% confidence, per ticker and year."""
    return risk.value_at_risk(Inputs(spark, data_dir).returns)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta and R-squared (the share of its variance explained by the market)."""
    return risk.market_beta(Inputs(spark, data_dir).returns)
