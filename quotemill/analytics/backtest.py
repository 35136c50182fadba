"""Backtest of a portfolio that holds the point-in-time universe.

Each constituent list starts a rebalance *period* of trading days, during which no trades are made. Only per-ticker
windows run over price rows; portfolio-wide windows have one row per day or per list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.names import symbol_to_ticker
from quotemill.functions.windows import prior_rows_frame, cumulative_frame
from quotemill.scratch import materialize


def _trading_days(returns: DataFrame, universe_symbols: DataFrame) -> DataFrame:
    """Return each trading day after the first list, with the latest prior ``list_date`` and its ``period_no``."""
    list_dates = universe_symbols.agg(F.collect_set("list_date")).scalar()
    return (
        returns.select("price_date")
        .distinct()
        .withColumn("list_dates", list_dates)
        .withColumn(
            "list_date",
            F.array_max(F.filter("list_dates", lambda day: day < F.col("price_date"))),
        )
        .drop("list_dates")
        .dropna()
        .withColumn("period_no", F.dense_rank().over(Window.orderBy("list_date")))
    )


def _period_holdings(
    prices: DataFrame, universe_symbols: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each period's constituents that have a price on or before its list date."""
    return (
        universe_symbols.select(
            "list_date", symbol_to_ticker(F.col("symbol")).alias("ticker")
        )
        .distinct()
        .join(
            prices.groupBy("ticker").agg(F.min("price_date").alias("first_date")),
            "ticker",
        )
        .filter(F.col("first_date") <= F.col("list_date"))
        .join(
            F.broadcast(days.select("list_date", "period_no").distinct()), "list_date"
        )
        .select("period_no", "ticker")
    )


def _daily_holding_gains(
    returns: DataFrame, holdings: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute each holding's daily gain per unit invested at the start of the period."""
    prior_rows_window = prior_rows_frame(
        Window.partitionBy("period_no", "ticker").orderBy("price_date")
    )
    prior_growth = F.exp(F.zeroifnull(F.sum("log_return").over(prior_rows_window)))
    positions = returns.join(F.broadcast(days), "price_date").join(
        holdings, ["period_no", "ticker"]
    )
    return positions.select(
        "period_no",
        "ticker",
        "price_date",
        (prior_growth * F.col("simple_return")).alias("gain"),
    )


def _rebalance_periods(
    holdings: DataFrame, gains: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute each period's ``holding_count``, ``start_value`` per unit of capital, and opening rebalance turnover."""
    end_values = holdings.unionByName(gains, allowMissingColumns=True).groupBy(
        "period_no", "ticker"
    )
    end_values = materialize(
        end_values.agg((1 + F.zeroifnull(F.sum("gain"))).alias("worth")), "holdings"
    )
    totals = end_values.groupBy("period_no").agg(
        F.count("*").alias("holding_count"), F.sum("worth").alias("total")
    )

    # Turnover is one minus the portfolio weight retained across the rebalance.
    ticker_window = Window.partitionBy("ticker").orderBy("period_no")
    period_window = Window.orderBy("period_no")
    retained_weights = (
        end_values.join(F.broadcast(totals), "period_no")
        .withColumn(
            "old_share", F.lag(F.try_divide("worth", "total")).over(ticker_window)
        )
        .withColumn(
            "was_held", F.lag("period_no").over(ticker_window) == F.col("period_no") - 1
        )
        .filter("was_held")
        .groupBy("period_no")
        .agg(F.sum(F.least("old_share", 1 / F.col("holding_count"))).alias("kept"))
    )
    stays_in_cash = F.isnull("total") & F.isnull(F.lag("total").over(period_window))
    log_growth = F.log(F.col("total") / F.col("holding_count"))
    return (
        days.select("period_no")
        .distinct()
        .join(totals, "period_no", "left")
        .join(retained_weights, "period_no", "left")
        .select(
            "period_no",
            F.zeroifnull("holding_count").alias("holding_count"),
            F.exp(
                F.zeroifnull(F.sum(log_growth).over(prior_rows_frame(period_window)))
            ).alias("start_value"),
            F.when(stays_in_cash, 0.0)
            .otherwise(F.greatest(1 - F.zeroifnull("kept"), F.lit(0.0)))
            .alias("turnover"),
        )
    )


def equal_weight_portfolio(
    prices: DataFrame, universe_symbols: DataFrame, capital: float = 100.0
) -> DataFrame:
    """Compute the daily value and turnover of ``capital`` rebalanced to equal weights on each new constituent list.

    ``prices`` must be usable prices passed through ``with_returns``. A holding without a return keeps its value, and
    the portfolio is held in cash when a list has no priced constituent. Transaction costs are ignored.
    """
    prices = materialize(
        prices.select("ticker", "price_date", "simple_return", "log_return"), "returns"
    )
    returns = prices.filter(F.col("simple_return").isNotNull())
    days = materialize(_trading_days(returns, universe_symbols), "days")
    holdings = materialize(_period_holdings(prices, universe_symbols, days), "holdings")
    gains = materialize(_daily_holding_gains(returns, holdings, days), "gains")

    period_window = Window.partitionBy("period_no").orderBy("price_date")
    growth = 1 + F.zeroifnull(
        F.try_divide(
            F.sum("gain").over(cumulative_frame(period_window)), "holding_count"
        )
    )
    return (
        days.join(
            gains.groupBy("price_date").agg(F.sum("gain").alias("gain")),
            "price_date",
            "left",
        )
        .join(_rebalance_periods(holdings, gains, days), "period_no")
        .select(
            "price_date",
            "list_date",
            "holding_count",
            (capital * F.col("start_value") * growth).alias("portfolio_value"),
            F.when(F.row_number().over(period_window) == 1, F.col("turnover"))
            .otherwise(0.0)
            .alias("turnover"),
        )
    )
