"""Daily returns for the risk reports and models, and bars resampled to longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.measures import dollar_volume
from quotemill.functions.windows import lag_by_ticker

# A price below 0.25x or above 4x the previous price is treated as a data error.
PLAUSIBLE_RATIOS = (0.25, 4.0)

# Minimum number of returns (about one quarter) for a ticker's statistics to be meaningful.
MIN_RETURNS = 60


def with_returns(usable_prices: DataFrame) -> DataFrame:
    """Add the ``daily_returns`` columns to every row. Unavailable or implausible returns are null."""
    price = F.col("adj_close_price")
    ratio = F.col("ratio")
    valid_ratio = F.when(ratio.between(*PLAUSIBLE_RATIOS), ratio)
    return (
        usable_prices.withColumns(
            {
                "previous_date": lag_by_ticker("price_date"),
                "ratio": price / lag_by_ticker(price),
            }
        )
        .withColumns(
            {"simple_return": valid_ratio - 1, "log_return": F.log(valid_ratio)}
        )
        .drop("ratio")
    )


def daily_returns(usable_prices: DataFrame) -> DataFrame:
    """Compute adjusted close returns relative to the ticker's previous row, as fractions."""
    returns = with_returns(usable_prices).filter(F.col("simple_return").isNotNull())
    return returns.select(
        "ticker", "price_date", "previous_date", "simple_return", "log_return"
    )


def period_bars(
    usable_prices: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Resample each ticker's unadjusted bars to every grain in a single shuffle. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("price_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        usable_prices.repartition("ticker")
        .withColumn("value", dollar_volume())
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.min_by("open_price", "price_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "price_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.try_divide(F.sum("value"), F.sum("volume").cast("double")).alias(
                "weighted_close"
            ),
            F.count("*").alias("trading_days"),
        )
    )
