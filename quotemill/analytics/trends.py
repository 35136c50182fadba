"""Technical indicators over each ticker's valid prices. Missing days are skipped, not filled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import median_of_sorted
from quotemill.functions.windows import (
    prior_rows_frame,
    by_ticker,
    decayed_sum,
    preceding_aggregate,
    lag_by_ticker,
    trailing_mean,
)
from quotemill.operators.skew import repartition_by_ticker

# Relative tolerance for treating averages as equal, so rounding error cannot cause a crossover in a flat series.
_CROSSING_TOLERANCE = 1e-9


def moving_averages(
    prices: DataFrame, short_window: int = 50, long_window: int = 200
) -> DataFrame:
    """Compute short and long moving averages of the adjusted close and flag their crossovers."""
    averages = {
        f"average_{size}": trailing_mean("adj_close_price", size)
        for size in (short_window, long_window)
    }
    short_avg, long_avg = (F.col(name) for name in averages)
    is_above = short_avg - long_avg > _CROSSING_TOLERANCE * long_avg
    crossover = F.when(
        is_above != lag_by_ticker(is_above), F.when(is_above, "up").otherwise("down")
    )
    return prices.withColumns(averages).select(
        "ticker", "price_date", *averages, crossover.alias("crossing")
    )


def _with_prior_high_low(prices: DataFrame, window_days: int) -> DataFrame:
    """Return each row's ``price`` with its ``high`` and ``low`` over the preceding ``window_days`` calendar days.

    Spark rescans a sliding frame for every row, so this uses two running min/max passes instead (van Herk, 1992).
    With dates split into blocks of ``window_days``, a frame is a prefix of the row's block plus a suffix of the
    previous block. Each row is therefore copied to the same offset in the next block, flagged by ``is_echo``.
    """
    day = F.unix_date("price_date")
    price = F.col("price")
    is_copy = F.col("is_echo")
    exploded = (
        prices.repartition("ticker")
        .select("ticker", "price_date", F.col("adj_close_price").alias("price"))
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "block": F.floor(day / window_days) + is_copy.cast("int"),
                "offset": F.pmod(day, window_days),
            }
        )
    )
    block_window = Window.partitionBy("ticker", "block")
    suffix_frame = prior_rows_frame(
        block_window.orderBy(F.desc("offset"), F.desc("is_echo"))
    )
    prefix_frame = prior_rows_frame(block_window.orderBy("offset"))
    copied = F.when(is_copy, price)
    return (
        exploded.withColumns(
            {
                "high": F.max(copied).over(suffix_frame),
                "low": F.min(copied).over(suffix_frame),
            }
        )
        .filter(~is_copy)
        .withColumns(
            {
                "high": F.greatest("high", F.max(price).over(prefix_frame)),
                "low": F.least("low", F.min(price).over(prefix_frame)),
            }
        )
    )


def highs_and_lows(prices: DataFrame, window_days: int = 364) -> DataFrame:
    """Compute the rolling high and low of the adjusted close over ``window_days`` calendar days and flag new ones."""
    price = F.col("price")
    return _with_prior_high_low(prices, window_days).select(
        "ticker",
        "price_date",
        F.greatest(price, "high").alias("year_high"),
        F.least(price, "low").alias("year_low"),
        F.coalesce(price > F.col("high"), F.lit(False)).alias("is_new_high"),
        F.coalesce(price < F.col("low"), F.lit(False)).alias("is_new_low"),
    )


def volume_spikes(
    prices: DataFrame, window_size: int = 20, min_ratio: float = 3.0
) -> DataFrame:
    """Find days with at least ``min_ratio`` times the median volume of the ticker's preceding ``window_size`` rows."""
    volume = F.col("shares")
    median_volume = F.col("usual_volume")
    return (
        prices.filter(F.col("volume").isNotNull())
        .withColumn("shares", F.col("volume").cast("double"))
        .withColumn(
            "earlier",
            F.sort_array(preceding_aggregate(F.collect_list(volume), window_size)),
        )
        .withColumn("usual_volume", median_of_sorted(F.col("earlier")))
        .filter((median_volume > 0) & (volume >= min_ratio * median_volume))
        .select(
            "ticker",
            "price_date",
            "volume",
            median_volume,
            (volume / median_volume).alias("volume_ratio"),
        )
    )


def _change(column: str) -> Column:
    return F.coalesce(F.col(column) - lag_by_ticker(column), F.lit(0.0))


def _with_changes(prices: DataFrame) -> DataFrame:
    partitioned = repartition_by_ticker(prices)
    return partitioned.withColumns(
        {
            "row_no": F.row_number().over(by_ticker()),
            "change": _change("adj_close_price"),
        }
    )


def _deviation_from_ema(span: int) -> Column:
    """Compute a series minus its exponential moving average (EMA) from the ``change`` column.

    Uses the recurrence ``deviation[n] = decay * (deviation[n - 1] + change[n])``. Working with differences keeps
    the result exactly zero for a flat series.
    """
    decay = 1 - 2 / (span + 1)
    return decay * decayed_sum(F.col("change"), F.col("row_no"), decay)


def exponential_trend(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the adjusted close, their difference (MACD) and the MACD signal line."""
    price = F.col("adj_close_price")
    return (
        _with_changes(prices)
        .withColumns(
            {
                "over_fast": _deviation_from_ema(fast),
                "over_slow": _deviation_from_ema(slow),
            }
        )
        .withColumn("macd", F.col("over_slow") - F.col("over_fast"))
        .withColumn("change", _change("macd"))
        .select(
            "ticker",
            "price_date",
            (price - F.col("over_fast")).alias(f"ema_{fast}"),
            (price - F.col("over_slow")).alias(f"ema_{slow}"),
            "macd",
            (F.col("macd") - _deviation_from_ema(signal)).alias("macd_signal"),
        )
    )


def relative_strength(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), starting once ``period`` price changes are available."""
    # The initial changes seed a simple average, so they share the same position and therefore the same weight.
    position = F.greatest(F.col("row_no") - period, F.lit(1))
    gain_loss = {
        "gain": F.greatest("change", F.lit(0.0)),
        "loss": F.greatest(-F.col("change"), F.lit(0.0)),
    }
    gain_share = F.try_divide("gain", F.col("gain") + F.col("loss"))
    return (
        _with_changes(prices)
        .withColumns(
            {
                name: decayed_sum(column, position, 1 - 1 / period)
                for name, column in gain_loss.items()
            }
        )
        .filter(F.col("row_no") > period)
        .select(
            "ticker",
            "price_date",
            (100 * F.coalesce(gain_share, F.lit(0.5))).alias("strength"),
        )
    )
