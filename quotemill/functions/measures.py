"""Daily bar measures computed from the staged price columns, and numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_DECIMALS = 4
TRADING_DAYS_PER_YEAR = 252


def round_half_up(value: Column, decimals: int = MEASURE_DECIMALS) -> Column:
    """Round a double with the same result as Spark's ``round``, but faster.

    ``round`` converts through a decimal string, which is only needed for values near a tie or too large to scale safely.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - nearest) < 0.499)
    # Adding zero turns -0.0 into 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def daily_change() -> Column:
    """Return close minus open, in dollars."""
    return round_half_up(F.col("close_price") - F.col("open_price"))


def daily_pct_change() -> Column:
    """Return the percentage change from open to close, or null if the open is zero."""
    return round_half_up(
        F.try_divide(F.col("close_price") - F.col("open_price"), F.col("open_price"))
        * 100
    )


def daily_range() -> Column:
    """Return high minus low, in dollars."""
    return round_half_up(F.col("high_price") - F.col("low_price"))


def dollar_volume() -> Column:
    """Return close price times volume, unrounded."""
    return F.col("close_price") * F.col("volume").cast("double")


def adjustment_factor() -> Column:
    """Return the factor the vendor applied to the close to adjust for later splits and dividends."""
    return F.col("adj_close_price") / F.col("close_price")


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark sorts above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for an even size, or null if empty."""
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson correlation as an aggregate. Returns null for a constant series, where ``corr`` would raise."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
