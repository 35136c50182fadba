"""Window functions over per-ticker time series.

These expect deduplicated prices. With at most one row per ticker per day, the date range bounds the size of
every window partition, regardless of how many duplicates the raw table contains.
"""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Weights in decayed_sum stay between 1e-200 and 1e200, leaving headroom in a double for the weighted values.
_WEIGHT_DIGITS = 200


def by_ticker() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows of ``window`` up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prior_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows of ``window`` before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all of ``window``. Keeping the ordering lets Spark share one pass across frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_by_ticker(value: Column | str, offset: int = 1) -> Column:
    """Lag ``value`` by ``offset`` rows within each ticker, regardless of date gaps."""
    return F.lag(value, offset).over(by_ticker())


def trailing_aggregate(aggregate: Column, n_rows: int) -> Column:
    """Aggregate each ticker's last ``n_rows`` rows, including the current row; null until the window is full."""
    return F.when(
        F.row_number().over(by_ticker()) >= n_rows,
        aggregate.over(by_ticker().rowsBetween(1 - n_rows, 0)),
    )


def preceding_aggregate(aggregate: Column, n_rows: int) -> Column:
    """Aggregate each ticker's ``n_rows`` rows before the current row; null until the window is full."""
    return F.when(
        F.row_number().over(by_ticker()) > n_rows,
        aggregate.over(by_ticker().rowsBetween(-n_rows, -1)),
    )


def _trailing_blocks(aggregate: Column, n_rows: int) -> list[Column]:
    """Split each ticker's last ``n_rows`` rows into equal-sized blocks and return one aggregate per block.

    Spark recomputes a sliding frame for every row. A short frame plus a few lags cuts that cost to roughly its
    square root, without the precision loss of subtracting cumulative sums.
    """
    block_size = min(
        divisor
        for divisor in range(math.isqrt(n_rows), n_rows + 1)
        if n_rows % divisor == 0
    )
    block_agg = trailing_aggregate(aggregate, block_size)
    return [lag_by_ticker(block_agg, offset) for offset in range(0, n_rows, block_size)]


def _mean(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)


def trailing_mean(value: Column | str, n_rows: int) -> Column:
    """Return the per-ticker rolling mean; null until ``n_rows`` rows exist. Values must be non-null."""
    return _mean(_trailing_blocks(F.avg(value), n_rows))


def trailing_stddev(value: Column | str, n_rows: int) -> Column:
    """Return the rolling sample standard deviation over the same window as ``trailing_mean``."""
    means = _trailing_blocks(F.avg(value), n_rows)
    deltas = [mean - means[0] for mean in means]
    between_block_var = _mean([delta * delta for delta in deltas]) - _mean(deltas) ** 2
    within_block_var = _mean(_trailing_blocks(F.var_pop(value), n_rows))
    return F.sqrt((between_block_var + within_block_var) * (n_rows / (n_rows - 1)))


def decayed_sum(value: Column, row_number: Column, decay: float) -> Column:
    """Compute the recurrence ``y[n] = decay * y[n - 1] + value[n]`` over each ticker's full history.

    ``row_number`` is 1-based within each ticker. The recurrence unrolls to a cumulative sum of
    ``value / decay ** row_number``, rescaled at each row, so it needs no Python UDF or truncated lookback.
    To keep the weights within double range, the sum is computed in blocks, each carrying over the previous block's
    final value. Older blocks are ignored because decay across a full block underflows a double.
    """
    max_exponent = int(_WEIGHT_DIGITS / -math.log10(decay)) if decay else 0
    block_size = 2 * max_exponent + 1
    offset = (row_number - 1) % block_size
    block_window = Window.partitionBy("ticker", row_number - offset).orderBy(
        "price_date"
    )
    weight = F.pow(F.lit(decay), offset - max_exponent)
    block_sum = F.sum(value / weight).over(cumulative_frame(block_window)) * weight
    carry = F.last(F.when(offset == block_size - 1, block_sum), ignorenulls=True).over(
        prior_rows_frame(by_ticker())
    )
    return block_sum + F.coalesce(carry * F.pow(F.lit(decay), offset + 1), F.lit(0.0))
