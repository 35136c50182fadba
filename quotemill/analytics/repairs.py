"""Price series repairs: backfill planning and corrections derived from existing data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.continuity import missing_days, stale_runs
from quotemill.functions.measures import adjustment_factor, is_finite
from quotemill.functions.times import is_weekday
from quotemill.functions.windows import (
    prior_rows_frame,
    by_ticker,
    lag_by_ticker,
    cumulative_frame,
    unbounded_frame,
)
from quotemill.operators.extraction import LOOK_BACK_DAYS
from quotemill.operators.ranking import first_row_per_group
from quotemill.operators.staging import BAR_KEY, PRICE_COLUMNS
from quotemill.operators.validation import is_usable
from quotemill.scratch import materialize

# Scale factors for a misplaced decimal point (10) and cents reported as dollars (100).
_UNIT_ERROR_SCALES = (10, 100)

_UNADJUSTED_PRICE_COLUMNS = [
    column for column in PRICE_COLUMNS if column != "adj_close_price"
]
_DELIVERY_COLUMNS = ["source_extracted_at", "source_file_path"]


def _find_refetch_ranges(
    prices: DataFrame, universe: DataFrame, run_date: date, look_back_days: int
) -> DataFrame:
    """Return each ticker's gaps, stale runs and overdue days as a ``reason`` with ``first_date`` and ``last_date``."""
    bars = materialize(prices.select(*BAR_KEY, "close_price", "volume"), "closes")
    day_after = F.date_add(F.max("price_date"), 1)
    next_weekday = F.when(is_weekday(day_after), day_after).otherwise(
        F.next_day(day_after, "Mon")
    )
    next_days = bars.groupBy("ticker").agg(next_weekday.alias("next_day"))
    due_from = F.coalesce("next_day", F.lit(run_date - timedelta(days=look_back_days)))
    overdue_tickers = universe.join(next_days, "ticker", "left").filter(
        due_from < run_date
    )
    return (
        missing_days(bars)
        .select("ticker", F.lit("hole"), "gap_start", "gap_end")
        .union(
            stale_runs(bars).select("ticker", F.lit("frozen"), "run_start", "run_end")
        )
        .union(
            overdue_tickers.select(
                "ticker", F.lit("due"), due_from, F.lit(run_date - timedelta(days=1))
            )
        )
        .toDF("ticker", "reason", "first_date", "last_date")
    )


def refetch_plan(
    prices: DataFrame,
    universe: DataFrame,
    run_date: date,
    max_gap_days: int = 7,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Plan backfill requests for the usable ``prices``, to avoid downloading every ticker's full look-back window.

    Requests cover gaps, stale runs, and the weekdays since each ``universe`` member's last price. Ranges at most
    ``max_gap_days`` apart are merged into one request. As in an extract, ``end_date`` is exclusive.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(
        "first_date", "last_date", "reason"
    )
    is_new_request = (
        F.datediff(
            "first_date", F.max("last_date").over(prior_rows_frame(ticker_window))
        )
        > max_gap_days
    )
    reason = F.col("reason")
    return (
        _find_refetch_ranges(prices, universe, run_date, look_back_days)
        .withColumn("is_apart", is_new_request)
        .withColumn(
            "request_no", F.count_if("is_apart").over(cumulative_frame(ticker_window))
        )
        .groupBy("ticker", "request_no")
        .agg(
            F.min("first_date").alias("start_date"),
            F.date_add(F.max("last_date"), 1).alias("end_date"),
            F.count_if(reason == "hole").alias("holes"),
            F.count_if(reason == "frozen").alias("frozen_runs"),
            F.bool_or(reason == "due").alias("brings_up_to_date"),
        )
        .drop("request_no")
    )


def readjusted_tickers(
    usable_prices: DataFrame, vendor_quotes: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return tickers whose latest usable bar has a different adjustment factor in ``vendor_quotes``.

    A mismatch means that a split or dividend has restated the ticker's entire history.
    """
    latest_bars = first_row_per_group(usable_prices, ["ticker"], [F.desc("price_date")])
    stored_bars = latest_bars.select(
        "ticker", F.col("price_date").alias("date"), adjustment_factor().alias("factor")
    )
    for price in (F.col("close"), F.col("adj_close")):
        vendor_quotes = vendor_quotes.filter((price > 0) & is_finite(price))
    factor_ratio = F.try_divide(F.try_divide("adj_close", "close"), "factor")
    matched_bars = stored_bars.join(vendor_quotes, ["ticker", "date"])
    return matched_bars.filter(
        ~factor_ratio.between(1 - tolerance, 1 + tolerance)
    ).select("ticker")


def _detect_unit_error_scale(price_column: str, tolerance: float) -> Column:
    """Return the unit error scale by which a price exceeds both neighbouring prices, or null if none matches."""
    neighbours = lag_by_ticker(price_column), F.lead(price_column).over(by_ticker())

    def is_scaled_by(scale: int) -> Column:
        within_tolerance = [
            F.abs(F.col(price_column) / neighbour / scale - 1) <= tolerance
            for neighbour in neighbours
        ]
        return within_tolerance[0] & within_tolerance[1]

    return F.coalesce(
        *[F.when(is_scaled_by(scale), scale) for scale in _UNIT_ERROR_SCALES]
    )


def unit_error_repairs(usable_prices: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return bars quoted 10 or 100 times too high, with the detected ``scale`` and their prices divided by it.

    Unlike a split, a unit error reverts on the next row. The adjusted close is checked independently.
    """
    scales = {
        "scale": _detect_unit_error_scale("close_price", tolerance),
        "adj_scale": _detect_unit_error_scale("adj_close_price", tolerance),
    }
    return (
        usable_prices.withColumns(scales)
        .filter(F.col("scale").isNotNull())
        .select(
            *BAR_KEY,
            "scale",
            *[
                (F.col(column) / F.col("scale")).alias(column)
                for column in _UNADJUSTED_PRICE_COLUMNS
            ],
            (F.col("adj_close_price") / F.coalesce("adj_scale", F.lit(1))).alias(
                "adj_close_price"
            ),
        )
    )


def _latest_adjustment_steps(cleaned_prices: DataFrame) -> DataFrame:
    """Return the adjustment factor step between two days, from the latest delivery in which they are adjacent."""
    delivery_window = Window.partitionBy("ticker", *_DELIVERY_COLUMNS).orderBy(
        "price_date"
    )
    steps = (
        cleaned_prices.filter(is_usable())
        .groupBy(*BAR_KEY, *_DELIVERY_COLUMNS)
        .agg(F.max(adjustment_factor()).alias("factor"))
        .withColumn("previous_date", F.lag("price_date").over(delivery_window))
        .withColumn(
            "step", F.try_divide("factor", F.lag("factor").over(delivery_window))
        )
    )
    keys = [*BAR_KEY, "previous_date"]
    return first_row_per_group(
        steps, keys, [F.desc_nulls_first(column) for column in _DELIVERY_COLUMNS]
    ).select(*keys, "step")


def rebased_bars(usable_prices: DataFrame, cleaned_prices: DataFrame) -> DataFrame:
    """Adjust usable bars for splits and dividends, rebased to each ticker's latest bar.

    Staged bars come from different extracts, each adjusted for the corporate actions known at extract time, so
    adjusted closes jump at extract boundaries. To avoid this, the factor is chain-linked from steps observed within
    a single delivery. If no delivery contains both days, the staged step is used and ``is_linked`` is false.
    """
    factor = adjustment_factor()
    step = F.coalesce("step", F.try_divide(factor, lag_by_ticker(factor)), F.lit(1.0))
    rebase_factor = F.last(F.try_divide(factor, "chain")).over(
        unbounded_frame(by_ticker())
    )
    return (
        usable_prices.withColumn("previous_date", lag_by_ticker("price_date"))
        .join(
            _latest_adjustment_steps(cleaned_prices),
            [*BAR_KEY, "previous_date"],
            "left",
        )
        .withColumn(
            "is_linked", F.col("step").isNotNull() | F.col("previous_date").isNull()
        )
        .withColumn("step", step)
        .withColumn("chain", F.product("step").over(cumulative_frame(by_ticker())))
        .withColumn("factor", F.col("chain") * rebase_factor)
        .select(
            *BAR_KEY,
            *[
                (F.col(column) * F.col("factor")).alias(f"adj_{column}")
                for column in _UNADJUSTED_PRICE_COLUMNS
            ],
            "factor",
            "is_linked",
        )
    )
