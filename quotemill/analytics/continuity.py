"""Gaps, stale runs and discontinuities in each ticker's usable prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import adjustment_factor
from quotemill.functions.times import is_weekday
from quotemill.functions.windows import (
    by_ticker,
    lag_by_ticker,
    cumulative_frame,
    unbounded_frame,
)
from quotemill.operators.ranking import top_n_per_group
from quotemill.operators.skew import repartition_by_ticker

# Thresholds for adjustment factor steps: within the first pair is rounding noise, outside the second is a split.
_ADJUSTMENT_NOISE_BOUNDS = (0.999, 1.001)
_REVERSE_SPLIT, _SPLIT = 0.7, 1.4


def _market_days(usable_prices: DataFrame) -> DataFrame:
    """Return the distinct trading days, numbered in order. The calendar limits the result to under 3,000 rows."""
    date_window = Window.orderBy("price_date")
    days = usable_prices.select("price_date").distinct()
    return days.withColumns(
        {
            "day_no": F.row_number().over(date_window).cast("long"),
            "day_count": F.count("*").over(unbounded_frame(date_window)),
            "day_before": F.lag("price_date").over(date_window),
            "day_after": F.lead("price_date").over(date_window),
        }
    )


def missing_days(usable_prices: DataFrame) -> DataFrame:
    """Find each gap of consecutive trading days without a price between a ticker's first and last prices."""
    # Both sides of the join reuse this single two-column shuffle.
    bars = usable_prices.select("ticker", "price_date").repartition("ticker")
    return (
        bars.join(F.broadcast(_market_days(bars)), "price_date")
        .select(
            "ticker",
            lag_by_ticker("day_after").alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - lag_by_ticker("day_no") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def latest_prices(usable_prices: DataFrame) -> DataFrame:
    """Return each ticker's latest and previous close, and its lag behind the market in trading days."""
    newest_first = [F.desc("price_date")]
    previous_close = F.lead("close_price").over(
        Window.partitionBy("ticker").orderBy(*newest_first)
    )
    return (
        top_n_per_group(usable_prices, ["ticker"], newest_first, 2)
        .withColumn("previous_close", previous_close)
        .filter(F.col("place") == 1)
        .join(F.broadcast(_market_days(usable_prices)), "price_date")
        .select(
            "ticker",
            F.col("price_date").alias("last_date"),
            "close_price",
            "volume",
            "previous_close",
            (F.col("day_count") - F.col("day_no")).alias("days_behind"),
        )
    )


def stale_runs(usable_prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` rows with an unchanged close. ``idle_days`` counts zero or null volumes."""
    return (
        repartition_by_ticker(usable_prices)
        .withColumn("moved", F.col("close_price") != lag_by_ticker("close_price"))
        .withColumn("run_no", F.count_if("moved").over(cumulative_frame(by_ticker())))
        .groupBy("ticker", "run_no")
        .agg(
            F.min("price_date").alias("run_start"),
            F.max("price_date").alias("run_end"),
            F.min("close_price").alias("close_price"),
            F.count("*").alias("day_count"),
            F.count_if(F.coalesce("volume", F.lit(0)) == 0).alias("idle_days"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run_no")
    )


def forward_fill(usable_prices: DataFrame) -> DataFrame:
    """Forward-fill closing prices over every weekday from a ticker's first price to its last."""
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("price_date").over(by_ticker()), 1), "price_date"
    )
    return (
        usable_prices.withColumn("last_covered", fill_end_date)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("last_covered", "price_date"))),
        )
        .select(
            "ticker",
            F.date_add("price_date", "offset").alias("date_key"),
            F.col("price_date").alias("priced_on"),
            "close_price",
            "adj_close_price",
            (F.col("offset") > 0).alias("is_filled"),
        )
        .filter(is_weekday(F.col("date_key")))
    )


def adjustment_events(usable_prices: DataFrame) -> DataFrame:
    """Infer splits, dividends and inconsistencies from changes in the ratio of adjusted to unadjusted close."""
    factor = adjustment_factor()
    step = F.col("factor_step")
    event_type = (
        F.when(step >= _SPLIT, "split")
        .when(step <= _REVERSE_SPLIT, "reverse_split")
        .when(step > 1, "dividend")
        .otherwise("inconsistent")
    )
    dividend = F.when(
        event_type == "dividend", F.col("previous_close") * (1 - 1 / step)
    )
    factor_steps = usable_prices.withColumns(
        {
            "factor_step": F.try_divide(factor, lag_by_ticker(factor)),
            "previous_close": lag_by_ticker("close_price"),
        }
    )
    return factor_steps.filter(~step.between(*_ADJUSTMENT_NOISE_BOUNDS)).select(
        "ticker",
        "price_date",
        step,
        event_type.alias("kind"),
        dividend.alias("implied_dividend"),
    )


def trading_calendar(usable_prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``ticker_count`` to the calendar and flag closures: weekdays without prices within the traded date range."""
    counts = usable_prices.groupBy(F.col("price_date").alias("date_key")).agg(
        F.count("*").alias("ticker_count")
    )
    market_day = F.when(F.col("ticker_count") > 0, F.col("date_key"))
    full_window = unbounded_frame(Window.orderBy("date_key"))
    is_in_range = F.col("date_key").between(
        F.min(market_day).over(full_window), F.max(market_day).over(full_window)
    )
    is_closure = (
        F.col("is_weekday")
        & (F.col("ticker_count") == 0)
        & F.coalesce(is_in_range, F.lit(False))
    )
    days = calendar.join(counts, "date_key", "left").fillna({"ticker_count": 0})
    return days.withColumn("is_closure", is_closure)
