"""Feed health reports: freshness, late-arriving corrections, quarantined rows and load failures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import is_weekday
from quotemill.functions.windows import cumulative_frame, unbounded_frame
from quotemill.operators.extraction import LOOK_BACK_DAYS
from quotemill.operators.staging import BAR_KEY, BAR_VALUES, precedence_struct
from quotemill.operators.validation import failed_checks, is_usable
from quotemill.schemas import LOADED


def source_freshness(cleaned_prices: DataFrame, as_of: date) -> DataFrame:
    """Report the latest trading day known on each load date and on each later weekday before ``as_of``.

    A day is ``fresh`` if it loaded a newer trading day, ``stale`` if it loaded nothing newer, and ``missed``
    if it had no load. Price dates after their load date are errors and do not count towards freshness.
    """
    loaded_on = F.col("warehouse_loaded_date")
    offset = F.col("offset")
    newest_date = F.col("newest_date")
    # This unpartitioned window has only one row per load date.
    load_window = Window.orderBy(loaded_on)
    next_load_date = F.coalesce(F.lead(loaded_on).over(load_window), F.lit(as_of))
    loads = (
        cleaned_prices.groupBy(loaded_on)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.max(F.when(F.col("price_date") <= loaded_on, F.col("price_date"))).alias(
                "brought"
            ),
        )
        .withColumn("newest_date", F.max("brought").over(cumulative_frame(load_window)))
        .withColumn(
            "advanced", ~newest_date.eqNullSafe(F.lag(newest_date).over(load_window))
        )
        .withColumn(
            "quiet_days",
            F.greatest(F.datediff(next_load_date, loaded_on) - 1, F.lit(0)),
        )
    )
    load_date = F.date_add(loaded_on, offset)
    was_loaded = offset == 0
    return (
        loads.withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .filter(was_loaded | is_weekday(load_date))
        .select(
            load_date.alias("load_date"),
            F.when(~was_loaded, "missed")
            .when(F.col("advanced"), "fresh")
            .otherwise("stale")
            .alias("status"),
            *[
                F.when(was_loaded, F.col(name)).otherwise(0).alias(name)
                for name in ("row_count", "ticker_count")
            ],
            newest_date,
            F.datediff(load_date, newest_date).alias("age_days"),
        )
    )


def correction_ages(
    cleaned_prices: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Count corrected bars by their age in days when their current values were first extracted.

    ``share_so_far`` is the share of all corrections that a look-back of ``age_days`` would have captured. A missing
    extract time falls back to the load date. The adjusted close is excluded because every dividend restates it.

    Bars dated on a weekend, after their extract or before its look-back are counted in a separate row with a null age.
    """
    unadjusted_columns = [
        column for column in BAR_VALUES if column != "adj_close_price"
    ]
    extracted_on = F.coalesce(
        F.col("source_extracted_at").cast("date"), "warehouse_loaded_date"
    )
    age = F.datediff("settled", "price_date")
    plausible_age = F.when(
        age.between(0, look_back_days) & is_weekday(F.col("price_date")), age
    )
    # This unpartitioned window has only one row per age in days.
    window = Window.orderBy("age_days")
    bar_count = F.sum(F.when(F.col("age_days").isNotNull(), F.col("corrected_bars")))
    return (
        cleaned_prices.groupBy(*BAR_KEY, *unadjusted_columns)
        .agg(
            F.min(extracted_on).alias("extracted_on"),
            F.max(precedence_struct()).alias("best_copy"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.min("extracted_on").alias("first_known"),
            F.max_by("extracted_on", "best_copy").alias("settled"),
        )
        .filter(F.col("settled") > F.col("first_known"))
        .groupBy(plausible_age.alias("age_days"))
        .agg(F.count("*").alias("corrected_bars"))
        .withColumn(
            "share_so_far",
            bar_count.over(cumulative_frame(window))
            / bar_count.over(unbounded_frame(window)),
        )
    )


def quarantine_summary(staged_prices: DataFrame) -> DataFrame:
    """Per load month and check, count failing staged bars, their tickers, and bars that fail only that check."""
    return (
        staged_prices.filter(~F.coalesce(is_usable(), F.lit(False)))
        .withColumn("failed", failed_checks())
        .withColumn("failed_check", F.explode("failed"))
        .groupBy(
            F.trunc("warehouse_loaded_date", "month").alias("load_month"),
            "failed_check",
        )
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.count_if(F.array_size("failed") == 1).alias("sole_fault_count"),
        )
    )


def unresolved_failures(load_history: DataFrame) -> DataFrame:
    """Return failed files with no successful load of the same or a later version of their path."""
    is_loaded = F.col("status") == LOADED
    loaded = (
        load_history.filter(is_loaded)
        .groupBy("source_file")
        .agg(F.max("modified_at").alias("loaded_version"))
    )
    return (
        load_history.filter(~is_loaded)
        .groupBy("source_file", "modified_at")
        .agg(
            F.count("*").alias("attempts"),
            F.min("loaded_at").alias("first_attempt"),
            F.max("loaded_at").alias("last_attempt"),
            F.max(F.struct("loaded_at", "first_error"))["first_error"].alias(
                "last_error"
            ),
        )
        .join(loaded, "source_file", "left")
        .filter(
            F.col("loaded_version").isNull()
            | (F.col("loaded_version") < F.col("modified_at"))
        )
        .drop("loaded_version")
    )
