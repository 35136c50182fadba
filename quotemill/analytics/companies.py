"""Reports on the company history's coverage of the price data and on sector changes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import lag_by_ticker, cumulative_frame
from quotemill.operators.dimensions import END_OF_TIME, in_calendar
from quotemill.operators.history import deduplicate_sector_feed
from quotemill.operators.point_in_time import (
    UNKNOWN_SECTOR,
    ValidityRule,
    count_versions_by_span,
    get_history_starts,
    join_spans,
    look_up_as_of,
    resolve_overlapping_spans,
    with_sector,
)
from quotemill.operators.sectors import OTHER_SECTOR, resolve_sector_map


def key_coverage(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Count staged bars per month that match one or multiple company versions, and unmatched bars by reason."""
    price_date = F.col("price_date")
    history_start = F.col("history_start")
    outcomes = {
        "matched_once": F.col("matches") == 1,
        "matched_many": F.col("matches") > 1,
        "unknown_ticker": history_start.isNull(),
        "before_history": price_date < history_start.cast("date"),
        "uncovered": F.col("matches").isNull()
        & (price_date >= history_start.cast("date")),
    }
    return (
        join_spans(bars, count_versions_by_span(companies))
        .join(get_history_starts(companies), "ticker", "left")
        .groupBy(F.trunc(price_date, "month").alias("price_month"))
        .agg(
            F.count("*").alias("price_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ],
            (F.count("matches") / F.count("*")).alias("coverage"),
            F.count_if(~in_calendar(price_date)).alias("outside_calendar"),
        )
    )


def rule_disagreements(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return staged bars whose sector differs between the ``DAY`` and ``INSTANT`` validity rules."""
    with_day_sector = look_up_as_of(
        bars, companies, "sector", "day_sector", ValidityRule.DAY
    )
    with_both_sectors = look_up_as_of(
        with_day_sector, companies, "sector", "instant_sector", ValidityRule.INSTANT
    )
    is_mismatch = ~F.col("day_sector").eqNullSafe(F.col("instant_sector"))
    return with_both_sectors.filter(is_mismatch).select(
        "ticker", "price_date", "day_sector", "instant_sector"
    )


def month_end_flows(
    companies: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count companies by previous and current month-end sector. Month arguments may be any day in the month."""
    month_diff = (
        12 * (last_month.year - first_month.year) + last_month.month - first_month.month
    )
    month_ends = [
        F.last_day(F.add_months(F.lit(first_month), offset))
        for offset in range(-1, month_diff + 1)
    ]
    ticker_dates = (
        companies.select("ticker")
        .distinct()
        .withColumn("price_date", F.explode(F.array(*month_ends)))
    )
    return (
        with_sector(ticker_dates, companies)
        .select(
            F.col("price_date").alias("month_end"),
            lag_by_ticker("sector").alias("from_sector"),
            F.col("sector").alias("to_sector"),
        )
        .filter(F.col("from_sector").isNotNull())
        .filter(
            (F.col("from_sector") != UNKNOWN_SECTOR)
            | (F.col("to_sector") != UNKNOWN_SECTOR)
        )
        .groupBy("month_end", "from_sector", "to_sector")
        .agg(F.count("*").alias("ticker_count"))
    )


def _current_sectors(companies: DataFrame, output_column: str) -> DataFrame:
    """Return each ticker's current sector as ``output_column``, breaking ties by the latest ``valid_from``."""
    latest_version = F.max(F.struct("valid_from", "sector"))
    return (
        companies.filter("is_current")
        .groupBy("ticker")
        .agg(latest_version["sector"].alias(output_column))
    )


def traded_value_by_historical_and_current_sector(
    prices: DataFrame, companies: DataFrame
) -> DataFrame:
    """Sum the yearly dollar volume of ``prices_with_sector`` output by point-in-time and current sector."""
    return (
        prices.groupBy(
            "ticker",
            F.year("price_date").alias("year"),
            F.col("sector").alias("sector_then"),
        )
        .agg(
            F.count("*").alias("price_rows"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
        .join(_current_sectors(companies, "sector_now"), "ticker", "left")
        .fillna({"sector_now": UNKNOWN_SECTOR})
        .groupBy("year", "sector_then", "sector_now")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.count("*").alias("ticker_count"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
    )


def sector_periods(companies: DataFrame) -> DataFrame:
    """Merge each company's adjacent spans with the same sector into ``[first_day, end_day)`` periods.

    Overlaps and duplicates are resolved as in ``with_sector``, so joining on these periods never duplicates a price.
    """
    # A ticker's resolved spans do not overlap, so each window partition has at most one row per day.
    ticker_window = Window.partitionBy("ticker").orderBy("first_day")
    is_contiguous = F.lag("end_day").over(ticker_window) == F.col("first_day")
    return (
        resolve_overlapping_spans(companies)
        .withColumn(
            "breaks",
            ~is_contiguous | (F.lag("sector").over(ticker_window) != F.col("sector")),
        )
        .withColumn(
            "period_no",
            (F.count_if("breaks").over(cumulative_frame(ticker_window)) + 1).cast(
                "int"
            ),
        )
        .groupBy("ticker", "period_no", "sector")
        .agg(F.min("first_day").alias("first_day"), F.max("end_day").alias("end_day"))
        .withColumn("is_current", F.col("end_day") == END_OF_TIME.date())
    )


def source_conflicts(
    companies: DataFrame, sector_map: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return tickers whose sector differs across the mapping rules, the stored history and the latest feed extract.

    As in a snapshot, a ticker that matches no rule defaults to ``Other``. ``proposed_sector`` ignores ``Other`` and is
    the sector that two sources agree on, or the only one reported.
    """
    latest = feed.filter(
        F.col("snapshot_at") == feed.agg(F.max("snapshot_at")).scalar()
    )
    sources = (
        resolve_sector_map(sector_map)
        .withColumnRenamed("sector", "rule_sector")
        .join(_current_sectors(companies, "history_sector"), "ticker", "full")
        .join(
            deduplicate_sector_feed(latest).select(
                "ticker", F.col("sector").alias("feed_sector")
            ),
            "ticker",
            "full",
        )
        .fillna({"rule_sector": OTHER_SECTOR})
    )
    sectors = [F.col(f"{source}_sector") for source in ("rule", "history", "feed")]
    rule_sector, history_sector, feed_sector = candidates = [
        F.nullif(col, F.lit(OTHER_SECTOR)) for col in sectors
    ]
    proposed_sector = (
        F.when(F.least(*candidates) == F.greatest(*candidates), F.least(*candidates))
        .when(
            (rule_sector == history_sector) | (rule_sector == feed_sector), rule_sector
        )
        .when(history_sector == feed_sector, history_sector)
    )
    return sources.filter(F.least(*sectors) != F.greatest(*sectors)).withColumn(
        "proposed_sector", proposed_sector
    )
