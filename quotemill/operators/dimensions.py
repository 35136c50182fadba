"""The date and company dimensions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.keys import company_key
from quotemill.functions.times import timestamp_literal, is_weekday, wall_time_literal

# Range of the date dimension. The end is exclusive, so the last day is 2030-12-30.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days

# Sentinel ``valid_to`` for current versions.
END_OF_TIME = datetime(9999, 12, 31)


def in_calendar(day: Column) -> Column:
    """Check whether ``day`` is in the date dimension. Unlike a join, this range predicate pushes down to Parquet."""
    return (day >= CALENDAR_START) & (day < CALENDAR_END)


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day in ``[start, end)``. Weeks are ISO weeks; ``day_of_week`` is 0 on Sunday."""
    day = F.col("date_key")
    days = spark.range(0, (end - start).days, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    ).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        is_weekday(day).alias("is_weekday"),
        (~is_weekday(day)).alias("is_weekend"),
    )


def dim_company(history: DataFrame, built_at: datetime) -> DataFrame:
    """Build one row per version in the company history, with a surrogate key and non-null validity bounds."""
    return history.select(
        company_key(F.col("ticker"), F.col("dbt_valid_from")).alias("company_key"),
        "ticker",
        "sector",
        F.col("dbt_valid_from").alias("valid_from"),
        F.coalesce("dbt_valid_to", wall_time_literal(END_OF_TIME)).alias("valid_to"),
        F.col("dbt_valid_to").isNull().alias("is_current"),
        F.col("dbt_scd_id").alias("scd_id"),
        timestamp_literal(built_at).alias("dbt_loaded_at"),
    )
