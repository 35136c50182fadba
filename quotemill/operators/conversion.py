"""Validate landing rows and convert them to the raw table's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.measures import nan_to_null
from quotemill.functions.times import (
    TICKS_PER_MILLISECOND,
    epoch_to_date,
    floor_divide,
    to_wall_time,
)
from quotemill.operators.skew import join_files
from quotemill.schemas import (
    MAX_PATH_LENGTH,
    MAX_TICKER_LENGTH,
    PRICE_FIELDS,
    VOLUME_TYPE,
)
from quotemill.sources.landing import FILE_KEY

# Minimum absolute epoch value for each sub-millisecond unit. In milliseconds, 10 ** 14 would fall in the year 5138.
_UNIT_THRESHOLDS = {"ns": 10**17, "us": 10**14}


def _conversion_checks() -> dict[str, tuple[str, Column]]:
    """Return the error message and failure condition for each checked raw column. Nulls are valid."""
    max_digits = VOLUME_TYPE.precision
    epoch = F.col("date")
    return {
        "ticker": (
            f"longer than {MAX_TICKER_LENGTH} characters",
            F.length("ticker") > MAX_TICKER_LENGTH,
        ),
        "source_file": (
            f"longer than {MAX_PATH_LENGTH} characters",
            F.length("file_path") > MAX_PATH_LENGTH,
        ),
        "volume": (
            f"needs more than {max_digits} digits",
            F.abs(nan_to_null(F.col("volume"))) >= 10.0**max_digits,
        ),
        "date": (
            "outside the years 1 to 9999",
            epoch.isNotNull() & epoch_to_date(epoch).isNull(),
        ),
    }


def check_files(landing: DataFrame) -> DataFrame:
    """Return validation results per file: ``row_count``, ``bad_rows``, ``bad_columns`` and ``first_error``."""
    checks = _conversion_checks()
    errors = [
        F.when(F.col(column), f"{column}: {message}")
        for column, (message, _) in checks.items()
    ]
    bad_columns = F.concat_ws(
        ",", *[F.when(F.col(column), column) for column in sorted(checks)]
    )
    return (
        landing.select(
            *FILE_KEY,
            *[is_invalid.alias(column) for column, (_, is_invalid) in checks.items()],
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.greatest(*checks)).alias("bad_rows"),
            *[F.bool_or(column).alias(column) for column in checks],
        )
        .withColumns(
            {
                "bad_columns": F.nullif(bad_columns, F.lit("")),
                "first_error": F.coalesce(*errors),
            }
        )
        .drop(*checks)
    )


def to_raw(landing: DataFrame, load_date: Column) -> DataFrame:
    """Convert rows from already validated files to the raw schema. Volumes round half away from zero."""
    return landing.select(
        epoch_to_date(F.col("date")).alias("date"),
        *PRICE_FIELDS,
        nan_to_null(F.col("volume")).cast(VOLUME_TYPE).alias("volume"),
        "ticker",
        to_wall_time(F.col("extracted_at")).alias("extracted_at"),
        load_date.alias("load_date"),
        F.col("file_path").alias("source_file"),
    )


def detect_epoch_units(landing: DataFrame) -> DataFrame:
    """Infer each file's ``epoch_unit`` from its largest absolute ``date`` value."""
    unit_cases = [
        F.when((F.max("date") >= threshold) | (F.min("date") <= -threshold), unit)
        for unit, threshold in _UNIT_THRESHOLDS.items()
    ]
    return landing.groupBy(*FILE_KEY).agg(
        F.coalesce(*unit_cases, F.lit("ms")).alias("epoch_unit")
    )


def convert_dates_to_milliseconds(landing: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows of the files in ``units``, with ``date`` floored to epoch milliseconds."""
    unit = F.col("epoch_unit")
    ticks_per_ms = F.coalesce(
        *[F.when(unit == name, ticks) for name, ticks in TICKS_PER_MILLISECOND.items()]
    )
    return join_files(landing, units, FILE_KEY).withColumn(
        "date", floor_divide(F.col("date"), ticks_per_ms)
    )
