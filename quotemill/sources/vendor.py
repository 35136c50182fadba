"""Read wide-format vendor downloads, with one row per day and one column per ticker and field."""

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import TICKS_PER_MILLISECOND, epoch_to_date, floor_divide

# Column names look like AAPL|Adj Close, or ('AAPL', 'Adj Close') when saved from a pandas MultiIndex.
_COLUMN_NAME_PATTERNS = (
    re.compile(r"(?P<ticker>[^|]+)\|(?P<field_name>.+)"),
    re.compile(r"\('(?P<ticker>[^']+)', '(?P<field_name>[^']+)'\)"),
)


def wide_to_quotes(
    wide_df: DataFrame, batch_id: int, date_column: str = "Date"
) -> DataFrame:
    """Convert one wide-format download to the ``VENDOR_QUOTES`` schema."""
    column_matches = {
        column: match
        for column in wide_df.columns
        for pattern in _COLUMN_NAME_PATTERNS
        if (match := pattern.fullmatch(column))
    }
    if not column_matches:
        raise ValueError("No column is named like TICKER|Field or ('TICKER', 'Field')")
    # A download has thousands of columns, so pass each array to Spark as a single string.
    labels_json = json.dumps([match.groupdict() for match in column_matches.values()])
    amounts_sql = ", ".join(
        f"double(`{column.replace('`', '``')}`)" for column in column_matches
    )
    cells = F.zip_with(
        F.from_json(
            F.lit(labels_json), "array<struct<ticker: string, field_name: string>>"
        ),
        F.expr(f"array({amounts_sql})"),
        lambda label, amount: label.withField("amount", amount),
    )
    # Spark reads pandas nanosecond timestamps as integers.
    is_nanoseconds = dict(wide_df.dtypes)[date_column] == "bigint"
    day = F.col(date_column)
    day = (
        epoch_to_date(floor_divide(day, TICKS_PER_MILLISECOND["ns"]))
        if is_nanoseconds
        else day.cast("date")
    )
    return wide_df.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        day.alias("quote_date"),
        cells.alias("cells"),
    )


def read_downloads(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read Parquet or ``.csv`` downloads as ``VENDOR_QUOTES``. Later downloads are corrections to earlier ones."""
    downloads = [
        (
            spark.read.csv(location, header=True)
            if location.endswith(".csv")
            else spark.read.parquet(location)
        )
        for location in locations
    ]
    return reduce(
        DataFrame.union,
        [
            wide_to_quotes(wide_df, batch_id)
            for batch_id, wide_df in enumerate(downloads)
        ],
    )
