"""Surrogate keys, computed as hashes of natural keys so they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.times import format_timestamp_millis

# The dbt_utils placeholder for null key parts, used for compatibility with keys generated by SQL tools.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the hex MD5 hash of the columns, cast to strings and joined by ``-``."""
    return F.md5(
        F.concat_ws(
            "-",
            *[
                F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER))
                for column in columns
            ]
        )
    )


def company_key(ticker: Column, valid_from: Column) -> Column:
    """Return the surrogate key for a company version."""
    return surrogate_key(ticker, format_timestamp_millis(valid_from))


def price_key(ticker: Column, price_date: Column) -> Column:
    """Return the surrogate key for a ticker's daily bar."""
    return surrogate_key(ticker, price_date)
