"""Normalisation and parsing of tickers, vendor field names and landing paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smoke test runs are written to folders such as date=test_2025-06-25.
TEST_RUN_MARKER = "test"


def symbol_to_ticker(symbol: Column) -> Column:
    """Convert share class notation from the constituent list format (``BRK.B``) to the price format (``BRK-B``)."""
    return F.replace(symbol, F.lit("."), F.lit("-"))


def normalize_ticker(ticker: Column) -> Column:
    """Trim leading and trailing spaces (but no other whitespace) and convert to upper case."""
    return F.upper(F.trim(ticker))


def field_to_column(field_name: Column) -> Column:
    """Convert a vendor field name to snake case, e.g. ``Adj Close`` to ``adj_close``."""
    return F.replace(F.lower(field_name), F.lit(" "), F.lit("_"))


def run_name(path: Column) -> Column:
    """Extract the run name between a path's first ``date=`` and the next ``/``, or null if there is none."""
    return F.nullif(F.regexp_extract(path, "date=([^/]*)/", 1), F.lit(""))


def is_test_run(run: Column) -> Column:
    """Check whether a run name contains the smoke test marker (case-sensitive)."""
    return run.contains(TEST_RUN_MARKER)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path. Unlike form decoding, this preserves ``+``."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
