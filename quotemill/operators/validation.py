"""Validation rules that determine which staged bars are usable for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.dimensions import CALENDAR_END, CALENDAR_START
from quotemill.operators.staging import BAR_KEY, BAR_VALUES, PRICE_COLUMNS

USABLE_COLUMNS = [*BAR_KEY, *BAR_VALUES]

# Constraints every bar must satisfy. A null result counts as a failure, and the infinity bound also rejects NaN.
CHECKS = {
    "has_ticker": "ticker != ''",
    "in_calendar": f"price_date >= DATE '{CALENDAR_START}' AND price_date < DATE '{CALENDAR_END}'",
    "on_weekday": "weekday(price_date) < 5",
    **{
        f"{price}_positive": f"{price} > 0 AND {price} < double('inf')"
        for price in PRICE_COLUMNS
    },
    "open_within_range": "low_price <= open_price AND open_price <= high_price",
    "close_within_range": "low_price <= close_price AND close_price <= high_price",
    "volume_not_negative": "volume IS NULL OR volume >= 0",
}


def is_usable() -> Column:
    """Return a predicate that is true if a bar passes every check, and false or null otherwise."""
    return F.expr(" AND ".join(f"({check})" for check in CHECKS.values()))


def failed_checks() -> Column:
    """Return an array column with the names of all checks that a bar fails."""
    failed_names = [
        F.when(F.expr(check), None).otherwise(name) for name, check in CHECKS.items()
    ]
    return F.array_compact(F.array(*failed_names))


def usable_prices(staged: DataFrame) -> DataFrame:
    """Keep the staged bars that pass every check. A failing bar does not fall back to an older extract."""
    return staged.filter(is_usable()).select(*USABLE_COLUMNS)
