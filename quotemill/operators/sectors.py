"""Sector classification for tickers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import SECTOR_MAP

OTHER_SECTOR = "Other"

# Built-in rules: large US companies by sector, in priority order.
DEFAULT_RULES = {
    "Technology": "AAPL MSFT NVDA GOOGL GOOG META AMZN TSLA AVGO ORCL CRM ADBE CSCO AMD INTC IBM QCOM TXN NOW INTU",
    "Financials": "JPM BAC WFC C GS MS AXP BLK SCHW V MA PYPL COF USB PNC",
    "Healthcare": "UNH JNJ PFE LLY MRK ABBV TMO ABT DHR BMY CVS MDT AMGN GILD",
    "Energy": "XOM CVX COP SLB EOG PSX MPC VLO OXY HES",
    "Consumer": "WMT HD LOW TGT COST MCD SBUX NKE TJX DG",
}


def sector_map_from_rules(
    spark: SparkSession, rules: Mapping[str, str] = DEFAULT_RULES
) -> DataFrame:
    """Build a ``SECTOR_MAP`` table from a mapping of sector to space-separated tickers."""
    rows = [
        (ticker, sector, rule_no)
        for rule_no, (sector, tickers) in enumerate(rules.items(), start=1)
        for ticker in tickers.split()
    ]
    return spark.createDataFrame(rows, SECTOR_MAP)


def resolve_sector_map(sector_map: DataFrame) -> DataFrame:
    """Return one ``sector`` per mapped ticker, using the lowest ``rule_no`` and breaking ties alphabetically."""
    return sector_map.groupBy("ticker").agg(
        F.min(F.struct("rule_no", "sector"))["sector"].alias("sector")
    )


def assign_sectors(tickers: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Add each ticker's ``sector``, defaulting to ``Other`` when no rule matches."""
    return tickers.join(resolve_sector_map(sector_map), "ticker", "left").fillna(
        {"sector": OTHER_SECTOR}
    )
