"""Tests that merged prices are clustered by ticker for better compression."""

from datetime import date

import pyarrow.parquet as pq

from quotemill.plans.merge import upsert_prices
from quotemill.plans.warehouse import MERGED_PRICES
from tests.rows import raw_row, table

DAYS = [date(2025, month, day) for month in (3, 4) for day in (3, 4, 10, 11)]


def test_upsert_writes_files_range_partitioned_and_sorted_by_ticker_and_date(
    store, as_if_large
):
    keys = [(f"T{number}", day) for day in DAYS for number in range(30)]
    for close in (10.0, 11.0):
        with store.transaction() as txn:
            upsert_prices(
                txn, table("raw_prices", *[raw_row(*key, close=close) for key in keys])
            )
        for quarter, month in (("2025-01-01", 3), ("2025-04-01", 4)):
            rows_by_file = [
                pq.ParquetFile(path.removeprefix("file://"))
                .read(["ticker", "price_date", "close_price"])
                .to_pylist()
                for path in txn.read(MERGED_PRICES, [quarter]).inputFiles()
            ]
            ranges = sorted(
                [(row["ticker"], row["price_date"], row["close_price"]) for row in rows]
                for rows in rows_by_file
            )
            expected = sorted(
                (ticker, day, close) for ticker, day in keys if day.month == month
            )
            assert [bar for bars in ranges for bar in bars] == expected
