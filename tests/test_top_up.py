"""Tests for the backfill ingest, which fetches only the required date ranges."""

import pytest

from quotemill.plans.daily import DailyIngest
from quotemill.plans.top_up import Backfill
from quotemill.plans.warehouse import FETCH_RESULTS, RAW_TABLE
from quotemill.queries.inputs import IMMEDIATE_RETRY_POLICY
from tests.rows import (
    DAY,
    RUN_TIMESTAMP,
    universe_rows,
    quote_row,
    raw_row,
    table,
    values,
    weekdays,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = weekdays(4, DAY)
ADJUSTED_CLOSES = {"BEHIND": 10.0, "CURRENT": 10.005, "SPLIT": 5.0}


@pytest.fixture
def ingest(warehouse):
    existing_rows = [
        raw_row(ticker, day)
        for ticker in (*ADJUSTED_CLOSES, "SILENT")
        for day in (MONDAY, TUESDAY)
    ]
    warehouse.raw.replace(
        RAW_TABLE, table(RAW_TABLE, *existing_rows, raw_row("CURRENT", WEDNESDAY))
    )
    cells = [(ticker, "Close", 10.0) for ticker in ADJUSTED_CLOSES]
    cells += [
        (ticker, "Adj Close", adj_close)
        for ticker, adj_close in ADJUSTED_CLOSES.items()
    ]
    quotes_df = table(
        "vendor_quotes",
        *[quote_row(1, day, *cells) for day in (MONDAY, TUESDAY, WEDNESDAY)]
    )
    universe_df = table(
        "universe_symbols", *universe_rows(MONDAY, *ADJUSTED_CLOSES, "SILENT")
    )
    return DailyIngest(warehouse, universe_df, quotes_df, THURSDAY, RUN_TIMESTAMP)


def test_resumed_backfill_fetches_missing_days_and_readjusted_history_from_original_plan(
    warehouse, ingest
):
    backfill = Backfill(ingest)
    backfill.run(IMMEDIATE_RETRY_POLICY, stop_after="plan").raise_on_failure()
    with warehouse.raw.transaction() as txn:
        txn.append(RAW_TABLE, table(RAW_TABLE, raw_row("BEHIND", WEDNESDAY)))
    start_commit = warehouse.raw.latest().number
    for _ in range(2):
        backfill.run(IMMEDIATE_RETRY_POLICY).raise_on_failure()

    appended_df = backfill.with_reasons(
        warehouse.raw.latest().read(RAW_TABLE, since=start_commit)
    )
    assert values(appended_df, "ticker", "date", "fetch_reason") == [
        ("BEHIND", WEDNESDAY, "planned"),
        ("SPLIT", MONDAY, "readjusted"),
        ("SPLIT", TUESDAY, "readjusted"),
        ("SPLIT", WEDNESDAY, "planned"),
    ]
    assert values(
        warehouse.staging.read(FETCH_RESULTS).filter("NOT answered"), "ticker"
    ) == ["SILENT"]


@pytest.mark.parametrize(
    ("tickers", "rows"), [([], 0), (["SILENT"], 0), (["CURRENT", "CURRENT"], 2)]
)
def test_backfill_fetches_explicit_requests_and_succeeds_with_no_data(
    spark, warehouse, ingest, tickers, rows
):
    request_rows = [(ticker, MONDAY, WEDNESDAY) for ticker in tickers]
    requests_df = spark.createDataFrame(
        request_rows, "ticker string, start_date date, end_date date"
    )
    Backfill(ingest, requests_df).run(IMMEDIATE_RETRY_POLICY).raise_on_failure()
    assert warehouse.raw.latest().read(RAW_TABLE, since=1).count() == rows
    assert warehouse.published.holds(str(THURSDAY)) == bool(rows)
