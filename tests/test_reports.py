"""Tests for company and market reports, using small tables with hand-calculated expected results."""

from datetime import date, datetime

import numpy as np

from quotemill.analytics.backtest import equal_weight_portfolio
from quotemill.analytics.companies import source_conflicts
from quotemill.analytics.returns import with_returns
from quotemill.analytics.sectors import weekday_patterns
from quotemill.operators.dimensions import dim_date
from quotemill.operators.facts import build_daily_fact
from quotemill.operators.staging import stage_prices
from tests.rows import companies, universe_rows, raw_row, table, values, version

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)


def march_date(day):
    return date(2025, 3, day)


def test_unmapped_ticker_conflicts_with_stored_sector():
    history = companies(
        version("DROPPED", "Financials", JANUARY), version("PLAIN", "Other", JANUARY)
    )
    conflicts = source_conflicts(history, table("sector_map"), table("sector_feed"))
    assert values(conflicts) == [("DROPPED", "Other", "Financials", None, "Financials")]


def test_weekday_patterns_deduplicate_prices_and_exclude_sundays(spark):
    history = companies(
        version("AAA", "old", JANUARY), *[version("AAA", "new", FEBRUARY)] * 2
    )
    fact = build_daily_fact(
        stage_prices(
            table("raw_prices", raw_row(day=march_date(2)), raw_row(day=march_date(3)))
        ),
        history,
    )
    patterns = weekday_patterns(fact, history, dim_date(spark))
    assert values(patterns, "sector", "day_name", "price_rows") == [("new", "Mon", 1)]


def test_portfolio_drifts_between_rebalances_and_holds_cash_when_universe_is_empty():
    closes = {
        "A-B": {3: 10, 4: 20, 5: 30, 6: 15, 7: 30, 10: 33},
        "HALTED": {3: 10},
        "NEW": {5: 10, 6: 20},
    }
    rows = [
        raw_row(ticker, march_date(day), float(close))
        for ticker in closes
        for day, close in closes[ticker].items()
    ]
    constituent_rows = [
        *universe_rows(march_date(3), "A.B", "A-B", "HALTED", "NEW"),
        *universe_rows(march_date(5), "A.B", "NEW"),
        *universe_rows(march_date(6), None),
        *universe_rows(march_date(8), "HALTED"),
        *universe_rows(march_date(9), "A.B"),
    ]
    prices = with_returns(stage_prices(table("raw_prices", *rows)))
    actual = values(
        equal_weight_portfolio(prices, table("universe_symbols", *constituent_rows))
    )
    assert [
        (price_date.day, universe_date.day, num_holdings)
        for price_date, universe_date, num_holdings, *_ in actual
    ] == [
        (4, 3, 2),
        (5, 3, 2),
        (6, 5, 2),
        (7, 6, 0),
        (10, 9, 1),
    ]
    np.testing.assert_allclose(
        [row[3:] for row in actual],
        [(150, 1), (200, 0), (250, 0.5), (250, 1), (275, 1)],
    )
