"""Tests for refetch planning and price repairs, using small series that are easy to verify by hand."""

from datetime import date, datetime

import pytest

from quotemill.analytics.repairs import rebased_bars, refetch_plan, unit_error_repairs
from quotemill.operators.extraction import get_current_universe
from quotemill.operators.staging import clean_prices, stage_prices
from quotemill.operators.validation import usable_prices
from tests.rows import universe_rows, raw_row, table, values, weekdays

DAYS = weekdays(30, date(2025, 3, 3))


def usable(*rows):
    return usable_prices(stage_prices(table("raw_prices", *rows)))


def make_price_rows(ticker, closes):
    return [
        raw_row(ticker, day, float(close))
        for day, close in zip(DAYS, closes, strict=False)
        if close
    ]


def test_refetch_plan_merges_nearby_issues_and_catches_up_only_current_members():
    closes = [1, None, 3, *[4] * 5, *range(9, 21), None, *range(22, 31)]
    prices = usable(
        *make_price_rows("HOLES", closes),
        *make_price_rows("WHOLE", range(1, 31)),
        *make_price_rows("LEFT", [1, 2])
    )
    run_date = date(2025, 4, 15)
    universe = get_current_universe(
        table("universe_symbols", *universe_rows(DAYS[0], "WHOLE", "NEW")), run_date
    )
    assert values(refetch_plan(prices, universe, run_date, look_back_days=14)) == [
        ("HOLES", date(2025, 3, 4), date(2025, 3, 13), 1, 1, False),
        ("HOLES", date(2025, 3, 31), date(2025, 4, 1), 1, 0, False),
        ("NEW", date(2025, 4, 1), run_date, 0, 0, True),
        ("WHOLE", date(2025, 4, 14), run_date, 0, 0, True),
    ]


def test_refetch_plan_is_empty_on_monday_when_member_has_friday_price():
    universe = get_current_universe(
        table("universe_symbols", *universe_rows(DAYS[0], "A")), DAYS[5]
    )
    assert (
        values(
            refetch_plan(usable(*make_price_rows("A", range(1, 6))), universe, DAYS[5])
        )
        == []
    )


def test_repairs_single_bar_spike_but_not_reverse_split():
    prices = usable(
        *make_price_rows("CENTS", [5, 510, 5.2, 50, 5]),
        *make_price_rows("MERGED", [5, 50, 51]),
        *make_price_rows("WILD", [5, 25, 5])
    )
    repairs = values(
        unit_error_repairs(prices), "ticker", "scale", "close_price", "adj_close_price"
    )
    assert repairs == [("CENTS", 10, 5, 5), ("CENTS", 100, 5.1, 5.1)]


@pytest.mark.parametrize(
    ("overlap", "expected", "unlinked"),
    [(1, [50] * 5, []), (0, [100, 100, 50, 50, 50], [2])],
)
def test_rebases_older_extracts_for_later_split_when_extracts_overlap(
    overlap, expected, unlinked
):
    before_split = make_price_rows("A", [100] * (2 + overlap))
    split_overrides = dict(adj_close=50.0, extracted_at=datetime(2025, 4, 1))
    after_split = [
        row | split_overrides for row in make_price_rows("A", [None, None, 100, 50, 50])
    ]
    raw = table("raw_prices", *before_split, *after_split)
    bars = rebased_bars(usable_prices(stage_prices(raw)), clean_prices(raw))
    assert [
        price for _, price in values(bars, "price_date", "adj_high_price")
    ] == expected
    assert values(bars.filter("NOT is_linked"), "price_date") == [
        DAYS[index] for index in unlinked
    ]
