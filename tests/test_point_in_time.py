"""Tests for point-in-time joins between prices and company versions."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotemill.analytics.sectors import most_volatile
from quotemill.operators import point_in_time
from quotemill.operators.facts import build_daily_fact, join_company_versions
from quotemill.operators.point_in_time import (
    ValidityRule,
    join_overlapping_spans,
    join_spans,
    look_up_as_of,
    build_version_spans,
)
from quotemill.operators.staging import stage_prices
from quotemill.queries.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.rows import companies, raw_row, table, values, version


def march_timestamp(day, hour=10):
    return datetime(2025, 3, day, hour)


@pytest.fixture
def week():
    return stage_prices(
        table(
            "raw_prices",
            *[raw_row("A", date(2025, 3, day), open=5.0 + day) for day in range(3, 8)],
        )
    )


def sectors_by_day(df):
    return "".join(sector or "-" for _, sector in values(df, "price_date", "sector"))


@pytest.mark.parametrize(
    ("rule", "expected"), [(ValidityRule.DAY, "-xzz-"), (ValidityRule.INSTANT, "--xz-")]
)
def test_validity_rules_differ_on_change_date_except_at_midnight(week, rule, expected):
    history = companies(
        version("A", "x", march_timestamp(4), march_timestamp(5)),
        version("A", "y", march_timestamp(5), march_timestamp(5, 15)),
        version("A", "z", march_timestamp(5, 15), march_timestamp(7, 0)),
    )
    assert (
        sectors_by_day(look_up_as_of(week, history, "sector", "sector", rule))
        == expected
    )


def test_nested_version_takes_precedence_in_lookup_but_duplicates_fact_rows(week):
    history = companies(
        version("A", "z", march_timestamp(1)),
        version("A", "y", march_timestamp(4), march_timestamp(6)),
    )
    assert sectors_by_day(look_up_as_of(week, history, "sector", "sector")) == "zyyzz"
    assert sectors_by_day(join_company_versions(week, history)) == "zyzyzzz"


def test_overlapping_span_resolution_matches_brute_force():
    rng, versions, expected = random.Random(0), [], {}
    for ticker in [
        f"T{count}" for count in (1, 2, 3, 5, 9, 40, 300) for _ in range(count)
    ]:
        start = march_timestamp(1, rng.randrange(3)) + timedelta(
            days=rng.randrange(400)
        )
        days, sector = rng.choice([0, 1, 2, 7, 30, 300]), rng.choice("xyz")
        versions.append(version(ticker, sector, start, start + timedelta(days=days)))
        for day in (start.date() + timedelta(days=offset) for offset in range(days)):
            expected[ticker, day] = max(
                expected.get((ticker, day), ()), (start, sector)
            )
    spans = point_in_time.resolve_overlapping_spans(companies(*versions))
    days = spans.select(
        "ticker", F.explode(F.sequence("first_day", F.date_sub("end_day", 1))), "sector"
    )
    assert values(days) == sorted(
        (*key, sector) for key, (_, sector) in expected.items()
    )


def test_sparse_table_size_scales_near_linearly_with_open_versions():
    def count_entries(num_versions):
        history = companies(
            *[
                version("A", "x", march_timestamp(1) + timedelta(days=day))
                for day in range(num_versions)
            ]
        )
        return point_in_time._build_sparse_table_entries(
            point_in_time._get_candidate_spans(history, ValidityRule.DAY)
        ).count()

    assert count_entries(8_000) < 2.2 * count_entries(4_000)


def test_extend_first_version_backfills_earlier_dates_but_not_gaps(week):
    history = companies(
        version("A", "x", march_timestamp(5), march_timestamp(5, 15)),
        version("A", "y", march_timestamp(7)),
    )
    assert sectors_by_day(join_company_versions(week, history)) == "----y"
    extended = join_company_versions(week, history, extend_first_version=True)
    assert sectors_by_day(extended) == "xx--y"
    assert values(extended.filter("backfilled"), F.day("price_date")) == [3, 4]


def test_salting_skewed_tickers_preserves_join_results(spark, hostile_dir, as_if_large):
    inputs = Inputs(spark, hostile_dir)
    bars = inputs.staged.select("ticker", "price_date")
    spans = build_version_spans(inputs.companies)
    assert_same_rows(
        join_overlapping_spans(bars, spans, spans_per_lane=2).toArrow(),
        join_spans(bars, spans).toArrow(),
    )


def test_report_counts_duplicate_versions_without_join_explosion(week):
    history = companies(*[version("A", "x", march_timestamp(1))] * 30_000)
    report = most_volatile(build_daily_fact(week, history), history, date(2025, 1, 1))
    assert values(report, "trading_days") == [5 * 30_000**2]


def test_null_volatility_sorts_before_nan_and_numbers():
    closes = {
        "STEADY": [10.0, 10.1],
        "WILD": [5.0, 20.0],
        "BROKEN": [10.0, float("nan")],
        "NEW": [10.0],
    }
    rows = [
        raw_row(t, date(2025, 3, 3 + i), close, open=10.0)
        for t in closes
        for i, close in enumerate(closes[t])
    ]
    history = companies(
        *[version(ticker, "x", march_timestamp(1)) for ticker in closes]
    )
    report = most_volatile(
        build_daily_fact(stage_prices(table("raw_prices", *rows)), history),
        history,
        date(2025, 1, 1),
        3,
    )
    assert [row.ticker for row in report.collect()] == ["NEW", "BROKEN", "WILD"]
