"""Tests for slowly changing dimension (SCD) Type 2 history."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quotemill.functions.times import wall_time_literal
from quotemill.operators.history import (
    apply_snapshot,
    membership_spells,
    rebuild_history,
    repair_history,
)
from quotemill.operators.sectors import assign_sectors, sector_map_from_rules
from quotemill.plans.marts import update_history
from quotemill.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.rows import universe_rows, sector_feed_row, table, values, version

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1, 10) for month in (1, 2, 3))


def sector_map(**sectors):
    return table(
        "sector_map",
        *[
            dict(ticker=ticker, sector=sector, rule_no=1)
            for ticker, sector in sectors.items()
        ]
    )


def snapshot(store, snapshot_at, **sectors):
    rules = sector_map(**sectors)
    return update_history(store, rules.select("ticker"), rules, snapshot_at)


def test_history_tracks_updates_deletes_and_reinserts(store):
    snapshot(store, JANUARY, A="Energy", B="Energy", C="Energy")
    snapshot(store, FEBRUARY, A="Energy", B="Consumer")
    history = snapshot(store, MARCH, A="Energy", B="Consumer", C="Energy")
    assert values(history, "ticker", "dbt_valid_from", "dbt_valid_to", "sector") == [
        ("A", JANUARY, None, "Energy"),
        ("B", JANUARY, FEBRUARY, "Energy"),
        ("B", FEBRUARY, None, "Consumer"),
        ("C", JANUARY, FEBRUARY, "Energy"),
        ("C", MARCH, None, "Energy"),
    ]
    assert values(
        snapshot(store, datetime(2025, 4, 1), A="Energy", B="Consumer", C="Energy")
    ) == values(history)


def test_versions_with_same_valid_from_have_unique_scd_ids(store):
    for sector in ("Energy", "Consumer", "Energy"):
        history = snapshot(store, JANUARY, A=sector)
    assert len(set(values(history, "dbt_scd_id"))) == 3


def test_sector_change_detection_is_null_safe():
    existing_history = table(
        "company_snapshot", version("A", None, JANUARY), version("B", "Energy", JANUARY)
    )
    history = apply_snapshot(existing_history, sector_map(A=None, B=None), MARCH)
    versions = values(history, "ticker", "sector", "dbt_valid_to")
    assert versions == [("A", None, None), ("B", None, None), ("B", "Energy", MARCH)]


def test_assign_sectors_uses_first_matching_rule_and_defaults_to_other(spark):
    tickers = sector_map(XOM="", xom="", V="").select("ticker")
    default_map = sector_map_from_rules(spark)
    assert values(assign_sectors(tickers, default_map)) == [
        ("V", "Financials"),
        ("XOM", "Energy"),
        ("xom", "Other"),
    ]
    overlapping_map = sector_map_from_rules(
        spark, {"Technology": "V", "Consumer": "V XOM xom"}
    )
    assert values(assign_sectors(tickers, overlapping_map), "sector") == [
        "Consumer",
        "Consumer",
        "Technology",
    ]


def test_snapshot_with_only_null_tickers_still_records_deletes():
    feed = table(
        "sector_feed",
        sector_feed_row(0, "A", "Technology"),
        sector_feed_row(0, "A", "Energy", delay_days=5),
        sector_feed_row(1, "A", "Energy"),
        sector_feed_row(2, None, "Energy"),
        sector_feed_row(3, "A", "Energy"),
        sector_feed_row(4, "A", None),
    )
    versions = values(
        rebuild_history(feed), "version_no", "sector", F.day("valid_to"), "end_reason"
    )
    assert versions == [
        (1, "Energy", 3, "deleted"),
        (2, "Energy", 5, "changed"),
        (3, None, None, None),
    ]


@pytest.mark.parametrize("day_no", [0, 3, 4.5, 5, 8])
def test_repair_from_any_snapshot_matches_full_rebuild(spark, hostile_dir, day_no):
    feed = read_table(spark, hostile_dir, "sector_feed")
    since = sector_feed_row(day_no, None, None)["snapshot_at"]
    is_on_time = F.col("received_at") == F.col("snapshot_at")
    stale_history = rebuild_history(
        feed.filter((F.col("snapshot_at") < wall_time_literal(since)) | is_on_time)
    )
    assert_same_rows(
        repair_history(stale_history, feed, since).toArrow(),
        rebuild_history(feed).toArrow(),
    )


def test_dot_and_dash_symbol_variants_extend_same_membership_interval():
    days = [date(2025, month, 1) for month in range(1, 5)]
    symbol_lists = [("B.A", "B-A"), ("B-A",), (None,), ("B.A",)]
    rows = [
        row
        for day, symbols in zip(days, symbol_lists, strict=True)
        for row in universe_rows(day, *symbols)
    ]
    intervals = membership_spells(table("universe_symbols", *rows))
    assert values(intervals) == [
        ("B-A", days[0], days[2], 2),
        ("B-A", days[3], None, 1),
    ]
