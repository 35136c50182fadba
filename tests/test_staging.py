"""Tests for price bar deduplication and the maintenance jobs that depend on it."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quotemill.operators.price_versions import build_price_versions
from quotemill.operators.staging import (
    clean_prices,
    register_staging_view,
    stage_prices,
)
from quotemill.plans.upkeep import (
    RowCountMismatchError,
    archive_superseded,
    validate_prices,
)
from quotemill.plans.warehouse import QUARANTINE, RAW_ARCHIVE, RAW_TABLE
from quotemill.queries.inputs import Inputs
from quotemill.queries.statements import statement
from quotemill.schemas import SchemaError
from quotemill.sources.store import Transaction
from tests.comparison import assert_same_rows, run_sql
from tests.rows import raw_row, table, values

LATER_TIMESTAMP = datetime(2025, 4, 1)


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        ({"load_date": date(2025, 6, 1)}, {"extracted_at": LATER_TIMESTAMP}),
        ({"extracted_at": LATER_TIMESTAMP}, {"extracted_at": None}),
        ({"source_file": "z"}, {"load_date": date(2025, 6, 1)}),
        ({"source_file": "～"}, {"source_file": "\U0001f4c8"}),
        ({"close": math.inf}, {"close": math.nan}),
        ({"open": math.nan}, {"open": None}),
    ],
)
def test_deduplication_keeps_highest_precedence_row(loser, winner):
    raw_df = table(
        "raw_prices",
        raw_row("AAA", volume=2, **loser),
        raw_row(" aaa", volume=1, **winner),
    )
    assert values(stage_prices(raw_df), "ticker", "volume") == [("AAA", 1)]


def test_whitespace_ticker_is_kept_unless_drop_blank_tickers_is_set(spark):
    raw_df = table(
        "raw_prices",
        raw_row("  "),
        raw_row(""),
        raw_row(None),
        raw_row(day=None),
        raw_row(close=None),
    )
    register_staging_view(stage_prices(raw_df))
    assert values(spark.sql("SELECT ticker FROM stage_prices")) == [("",)]
    assert stage_prices(raw_df, drop_blank_tickers=True).isEmpty()


def test_raw_table_with_wrong_column_type_is_rejected():
    with pytest.raises(SchemaError, match="volume should be decimal"):
        stage_prices(table("raw_prices").withColumn("volume", F.lit(1.0)))


def test_invalid_latest_row_is_quarantined_with_all_failed_checks_and_no_fallback(
    store,
):
    raw_df = table(
        "raw_prices",
        raw_row("GOOD", volume=None),
        raw_row("BAD"),
        raw_row("BAD", extracted_at=LATER_TIMESTAMP, open=None, volume=-1),
        raw_row("OLD", date(2019, 12, 29)),
    )
    assert values(validate_prices(store, stage_prices(raw_df)), "ticker") == ["GOOD"]
    assert values(store.read(QUARANTINE), "ticker", "failed_checks") == [
        ("BAD", ["open_price_positive", "open_within_range", "volume_not_negative"]),
        ("OLD", ["in_calendar", "on_weekday"]),
    ]


@pytest.mark.parametrize("max_window_rows", [1, 50])
def test_price_versions_match_sql_when_skewed_keys_are_split_across_tasks(
    spark, hostile_dir, as_if_large, max_window_rows
):
    versions_df = build_price_versions(
        clean_prices(Inputs(spark, hostile_dir).raw), max_window_rows
    )
    assert_same_rows(
        versions_df.toArrow(), run_sql(statement("price_version_history"), hostile_dir)
    )


def test_archiving_preserves_raw_rows_and_staged_prices(spark, hostile_dir):
    inputs = Inputs(spark, hostile_dir)
    raw_store = inputs.new_warehouse(RAW_TABLE).raw
    for _ in range(2):
        archive_superseded(raw_store, date(2026, 1, 1))
        active_df = raw_store.read(RAW_TABLE)
        archive_df = raw_store.read(RAW_ARCHIVE)
        assert "replaced_prices.parquet" in values(archive_df, "source_file")
        assert_same_rows(active_df.union(archive_df).toArrow(), inputs.raw.toArrow())
        assert_same_rows(stage_prices(active_df).toArrow(), inputs.staged.toArrow())


def test_archiving_does_not_commit_on_row_count_mismatch(store, monkeypatch):
    store.replace(RAW_TABLE, table("raw_prices", raw_row()))
    monkeypatch.setattr(Transaction, "distribute", lambda *_, **__: None)
    with pytest.raises(RowCountMismatchError):
        archive_superseded(store, date(2026, 1, 1))
    assert store.read(RAW_TABLE).count() == 1
