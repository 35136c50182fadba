"""Tests for withdrawing loaded source files and repairing the fact table."""

from datetime import date, datetime

import pytest

from quotemill.plans.marts import MartBuild, MartOptions
from quotemill.plans.warehouse import FACT, RAW_TABLE
from quotemill.plans.withdraw import withdraw_files
from quotemill.queries import marts
from quotemill.queries.statements import statement
from quotemill.sources.store import Transaction
from tests.comparison import assert_same_rows, run_sql
from tests.rows import RUN_TIMESTAMP, raw_row, table, values

LAST_SPRING = date(2024, 5, 2)
LATER = datetime(2025, 4, 1)


def build_fact_table(warehouse, incremental=False):
    MartBuild(
        warehouse,
        table("sector_map"),
        RUN_TIMESTAMP,
        MartOptions(incremental=incremental),
    ).run(stop_after=FACT)


def run_withdrawal(warehouse, *paths):
    withdrawal = withdraw_files(
        warehouse, table("load_history", *[dict(source_file=path) for path in paths])
    )
    return withdrawal.fell_back, withdrawal.disappeared


def close_prices_by_ticker(warehouse):
    return dict(values(warehouse.analytics.read(FACT), "ticker", "close_price"))


@pytest.fixture
def loaded(warehouse):
    rows = [
        raw_row("FALLS", close=1.0),
        raw_row("FALLS", close=2.0, source_file="bad", extracted_at=LATER),
        raw_row("GOES", close=3.0, source_file="bad"),
        raw_row("STAYS", LAST_SPRING, close=4.0, source_file="bad"),
        raw_row("STAYS", LAST_SPRING, close=5.0, extracted_at=LATER),
    ]
    warehouse.raw.replace(RAW_TABLE, table(RAW_TABLE, *rows))
    return warehouse


@pytest.mark.parametrize("incremental", [False, True])
def test_withdrawal_reverts_or_deletes_prices_and_persists_across_rebuilds(
    loaded, incremental
):
    build_fact_table(loaded, incremental)
    raw_snapshot = loaded.raw.latest()
    fact_snapshot = loaded.analytics.latest()
    assert run_withdrawal(loaded, "bad", "unknown") == (1, 1)
    assert close_prices_by_ticker(loaded) == {"FALLS": 1, "STAYS": 5}
    assert loaded.raw.latest().folders(RAW_TABLE) == raw_snapshot.folders(RAW_TABLE)
    assert loaded.analytics.latest().folders(
        FACT, ["2024-04-01"]
    ) == fact_snapshot.folders(FACT, ["2024-04-01"])

    assert run_withdrawal(loaded, "bad") == (0, 0)
    assert (loaded.raw.latest().number, loaded.analytics.latest().number) == (
        raw_snapshot.number + 1,
        fact_snapshot.number + 1,
    )
    build_fact_table(loaded, incremental)
    assert close_prices_by_ticker(loaded) == {"FALLS": 1, "STAYS": 5}


def test_failed_repair_leaves_fact_unchanged_and_completes_on_next_run(
    loaded, monkeypatch
):
    build_fact_table(loaded)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Transaction, "replace", None)
        run_withdrawal(loaded, "bad")
    assert close_prices_by_ticker(loaded) == {"FALLS": 2, "GOES": 3, "STAYS": 5}
    assert run_withdrawal(loaded) == (1, 1)


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_repaired_fact_matches_rebuild_from_remaining_rows(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        WITH bad AS (
            SELECT source_file FROM ({statement("load_reconciliation")})
            WHERE contains(source_file, 'date=test') OR verdict = 'count_differs'
        ), former AS ({statement("stage_prices")}), remaining AS (FROM raw_prices ANTI JOIN bad USING (source_file))
        SELECT fact.*, source_file_path IN (FROM bad) AS fell_back
        FROM ({statement("fct_daily_prices").replace("FROM raw_prices", "FROM remaining")}) fact
        JOIN former USING (ticker, price_date)"""
    assert_same_rows(
        marts.withdraw_loaded_files(spark, data_dir).toArrow(),
        run_sql(expected_sql, data_dir),
    )
