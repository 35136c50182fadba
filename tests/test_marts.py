"""Tests for the scheduled entry points, from vendor batch ingestion to mart builds and data tests."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quotemill.operators.facts import build_daily_fact
from quotemill.operators.quality import HISTORY_TESTS
from quotemill.operators.sectors import sector_map_from_rules
from quotemill.plans.daily import DailyIngest
from quotemill.plans.fact import FactOptions, read_fact_slice
from quotemill.plans.load import LoadAbortedError
from quotemill.plans.marts import TEST_STAGE, MartBuild, MartOptions, check_warehouse
from quotemill.plans.runs import Status
from quotemill.plans.warehouse import (
    COMPANIES,
    COMPANY_HISTORY,
    FACT,
    RAW_TABLE,
    TEST_RESULTS,
)
from quotemill.queries import marts
from quotemill.queries.inputs import IMMEDIATE_RETRY_POLICY, Inputs
from quotemill.queries.statements import statement
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    RUN_TIMESTAMP,
    landing_row,
    universe_rows,
    quote_row,
    raw_row,
    table,
    values,
)


def derive_input_tables(output_dir, source_dir, **sql_overrides):
    """Write input tables to a new ``output_dir``, deriving each with SQL from the tables in ``source_dir``."""
    output_dir.mkdir()
    for name in ("raw_prices", "sector_map", "company_snapshot"):
        pq.write_table(
            run_sql(sql_overrides.get(name, f"FROM {name}"), source_dir),
            output_dir / f"{name}.parquet",
        )
    return output_dir


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_end_to_end_refresh_matches_reference_sql(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    raw_prices_sql = f"""FROM raw_prices UNION ALL FROM ({statement("load_raw_new_files")})
                UNION ALL SELECT *, 'published' FROM ({statement("daily_ingest_run")})"""
    loaded_dir = derive_input_tables(
        tmp_path / "loaded", data_dir, raw_prices=raw_prices_sql
    )
    updated_dir = derive_input_tables(
        tmp_path / "updated",
        loaded_dir,
        company_snapshot=statement("company_snapshot_apply"),
    )
    assert_same_rows(
        marts.end_to_end_refresh(spark, data_dir).toArrow(),
        run_sql(statement(FACT), updated_dir),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_mart_build_counts_match_reference_sql(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    updated_dir = derive_input_tables(
        tmp_path / "updated",
        data_dir,
        company_snapshot=statement("company_snapshot_apply"),
    )
    results = run_sql(statement("data_tests"), updated_dir).to_pylist()
    expected = []
    for model, key in (
        ("company_snapshot", "ticker, dbt_valid_from"),
        ("dim_company", "company_key"),
        ("dim_date", "date_key"),
        ("fct_daily_prices", "price_key"),
        ("stage_prices", "ticker, price_date"),
    ):
        relation = model if model == "company_snapshot" else f"({statement(model)})"
        [counts] = run_sql(
            f"SELECT count(*), count(DISTINCT ({key})) FROM {relation}", updated_dir
        ).to_pylist()
        passed = [
            result["passed"] for result in results if result["model_name"] == model
        ]
        expected.append((model, *counts.values(), len(passed), passed.count(False)))
    assert values(marts.marts_build(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("tables", "extend"), [("sample_dir", False), ("hostile_dir", True)]
)
def test_incremental_fact_builds_match_full_build(spark, request, tables, extend):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    warehouse = inputs.new_warehouse(COMPANY_HISTORY)
    options = MartOptions(FactOptions(extend_first_version=extend), incremental=True)
    for load_filter, run_at in (
        ("load_date < '2025-06-12'", RUN_TIMESTAMP),
        ("load_date >= '2025-06-12'", datetime(2025, 5, 2)),
    ):
        with warehouse.raw.transaction() as txn:
            txn.append(RAW_TABLE, inputs.raw.filter(load_filter))
        sector_map = (
            inputs.table("sector_map")
            if run_at == RUN_TIMESTAMP
            else table("sector_map")
        )
        MartBuild(warehouse, sector_map, run_at, options).run(
            IMMEDIATE_RETRY_POLICY, stop_after=FACT
        ).raise_on_failure()
    full_build = build_daily_fact(
        inputs.staged, warehouse.analytics.read(COMPANIES), extend
    )
    assert_same_rows(warehouse.analytics.read(FACT).toArrow(), full_build.toArrow())


def make_mart_build(warehouse, sector="Energy", run_at=RUN_TIMESTAMP, **options):
    sector_map = sector_map_from_rules(warehouse.spark, {sector: "AAA"})
    return MartBuild(warehouse, sector_map, run_at, MartOptions(FactOptions(**options)))


@pytest.fixture
def loaded(warehouse):
    rows = [
        raw_row(ticker, day)
        for ticker in ("BBB", "AAA")
        for day in (DAY, date(2025, 1, 2), date(2024, 5, 2))
    ]
    warehouse.raw.replace(RAW_TABLE, table("raw_prices", *rows))
    return warehouse


def test_sector_change_fails_ticker_uniqueness_but_passes_history_tests(loaded):
    first_run = make_mart_build(loaded, extend_first_version=True).run(
        IMMEDIATE_RETRY_POLICY
    )
    assert first_run.stages[TEST_STAGE].summary == {
        "passed": True,
        "tests_run": 16,
        "failed_tests": [],
    }
    second_run = make_mart_build(
        loaded, "Consumer", datetime(2025, 4, 1), extend_first_version=True
    ).run(IMMEDIATE_RETRY_POLICY)
    assert second_run.stages[TEST_STAGE].summary["failed_tests"] == [
        "unique(dim_company.ticker)"
    ]
    assert loaded.analytics.read(TEST_RESULTS).count() == 16
    assert (
        loaded.analytics.read(COMPANIES)
        .select("dbt_loaded_at")
        .dropna()
        .distinct()
        .count()
        == 1
    )
    assert check_warehouse(loaded, HISTORY_TESTS).passed


def test_model_failure_skips_downstream_models_and_restart_adds_no_versions(
    loaded, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            "quotemill.plans.marts.dim_company",
            lambda history, _: history.select("no_such_column"),
        )
        report = make_mart_build(loaded).run(IMMEDIATE_RETRY_POLICY)
    assert (report.stages[COMPANIES].status, report.stages[FACT].status) == (
        Status.FAILED,
        Status.NOT_RUN,
    )
    history = values(loaded.analytics.read(COMPANY_HISTORY))

    report = make_mart_build(loaded).run(IMMEDIATE_RETRY_POLICY)
    assert (report.stages[COMPANY_HISTORY].status, report.error) == (
        Status.DONE_BEFORE,
        None,
    )
    assert values(loaded.analytics.read(COMPANY_HISTORY)) == history


def test_fact_is_clustered_and_slice_read_prunes_partitions(loaded):
    make_mart_build(loaded).run(IMMEDIATE_RETRY_POLICY, stop_after=FACT)
    march_slice = read_fact_slice(
        loaded.analytics, date(2025, 3, 1), date(2025, 3, 31), ["BBB"]
    )
    assert values(march_slice, "price_date", "ticker") == [(DAY, "BBB")]
    [file_uri] = march_slice.inputFiles()
    stored = pq.ParquetFile(file_uri.removeprefix("file://")).read().to_pydict()
    assert (stored["price_date"], stored["ticker"]) == (
        [date(2025, 1, 2)] * 2 + [DAY] * 2,
        ["AAA", "BBB"] * 2,
    )


def ingest(warehouse, volume=7.5):
    quotes = table(
        "vendor_quotes",
        quote_row(1, date(2025, 2, 28), ("A", "Close", 1.0), ("A", "Volume", volume)),
    )
    return DailyIngest(
        warehouse,
        table("universe_symbols", *universe_rows(DAY, "A")),
        quotes,
        DAY,
        RUN_TIMESTAMP,
    )


def test_ingest_is_idempotent_after_journal_loss(warehouse, store):
    ingest(warehouse).run(IMMEDIATE_RETRY_POLICY).raise_on_failure()
    warehouse.journal = store
    assert (
        ingest(warehouse)
        .run(IMMEDIATE_RETRY_POLICY)
        .stages["load"]
        .summary["rows_loaded_this_run"]
        == 0
    )
    [(volume, source_file)] = values(
        warehouse.raw.read(RAW_TABLE), "volume", "source_file"
    )
    assert volume == 8
    assert warehouse.published.folder.exists(source_file)
    assert source_file.startswith("raw/stock_prices/date=2025-03-03/")


def test_invalid_extract_fails_ingest_but_refresh_loads_other_files(warehouse):
    failing_ingest = ingest(warehouse, math.inf)
    assert isinstance(
        failing_ingest.run(IMMEDIATE_RETRY_POLICY).error, LoadAbortedError
    )
    report = failing_ingest.refresh(
        table("landing_prices", landing_row()),
        make_mart_build(warehouse),
        IMMEDIATE_RETRY_POLICY,
        stop_after=FACT,
    )
    assert "column volume" in report.stages["load_extract"].summary["refused"]
    assert values(warehouse.analytics.read(FACT), "ticker") == ["AAA"]
