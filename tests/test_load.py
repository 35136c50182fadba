"""Tests for idempotent file loading."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotemill.plans.load import (
    LoadAbortedError,
    LoadSummary,
    OnError,
    bootstrap,
    catch_up_daily_loads,
    load_files,
    load_landing,
)
from quotemill.plans.warehouse import LOAD_LOG, RAW_TABLE, REJECTED_ROWS
from quotemill.schemas import RAW_PRICES
from quotemill.sources.files import Folder
from tests.rows import (
    DAY,
    RUN_TIMESTAMP,
    landing_path,
    landing_row,
    raw_row,
    table,
    values,
)


@pytest.fixture
def files():
    valid_row = landing_row("good")
    invalid_row = landing_row("bad", ticker="ELEVENCHARS", volume=math.inf)
    return table(
        "landing_prices", valid_row, valid_row, landing_row("bad"), invalid_row
    )


def test_load_casts_values_to_raw_schema(store):
    volumes = [0.5, -2.5, 1.49, math.nan, 1e19]
    load_files(
        store,
        table("landing_prices", *[landing_row(volume=volume) for volume in volumes]),
        RUN_TIMESTAMP,
    )
    raw = store.read(RAW_TABLE)
    assert values(raw, "volume") == [None, -3, 1, 1, 10**19]
    assert set(values(raw, "date", "extracted_at", "load_date", "source_file")) == {
        (DAY, RUN_TIMESTAMP, DAY, landing_path())
    }


def test_rerun_retries_only_failed_files_unless_forced(store, files):
    summaries = [
        load_files(store, files, RUN_TIMESTAMP, force) for force in (False, False, True)
    ]
    assert summaries == [
        LoadSummary(2, 2, 1, 2),
        LoadSummary(1, 0, 1, 2),
        LoadSummary(2, 2, 1, 4),
    ]
    assert (
        values(store.read(LOAD_LOG), "status", "rows_loaded")
        == [("LOADED", 2)] * 2 + [("LOAD_FAILED", 0)] * 3
    )


def test_failure_before_commit_does_not_lose_or_duplicate_rows(
    store, files, monkeypatch
):
    def fail_rename(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_rename)
        load_files(store, files, RUN_TIMESTAMP)
    assert store.latest().tables == []
    assert load_files(store, files, RUN_TIMESTAMP).total_rows_in_table == 2


def test_aborted_load_reports_file_and_column_and_commits_nothing(store, files):
    with pytest.raises(LoadAbortedError, match="bad_prices.parquet, column ticker"):
        load_files(store, files, RUN_TIMESTAMP, on_error=OnError.ABORT)
    assert store.latest().tables == []


def test_quarantine_stores_entire_file_with_rejection_reason(store, files):
    load_files(store, files, RUN_TIMESTAMP, on_error=OnError.QUARANTINE_FILE)
    rejected_rows = values(store.read(REJECTED_ROWS), "file_path", "reason")
    assert (
        rejected_rows
        == [(landing_path("bad"), "ticker: longer than 10 characters")] * 2
    )


def test_catch_up_stores_only_loads_before_first_invalid_file(store):
    def make_landing_row(name, day_offset, **overrides):
        return landing_row(
            name, modified_at=RUN_TIMESTAMP + timedelta(days=day_offset), **overrides
        )

    landing_rows = [
        make_landing_row("a", 0),
        make_landing_row("b", 1),
        make_landing_row("c", 3),
        make_landing_row("d", 3, date=2**62),
        make_landing_row("e", 4),
    ]
    report = catch_up_daily_loads(store, table("landing_prices", *landing_rows))
    assert [row[1:] for row in values(report)] == [
        ("LOADED", 1, 0, 1, 1),
        ("LOADED", 1, 0, 1, 2),
        ("ABORTED", 2, 1, 0, 2),
        ("ABORTED", 3, 1, 0, 2),
    ]
    assert values(store.read(RAW_TABLE), "load_date") == [DAY, DAY + timedelta(days=1)]
    daily_log_counts = (
        store.read(LOAD_LOG)
        .groupBy(F.col("loaded_at").cast("date").alias("day"))
        .count()
    )
    assert values(daily_log_counts) == values(report, "load_day", "files_taken")
    errors = dict(values(store.read(LOAD_LOG), "source_file", "first_error"))
    assert "d_prices.parquet, column date" in errors[landing_path("e")]


def test_bootstrap_is_idempotent(warehouse, files):
    for _ in range(2):
        assert values(bootstrap(warehouse, files, RUN_TIMESTAMP)) == [(2, 1, DAY, DAY)]
        assert warehouse.raw.read(LOAD_LOG).count() == 2
    assert all(layer.folder.exists() for layer in warehouse.layers)
    assert warehouse.raw.read(RAW_TABLE).schema == RAW_PRICES


def test_load_reports_status_per_file(store, files):
    load_files(store, table("landing_prices", landing_row("known")), RUN_TIMESTAMP)
    extra_files = table(
        "landing_prices", landing_row("known"), landing_row(file_path="upload.tmp")
    )
    summary = load_landing(store, files.union(extra_files), RUN_TIMESTAMP)
    assert summary == LoadSummary(2, 2, 1, 3)
    assert values(summary.files.drop("modified_at")) == [
        (
            landing_path("bad"),
            "LOAD_FAILED",
            2,
            0,
            1,
            "ticker,volume",
            "ticker: longer than 10 characters",
        ),
        (landing_path("good"), "LOADED", 2, 2, 0, None, None),
        (landing_path("known"), "SKIPPED", 0, 0, 0, None, None),
        ("upload.tmp", "IGNORED", 0, 0, 0, None, None),
    ]


def test_total_row_count_reflects_external_appends_and_overwrites(store, files):
    assert load_files(store, files, RUN_TIMESTAMP).total_rows_in_table == 2
    with store.transaction() as txn:
        txn.append(RAW_TABLE, table("raw_prices", raw_row()))
    assert load_files(store, files, RUN_TIMESTAMP).total_rows_in_table == 3
    with store.transaction() as txn:
        txn.create(RAW_TABLE, RAW_PRICES)
    assert load_files(store, files, RUN_TIMESTAMP).total_rows_in_table == 0


@pytest.mark.parametrize("write", ["append", "replace"])
@pytest.mark.parametrize(("column", "limit"), [("ticker", 10), ("source_file", 500)])
def test_raw_table_enforces_string_length_limits_on_write(store, write, column, limit):
    store.replace(RAW_TABLE, table("raw_prices", raw_row(**{column: "é" * limit})))
    with pytest.raises(
        SparkRuntimeException, match=f"{column} holds at most"
    ), store.transaction() as txn:
        getattr(txn, write)(
            RAW_TABLE, table("raw_prices", raw_row(**{column: "x" * (limit + 1)}))
        )
    assert values(store.read(RAW_TABLE), column) == ["é" * limit]
