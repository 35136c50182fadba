"""Tests for extracting and publishing runs."""

import math
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill.plans.extract import (
    ExtractSummary,
    EmptyExtractError,
    read_extract,
    run_extract,
)
from quotemill.plans.publish import (
    IncompleteCopyError,
    RunNotFoundError,
    publish_extract,
    publish_run,
    sync_runs,
)
from quotemill.schemas import SchemaError
from quotemill.sources.files import Folder
from quotemill.sources.landing import PRICE_PREFIX, read_landing
from quotemill.sources.run_folders import RunFolders
from quotemill.sources.vendor import wide_to_quotes
from tests.rows import (
    DAY,
    RUN_TIMESTAMP,
    landing_row,
    universe_rows,
    quote_row,
    table,
    values,
)

FRIDAY = date(2025, 2, 28)


@pytest.fixture
def store(warehouse):
    return warehouse.extracts


def extract(store, *quotes, run_date=DAY, **options):
    universe = table(
        "universe_symbols",
        *universe_rows(date(2025, 1, 1), "OLD"),
        *universe_rows(FRIDAY, "A", "BRK.B"),
    )
    return run_extract(
        universe,
        table("vendor_quotes", *quotes),
        store,
        run_date,
        RUN_TIMESTAMP,
        **options,
    )


def parquet_files(store):
    return sorted(
        Path(store.folder.location.removeprefix("file:")).rglob("part-*.parquet")
    )


def test_all_bar_fields_come_from_latest_batch_with_close_price(store, caplog):
    summary = extract(
        store,
        quote_row(
            1, FRIDAY, ("A", "Close", 1.0), ("A", "Open", 1.0), ("OLD", "Close", 1.0)
        ),
        quote_row(
            2, FRIDAY, ("A", "Close", 2.0), ("A", "Close", 2.5), ("A", "Adj Close", 2.0)
        ),
        quote_row(3, FRIDAY, ("A", "Close", math.nan), ("A", "Open", 3.0)),
        quote_row(3, DAY, ("A", "Close", 4.0)),
        quote_row(3, FRIDAY - timedelta(days=1), ("A", "Close", 5.0)),
        look_back_days=3,
    )
    assert summary == ExtractSummary("2025-03-03", rows=1, tickers=1, skipped_tickers=1)
    assert "BRK-B" in caplog.text
    assert values(
        read_extract(store, "2025-03-03"), "date", "open", "close", "adj_close"
    ) == [(FRIDAY, None, 2.5, 2.0)]
    [file] = parquet_files(store)
    assert "date=2025-03-03" in file.parts
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_rerun_overwrites_only_its_own_partition(store):
    for run_date, close in ((DAY, 1.0), (date(2025, 3, 4), 2.0), (DAY, 3.0)):
        extract(store, quote_row(1, FRIDAY, ("A", "Close", close)), run_date=run_date)
    assert [
        values(read_extract(store, run), "close")
        for run in ("2025-03-03", "2025-03-04")
    ] == [[3], [2]]


def test_empty_extract_fails_without_writing(store):
    with pytest.raises(EmptyExtractError):
        extract(store, quote_row(1, FRIDAY, ("A", "Open", 1.0), ("OLD", "Close", 1.0)))
    assert not store.folder.exists()


def test_extract_validates_input_schemas(store):
    with pytest.raises(SchemaError, match="batch_id should be bigint but is missing"):
        run_extract(
            table("universe_symbols"),
            table("vendor_quotes").drop("batch_id"),
            store,
            DAY,
            RUN_TIMESTAMP,
        )


def test_extracts_wide_format_download(spark, store):
    wide_df = spark.sql(
        "SELECT '2025-02-28' AS Date, 1.5 AS `X.Y|Close`, 2 AS `A|Close`, 1.9 AS `A|Adj Close`"
    )
    run_extract(
        table("universe_symbols", *universe_rows(FRIDAY, "A")),
        wide_to_quotes(wide_df, 1),
        store,
        DAY,
        RUN_TIMESTAMP,
    )
    assert values(
        read_extract(store, "2025-03-03"), "ticker", "date", "close", "adj_close"
    ) == [("A", FRIDAY, 2, 1.9)]


def test_smoke_test_run_is_published_only_when_explicitly_named(warehouse):
    extract(
        warehouse.extracts, quote_row(1, FRIDAY, ("A", "Close", 1.0)), test_run=True
    )
    with pytest.raises(RunNotFoundError):
        publish_extract(warehouse.extracts, warehouse.published)
    assert (
        publish_extract(warehouse.extracts, warehouse.published, "test_2025-03-03").rows
        == 1
    )


@pytest.fixture
def landing():
    rewritten_row = landing_row(
        run="2025-03-04", close=3.0, modified_at=RUN_TIMESTAMP + timedelta(hours=1)
    )
    other_rows = [
        landing_row(run=run) for run in ("2025-03-03", "2025-03-04", "test_2025-03-05")
    ]
    return table("landing_prices", rewritten_row, rewritten_row, *other_rows)


def test_publish_selects_latest_non_test_run_and_is_idempotent(landing, warehouse):
    result = publish_run(landing, warehouse.published)
    files = parquet_files(warehouse.published)
    assert (result.target_prefix, result.was_copied) == (
        "raw/stock_prices/date=2025-03-04/",
        True,
    )
    assert all(result.target_prefix in str(file) for file in files)
    assert result.size_mb == pytest.approx(
        sum(file.stat().st_size for file in files) / 2**20, abs=0.01
    )

    assert not publish_run(landing, warehouse.published).was_copied
    assert parquet_files(warehouse.published) == files
    assert values(warehouse.published.landing_rows(), "close") == [3, 3]


def test_changed_content_replaces_published_copy_for_all_readers(
    spark, landing, warehouse
):
    publish_run(landing.filter("close = 10"), warehouse.published)
    assert publish_run(landing, warehouse.published).was_copied
    assert values(warehouse.published.landing_rows(), "close") == [3, 3]
    root = warehouse.published.folder.location
    assert values(read_landing(spark, root), "close") == [3, 3]
    assert values(
        spark.read.parquet(f"{root}/{PRICE_PREFIX}/date=2025-03-04/prices.parquet"),
        "close",
    ) == [3, 3]
    assert (
        pq.read_table(
            f"{root.removeprefix('file:')}/{PRICE_PREFIX}", partitioning=None
        ).num_rows
        == 2
    )


def test_publish_by_name_requires_existing_run(landing, warehouse):
    assert publish_run(landing, warehouse.published, "2025-03-03").rows == 1
    with pytest.raises(RunNotFoundError, match="2025-03-09"):
        publish_run(landing, warehouse.published, "2025-03-09")


@pytest.mark.parametrize("publish", [publish_run, sync_runs])
def test_incomplete_copy_is_not_published(landing, warehouse, monkeypatch, publish):
    original_draft = RunFolders.draft
    monkeypatch.setattr(
        RunFolders,
        "draft",
        lambda self, df, **options: original_draft(self, df.distinct(), **options),
    )
    with pytest.raises(IncompleteCopyError):
        publish(landing, warehouse.published)
    assert warehouse.published.runs() == []


@pytest.mark.parametrize("publish", [publish_run, sync_runs])
def test_failed_rename_preserves_previously_published_copy(
    landing, warehouse, monkeypatch, publish
):
    publish(table("landing_prices", landing_row(run="2025-03-04")), warehouse.published)
    original_rename = Folder.rename

    def fail_draft_rename(folder, name, new_name):
        if name.startswith("_drafts"):
            raise OSError("stopped")
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", fail_draft_rename)
    with pytest.raises(OSError, match="stopped"):
        publish(landing.filter("close = 3"), warehouse.published)
    assert values(warehouse.published.landing_rows(), "close") == [10]


def test_sync_writes_only_new_or_changed_non_test_runs(landing, warehouse):
    sync_runs(landing.filter("close = 10"), warehouse.published)
    [unchanged_file] = [
        file
        for file in parquet_files(warehouse.published)
        if "date=2025-03-03" in file.parts
    ]
    updated_landing = landing.union(
        table("landing_prices", landing_row(run="odd [1]*%", close=5.0))
    )
    assert [
        (run.run_name, run.action, run.rows)
        for run in sync_runs(updated_landing, warehouse.published)
    ] == [
        ("2025-03-03", "kept", 1),
        ("2025-03-04", "replaced", 2),
        ("odd [1]*%", "added", 1),
    ]
    assert unchanged_file.exists()
    assert values(warehouse.published.landing_rows(), "close") == [3, 3, 5, 10]
    assert (
        len([folder for folder in warehouse.unused_folders() if "_replaced" in folder])
        == 1
    )
