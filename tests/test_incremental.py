"""Tests for incremental updates to stored price tables."""

import shutil
from datetime import date, datetime

import pytest

from quotemill.operators.facts import (
    to_fact_rows,
    build_daily_fact,
    join_latest_version,
)
from quotemill.operators.staging import stage_prices
from quotemill.plans.fact import (
    FactOptions,
    LoadBatch,
    refresh_fact,
    rekey_fact,
    store_fact,
    update_fact,
)
from quotemill.plans.merge import merge_new_loads
from quotemill.plans.warehouse import COMPANIES, FACT, RAW_TABLE
from tests.rows import DAY, companies, raw_row, table, values, version

LAST_SPRING = date(2024, 5, 2)
LAST_AUTUMN = date(2024, 11, 4)
APRIL = date(2025, 4, 1)
BATCHES = [LoadBatch(0, end=APRIL), LoadBatch(1, start=APRIL)]


def append_and_merge(warehouse, *rows):
    with warehouse.raw.transaction() as txn:
        txn.append(RAW_TABLE, table("raw_prices", *rows))
    return merge_new_loads(warehouse)


def test_merge_upserts_and_ignores_stale_or_duplicate_rows(warehouse):
    append_and_merge(
        warehouse, raw_row("A"), raw_row("B"), raw_row("C"), raw_row("D", LAST_SPRING)
    )
    incoming_rows = [
        raw_row("A", close=11.0, extracted_at=datetime(2025, 4, 1)),
        raw_row("B", close=11.0, extracted_at=datetime(2025, 1, 1), load_date=APRIL),
        raw_row("C"),
        *[raw_row("E", close=12.0)] * 2,
    ]
    result = append_and_merge(warehouse, *incoming_rows)
    assert (result.inserted, result.updated) == (1, 1)
    assert values(result.rows, "ticker", "close_price", "merge_action") == [
        ("A", 11, "updated"),
        ("B", 10, "kept"),
        ("C", 10, "kept"),
        ("D", 10, "kept"),
        ("E", 12, "inserted"),
    ]
    for rerun_result in (
        merge_new_loads(warehouse),
        append_and_merge(warehouse, *incoming_rows),
    ):
        assert (rerun_result.inserted, rerun_result.updated) == (0, 0)
        assert values(rerun_result.rows.drop("merge_action")) == values(
            result.rows.drop("merge_action")
        )


@pytest.fixture
def raw():
    correction = raw_row(
        day=LAST_SPRING, close=11.0, extracted_at=datetime(2025, 4, 1), load_date=APRIL
    )
    return table(
        "raw_prices",
        *[raw_row(day=day) for day in (LAST_SPRING, LAST_AUTUMN, DAY)],
        correction
    )


def test_batch_rewrites_only_affected_partitions_and_is_idempotent(store, raw):
    refresh_fact(store, raw, companies(), BATCHES[:1])
    previous_folders = set(store.latest().folders(FACT))
    refresh_fact(store, raw.filter("load_date >= '2025-04-01'"), companies(), BATCHES)
    [rewritten_folder] = set(store.latest().folders(FACT)) - previous_folders
    assert rewritten_folder.endswith("2024-04-01")
    assert values(store.read(FACT), "close_price", "batch_no") == [
        (10, 0),
        (10, 0),
        (11, 1),
    ]

    refresh_fact(store, raw, companies(), BATCHES)
    assert store.latest().number == 2


def test_full_build_resets_batch_progress(store, raw):
    refresh_fact(store, raw, companies(), BATCHES[:1])
    store_fact(store, join_latest_version(stage_prices(raw), companies()))
    refresh_fact(store, raw, companies(), BATCHES)
    assert values(store.read(FACT), "close_price", "batch_no") == [
        (10, 0),
        (10, 0),
        (11, 1),
    ]


def test_rekey_matches_rebuild_with_new_history_and_is_idempotent(store, raw):
    start = datetime(2024, 7, 1)
    changed_at = datetime(2025, 2, 1)
    staged = stage_prices(raw)
    store_fact(
        store, join_latest_version(staged, companies(version("AAA", "x", start)))
    )
    unchanged_folders = store.latest().folders(FACT, ["2024-04-01", "2024-10-01"])

    history = companies(
        version("AAA", "x", start, changed_at), version("AAA", "y", changed_at)
    )
    assert values(rekey_fact(store, history), "price_date") == [DAY]
    assert values(store.read(FACT)) == values(
        to_fact_rows(join_latest_version(staged, history))
    )
    assert (
        store.latest().folders(FACT, ["2024-04-01", "2024-10-01"]) == unchanged_folders
    )
    assert rekey_fact(store, history).isEmpty()
    assert store.latest().number == 2


def test_update_after_vacuum_rewrites_affected_partitions_and_matches_full_build(
    warehouse,
):
    analytics = warehouse.analytics
    start = datetime(2024, 7, 1)
    changed_at = datetime(2025, 2, 1)

    def update_and_get_rewritten_months(*versions, extend=False):
        history = analytics.replace(COMPANIES, companies(*versions))
        for folder in analytics.unused_folders() + warehouse.staging.unused_folders():
            shutil.rmtree(folder.removeprefix("file:"))
        previous_commit = analytics.latest().number
        update_fact(
            analytics, warehouse.staging, FactOptions(extend_first_version=extend)
        )
        full_build = build_daily_fact(
            stage_prices(warehouse.raw.read(RAW_TABLE)), history, extend
        )
        assert values(analytics.read(FACT)) == values(full_build)
        return {
            day.month
            for day in values(
                analytics.latest().read(FACT, since=previous_commit), "price_date"
            )
        }

    append_and_merge(
        warehouse, *[raw_row(day=day) for day in (LAST_SPRING, LAST_AUTUMN, DAY)]
    )
    assert update_and_get_rewritten_months(version("AAA", "x", start)) == {5, 11, 3}
    assert (
        update_and_get_rewritten_months(
            version("AAA", "x", start), version("UNPRICED", "x", start)
        )
        == set()
    )

    append_and_merge(
        warehouse,
        raw_row(day=LAST_SPRING, close=11.0, extracted_at=datetime(2025, 4, 1)),
    )
    updated_versions = [
        version("AAA", "x", start, changed_at),
        version("AAA", "y", changed_at),
    ]
    assert update_and_get_rewritten_months(*updated_versions) == {5, 3}
    assert update_and_get_rewritten_months(*updated_versions, extend=True) == {5, 11, 3}

    warehouse.raw.replace(RAW_TABLE, table("raw_prices", raw_row(day=LAST_AUTUMN)))
    merge_new_loads(warehouse)
    assert update_and_get_rewritten_months(*updated_versions, extend=True) == {11}
