"""Tests for streaming output after each micro-batch and recovery from interrupted batches."""

import os
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotemill.analytics.sectors import sector_day_totals
from quotemill.operators.facts import prices_with_sector
from quotemill.operators.staging import stage_prices
from quotemill.plans.warehouse import (
    COMPANY_HISTORY,
    MERGED_PRICES,
    RAW_TABLE,
    REJECTED_ROWS,
    SECTOR_HISTORY,
    register_external_table,
)
from quotemill.queries import streams
from quotemill.schemas import INPUT_TABLES
from quotemill.session import ROCKSDB_STATE_CONFIG
from quotemill.streaming import monitors, tables
from quotemill.streaming.inbox import read_inbox, replay
from quotemill.streaming.sink import commit_batches, run_available, start_stream
from tests.comparison import assert_same_rows
from tests.rows import (
    arrow_table,
    companies,
    landing_file,
    landing_path,
    landing_row,
    raw_row,
    sector_feed_row,
    table,
    values,
    version,
    weekdays,
)
from tests.rows import write_landing_file as deliver_file

EARLIER, LATER, LATEST = (datetime(2025, month, 1) for month in (1, 4, 5))


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def feed(spark, tmp_path, store):
    """Return a factory that takes a streaming job and its input table and builds a batch runner.

    The runner writes the given rows to the inbox and runs the job once. Each file is backdated
    to a month before the previous one to simulate late arrival.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def make_batch_runner(job, input_table):
        def run_batch(*rows):
            file_index = len(list(inbox.iterdir()))
            pq.write_table(
                arrow_table(input_table, rows), inbox / f"{file_index}.parquet"
            )
            backdate(inbox / f"{file_index}.parquet", days=30 * file_index)
            run_available(
                job(read_inbox(spark, str(inbox), INPUT_TABLES[input_table]), store)
            )

        return run_batch

    return make_batch_runner


@pytest.fixture(params=["before the commit", "after the commit"])
def cut_short(request, store, monkeypatch):
    """Return a function that runs a batch and fails it before Spark checkpoints it as complete."""
    original_rename = store.folder.rename

    def fail_on_rename(*args):
        if request.param == "after the commit":
            original_rename(*args)
        raise OSError("stopped")

    def run_with_failure(run_batch, *rows):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(store.folder, "rename", fail_on_rename)
            run_batch(*rows)

    return run_with_failure


def test_replayed_batch_is_loaded_once_and_invalid_file_does_not_block_stream(
    feed, store, cut_short
):
    run_batch = feed(tables.load_raw, "landing_prices")
    cut_short(
        run_batch, landing_row("a", close=1.0), landing_row("bad", ticker="ELEVENCHARS")
    )
    run_batch(landing_row("a", close=2.0, modified_at=LATER))
    assert values(store.read(RAW_TABLE), "close") == [1, 2]
    assert values(store.read(REJECTED_ROWS), "ticker") == ["ELEVENCHARS"]


def test_replayed_batch_is_counted_once(feed, store, cut_short):
    run_batch = feed(monitors.monitor_ingest, "raw_prices")
    run_batch(raw_row(), raw_row(extracted_at=None))
    cut_short(run_batch, raw_row(close=None))
    run_batch(raw_row(extracted_at=datetime(2025, 3, 3, 22, 14, 59)))
    windows = values(
        store.read(monitors.INGEST_WINDOWS),
        "window_start",
        "row_count",
        "rejected_rows",
    )
    assert windows == [(None, 1, 0), (datetime(2025, 3, 3, 22), 3, 1)]


def test_late_arriving_older_extract_is_ignored(feed, store):
    run_batch = feed(tables.maintain_prices, "raw_prices")
    for close, extracted_at, expected in (
        (1.0, LATER, 1),
        (2.0, EARLIER, 1),
        (3.0, None, 3),
        (4.0, LATEST, 3),
    ):
        run_batch(raw_row(close=close, extracted_at=extracted_at))
        assert values(store.read(MERGED_PRICES), "close_price") == [expected]


def test_late_rows_split_versions_revert_deletions_and_merge_versions(feed, store):
    run_batch = feed(tables.maintain_history, "sector_feed")

    def run_and_get_versions(*rows):
        run_batch(*rows)
        return values(
            store.read(SECTOR_HISTORY).filter("ticker = 'A'"),
            F.day("valid_from"),
            "sector",
            "end_reason",
        )

    assert run_and_get_versions(
        sector_feed_row(0, "A", "x"), sector_feed_row(2, "A", "x")
    ) == [(1, "x", None)]
    assert run_and_get_versions(sector_feed_row(1, "B", "x", 5)) == [
        (1, "x", "deleted"),
        (3, "x", None),
    ]
    assert run_and_get_versions(sector_feed_row(1, "A", "y", 6)) == [
        (1, "x", "changed"),
        (2, "y", "changed"),
        (3, "x", None),
    ]
    assert run_and_get_versions(sector_feed_row(1, "A", "x", 7)) == [(1, "x", None)]


def test_corrections_update_sector_totals_and_remove_empty_groups(feed, store):
    history_df = companies(version("A", "Energy", EARLIER))
    run_batch = feed(
        lambda stream_df, store: tables.maintain_sector_totals(
            stream_df, history_df, store
        ),
        "raw_prices",
    )

    def run_and_get_totals(*rows):
        run_batch(*rows)
        return values(
            store.read(tables.SECTOR_TOTALS), "sector", "ticker_count", "dollar_volume"
        )

    assert run_and_get_totals(raw_row("A"), raw_row("B")) == [
        ("Energy", 1, 1000),
        ("Unknown", 1, 1000),
    ]
    assert run_and_get_totals(raw_row("A", close=20.0, extracted_at=LATER)) == [
        ("Energy", 1, 2000),
        ("Unknown", 1, 1000),
    ]
    assert run_and_get_totals(raw_row("A", close=-1.0, extracted_at=LATEST)) == [
        ("Unknown", 1, 1000)
    ]


def test_restatement_alert_is_created_above_threshold_and_then_updated(feed, store):
    run_batch = feed(monitors.alert_on_restatements, "raw_prices")
    for close, expected in (
        (100.0, []),
        (100.4, []),
        (99.8, [(99.8, 100.4)]),
        (120.0, [(99.8, 120.0)]),
    ):
        run_batch(raw_row(close=close))
        assert (
            values(store.read(monitors.RESTATEMENT_ALERTS), "low_close", "high_close")
            == expected
        )


def test_each_landing_file_version_is_loaded_once_regardless_of_age(store, tmp_path):
    def run_and_get_closes(*files):
        for name, days_ago, content in files:
            deliver_file(tmp_path, landing_path(name), landing_file(**content))
            backdate(tmp_path / landing_path(name), days_ago)
        run_available(tables.stream_landing_to_raw(str(tmp_path), store))
        return values(store.read(RAW_TABLE), "close")

    assert run_and_get_closes(
        ("a", 1, dict(close=1.0)), ("bad", 1, dict(ticker="ELEVENCHARS"))
    ) == [1]
    assert run_and_get_closes(
        ("a", 0, dict(close=2.0)), ("late", 30, dict(close=3.0))
    ) == [1, 2, 3]
    commit_number = store.latest().number
    assert run_and_get_closes() == [1, 2, 3] and store.latest().number == commit_number
    assert store.read(REJECTED_ROWS).count() == 1


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (tables.maintain_prices, MERGED_PRICES),
        (monitors.alert_on_restatements, monitors.RESTATEMENT_ALERTS),
    ],
)
def test_batch_rewrites_only_quarter_partitions_with_changed_rows(
    feed, store, job, stored
):
    def get_partition_folders():
        return [
            store.latest().folders(stored, [quarter])
            for quarter in ("2024-04-01", "2025-01-01")
        ]

    def make_row(day, close, extracted_at):
        return raw_row(day=day, close=close, extracted_at=extracted_at)

    run_batch = feed(job, "raw_prices")
    days = [date(2024, 5, 2), date(2025, 3, 3)]
    run_batch(*[make_row(day, close, LATER) for day in days for close in (10.0, 20.0)])
    folders_before = get_partition_folders()
    run_batch(*[make_row(day, 15.0, EARLIER) for day in days])
    assert get_partition_folders() == folders_before
    run_batch(make_row(days[0], 15.0, EARLIER), make_row(days[1], 30.0, LATEST))
    assert [
        new == old
        for new, old in zip(get_partition_folders(), folders_before, strict=True)
    ] == [True, False]


def test_old_closed_versions_count_toward_version_no_but_are_not_rewritten(feed, store):
    run_batch = feed(tables.maintain_history, "sector_feed")
    run_batch(
        sector_feed_row(0, "A", "x"),
        sector_feed_row(5, "A", "y"),
        sector_feed_row(9, "B", "x"),
    )
    snapshot = store.latest()
    run_batch(sector_feed_row(70, "B", "x"))
    assert store.latest().folders(SECTOR_HISTORY) == snapshot.folders(SECTOR_HISTORY)
    run_batch(sector_feed_row(80, "A", "z"))
    assert store.latest().folders(SECTOR_HISTORY, ["2025-01-01"]) == snapshot.folders(
        SECTOR_HISTORY, ["2025-01-01"]
    )
    versions = values(store.read(SECTOR_HISTORY), "ticker", "version_no", "end_reason")
    assert versions == [
        ("A", 1, "changed"),
        ("A", 2, "deleted"),
        ("A", 3, None),
        ("B", 1, "deleted"),
    ]


@pytest.mark.parametrize(
    ("files", "folder"), [(1, ""), (2, "nested/{0}/deeper"), (5, "date=2025-06-0{0}")]
)
def test_raw_streams_match_batch_results_for_any_file_layout(
    spark, warehouse, tmp_path, files, folder
):
    rows = [
        raw_row(f"T{i % 4}", weekdays(5)[i % 5], 10.0 + i, load_date=weekdays(60)[i])
        for i in range(60)
    ]
    for file_index in range(files):
        path = f"raw/{folder.format(file_index + 1)}/{file_index}.parquet"
        deliver_file(tmp_path, path, arrow_table(RAW_TABLE, rows[file_index::files]))
    register_external_table(warehouse, RAW_TABLE, str(tmp_path / "raw"))
    register_external_table(warehouse, COMPANY_HISTORY)

    raw_df = table(RAW_TABLE, *rows)
    batch_results = {
        streams.stream_stage_upsert: stage_prices(raw_df),
        streams.stream_sector_day_totals: sector_day_totals(
            prices_with_sector(stage_prices(raw_df), companies())
        ),
        streams.stream_ingest_monitor: monitors.ingest_windows(raw_df),
        streams.stream_restatement_alerts: monitors.detect_restatements(raw_df),
    }
    for stream, expected_df in batch_results.items():
        assert_same_rows(
            stream(spark, str(tmp_path / "warehouse")).toArrow(), expected_df.toArrow()
        )


def test_replay_restarts_query_for_each_batch_and_preserves_order(store):
    batches, days = [], weekdays(9)

    def record_batch(_txn, batch_df):
        batches.append((spark.streams.active[0].runId, values(batch_df, "load_date")))

    spark = store.spark
    raw_df = table(RAW_TABLE, *[raw_row(load_date=day) for day in reversed(days)])
    replay(
        raw_df,
        "load_date",
        lambda stream_df: commit_batches(stream_df, store, "notes", record_batch),
    )
    assert list(dict(batches).values()) == [days[:3], days[3:6], days[6:]]


def test_long_running_stream_uses_rocksdb_state_store_in_unconfigured_session(
    spark, store, tmp_path, configure
):
    for key, value in ROCKSDB_STATE_CONFIG.items():
        configure(key, value)
        spark.conf.unset(key)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        arrow_table("raw_prices", [raw_row(), raw_row()]), inbox / "0.parquet"
    )
    writer = monitors.monitor_ingest(
        read_inbox(spark, str(inbox), INPUT_TABLES["raw_prices"]), store
    )
    query = start_stream(writer.trigger(processingTime="1 second"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(monitors.INGEST_WINDOWS), "row_count") == [2]
    assert any(
        name.startswith("rocksdb")
        for name in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)
