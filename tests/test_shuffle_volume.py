"""Tests that jobs over large price tables avoid unnecessary shuffles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from quotemill.operators.quality import Check, DataTest, run_tests
from quotemill.operators.staging import stage_prices
from quotemill.plans import fact
from quotemill.plans.merge import upsert_prices
from quotemill.plans.withdraw import withdraw_files
from tests import rows
from tests.shuffles import measure_shuffle_writes


def make_random_returns(num_tickers):
    rng = np.random.default_rng(8)
    return rows.returns_table(
        {f"T{i}": rng.normal(size=200) for i in range(num_tickers)}
    )


def make_bars(**overrides):
    return [
        rows.raw_row(f"T{i}", day, **overrides)
        for i in range(100)
        for day in rows.weekdays(20)
    ]


def test_withdrawal_shuffles_only_affected_tickers(warehouse):
    raw_df = rows.table(
        "raw_prices",
        *make_bars(),
        rows.raw_row("T0", rows.weekdays(1)[0], source_file="bad"),
    )
    companies_df = warehouse.analytics.replace("dim_company", rows.companies())
    fact.store_fact(
        warehouse.analytics,
        stage_prices(warehouse.raw.replace("raw_prices", raw_df)),
        companies_df,
    )
    shuffle_records, _ = measure_shuffle_writes(
        lambda: withdraw_files(
            warehouse, rows.table("load_history", dict(source_file="bad"))
        )
    )
    assert shuffle_records < len(make_bars()) / 10
    assert warehouse.analytics.read("fct_daily_prices").count() == len(make_bars())


def test_fact_refresh_shuffles_each_raw_row_once(store):
    raw_df = rows.table("raw_prices", *make_bars())
    companies_df = store.replace("dim_company", rows.companies())
    shuffle_records, _ = measure_shuffle_writes(
        lambda: fact.refresh_fact(store, raw_df, companies_df, [fact.LoadBatch(0)])
    )
    assert shuffle_records < 1.5 * len(make_bars())
    assert store.read("fct_daily_prices").count() == len(make_bars())


def test_upsert_shuffles_existing_and_incoming_rows_once(store, as_if_large):
    corrections_df = store.replace(
        "raw_prices", rows.table("raw_prices", *make_bars(close=11.0))
    )
    with store.transaction() as txn:
        upsert_prices(txn, rows.table("raw_prices", *make_bars()))
    with store.transaction() as txn:
        shuffle_records, _ = measure_shuffle_writes(
            lambda: upsert_prices(txn, corrections_df)
        )
    assert shuffle_records < 2.5 * len(make_bars())
    assert rows.values(store.read("merged_prices"), "close_price", "is_update") == [
        (11.0, True)
    ] * len(make_bars())


def test_unique_check_shuffles_only_string_keys_with_duplicate_hashes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys_df = spark.range(20_000).select(
        F.md5(F.greatest("id", F.lit(1)).cast("string")).alias("key")
    )
    results = []
    tests = [DataTest("keys", "key", Check.UNIQUE)]
    _, shuffle_bytes = measure_shuffle_writes(
        lambda: results.extend(
            rows.values(run_tests({"keys": keys_df}, tests), "failures")
        )
    )
    assert results == [1] and shuffle_bytes < 20 * 20_000
